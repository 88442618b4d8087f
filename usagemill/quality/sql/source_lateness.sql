WITH dated AS (
    SELECT 'feature_events' AS source, loaded_at, event_date AS day FROM feature_events
    UNION ALL SELECT 'daily_metrics', loaded_at, metric_date FROM daily_metrics
    UNION ALL SELECT 'members', loaded_at, signup_date FROM members
),
lagged AS (
    SELECT *, date_trunc('week', loaded_at)::DATE AS load_week,
           (loaded_at::DATE - day)::INT AS delay
    FROM dated
)
SELECT source, load_week, count(*) AS n_rows, count(*) - count(day) AS n_undated,
       count(*) FILTER (delay < 0) AS n_future,
       count(*) FILTER (day < load_week) AS n_earlier_week,
       list(delay ORDER BY delay NULLS LAST)[(95 * count(day) + 99) // 100] AS p95_lag_days,
       max(delay) AS max_lag_days
FROM lagged
GROUP BY source, load_week
