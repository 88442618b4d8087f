WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY member_id ORDER BY metric_date))::INT AS day_no
    FROM ${active_days}
),
streaks AS (
    SELECT member_id, min(metric_date) AS first_day, count(*)::INT AS length,
           lag(max(metric_date)) OVER (PARTITION BY member_id ORDER BY min(metric_date))
               AS last_seen
    FROM numbered
    GROUP BY member_id, metric_date - day_no
)
SELECT member_id, count(*) AS n_streaks, max(length) AS longest_streak,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       max(first_day - last_seen - 1)::INT AS longest_gap
FROM streaks
GROUP BY member_id
