WITH signups AS (
    SELECT member_id, min(signup_date) AS signup, date_trunc('week', signup) AS cohort_week
    FROM members
    WHERE member_id IS NOT NULL AND signup_date IS NOT NULL
    GROUP BY member_id
), targets AS (
    SELECT member_id, feature, cohort_week, day_offset::INT AS day_offset,
           first_event_date + day_offset::INT AS metric_date
    FROM ${first_feature_use} JOIN signups USING (member_id), range(-28, 29) AS span(day_offset)
    WHERE first_event_date BETWEEN signup + 28 AND ${today} - 28
), peers AS (
    SELECT cohort_week, metric_date, count(*) / any_value(n_peers) AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS n_peers FROM signups)
    JOIN ${active_days} USING (member_id)
    GROUP BY cohort_week, metric_date
)
SELECT feature, day_offset, count(*) AS adopters, count(is_active) AS active,
       active / adopters AS active_share, avg(coalesce(share, 0)) AS peer_share
FROM targets
LEFT JOIN (SELECT *, TRUE AS is_active FROM ${active_days}) USING (member_id, metric_date)
LEFT JOIN peers USING (cohort_week, metric_date)
GROUP BY feature, day_offset
