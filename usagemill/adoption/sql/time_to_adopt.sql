WITH delays AS (
    SELECT feature, (first_event_date - signup_date)::INT AS delay
    FROM ${first_feature_use} JOIN ${member_signups} USING (member_id)
    WHERE first_event_date IS NOT NULL
)
SELECT feature,
       count(*) FILTER (delay < 0) AS before_signup,
       count(*) FILTER (delay >= 0) AS adopters,
       count(*) FILTER (delay BETWEEN 0 AND 6) AS first_week_adopters,
       avg(delay) FILTER (delay >= 0) AS mean_days,
       (list(delay ORDER BY delay) FILTER (delay >= 0))[(adopters + 1) // 2] AS median_days,
       (list(delay ORDER BY delay) FILTER (delay >= 0))[(9 * adopters + 9) // 10] AS p90_days
FROM delays
GROUP BY feature
