WITH habits AS (
    SELECT retained, unnest(range(1, 8)) AS min_days,
           (SELECT count(DISTINCT metric_date) FROM daily_metrics d
            WHERE d.member_id = m.member_id AND metric_date - signup_date BETWEEN 0 AND 6) AS n_days
    FROM ${mature_members} m
)
SELECT min_days::INT AS min_days, count(*) FILTER (n_days >= min_days) AS members,
       avg(retained::INT) FILTER (n_days >= min_days) AS retention,
       avg(retained::INT) FILTER (n_days < min_days) AS retention_others,
       avg((n_days >= min_days)::INT) FILTER (retained)
           - avg((n_days >= min_days)::INT) FILTER (NOT retained) AS separation
FROM range(1, 8) AS thresholds(min_days) LEFT JOIN habits USING (min_days)
GROUP BY thresholds.min_days
