WITH adoptions AS (
    SELECT *, dense_rank() OVER (PARTITION BY member_id ORDER BY first_event_date) AS day_no
    FROM ${first_feature_use}
    WHERE first_event_date IS NOT NULL
)
SELECT a.feature AS from_feature, b.feature AS to_feature, count(*) AS members,
       avg(b.first_event_date - a.first_event_date) AS mean_gap_days,
       count(*) / sum(count(*)) OVER (PARTITION BY a.feature) AS share
FROM adoptions a JOIN adoptions b ON b.member_id = a.member_id AND b.day_no = a.day_no + 1
GROUP BY a.feature, b.feature
