WITH adoptions AS ${first_feature_use},
weeks AS (
    SELECT week_start,
           (SELECT count(DISTINCT member_id) FROM members
            WHERE signup_date <= week_start + 6) AS signed_up
    FROM ${event_load_weeks}
),
points AS (
    SELECT feature, unnest((SELECT list(week_start) FROM weeks)) AS week_start
    FROM (SELECT DISTINCT feature FROM ${dated_events})
)
SELECT feature, week_start,
       count(*) FILTER (first_week = week_start) AS new_adopters,
       count(*) FILTER (first_week <= week_start) AS cumulative_adopters,
       signed_up,
       cumulative_adopters / nullif(signed_up, 0) AS adoption_rate
FROM points JOIN weeks USING (week_start) JOIN adoptions USING (feature)
GROUP BY feature, week_start, signed_up
