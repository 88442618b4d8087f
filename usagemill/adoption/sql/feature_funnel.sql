WITH steps AS ${dated_events},
opened AS (
    SELECT member_id, feature, min(event_date) AS opened_on, min(event_date) AS reached_on
    FROM steps WHERE event_name = 'open' GROUP BY ALL
),
started AS (
    SELECT member_id, feature, opened_on, min(event_date) AS reached_on
    FROM opened p JOIN steps USING (member_id, feature)
    WHERE event_name = 'start' AND event_date BETWEEN p.reached_on AND opened_on + 6 GROUP BY ALL
),
completed AS (
    SELECT member_id, feature, opened_on, min(event_date) AS reached_on
    FROM started p JOIN steps USING (member_id, feature)
    WHERE event_name = 'complete' AND event_date BETWEEN p.reached_on AND opened_on + 6 GROUP BY ALL
),
shared AS (
    SELECT DISTINCT member_id, feature
    FROM completed p JOIN steps USING (member_id, feature)
    WHERE event_name = 'share' AND event_date BETWEEN p.reached_on AND opened_on + 6
),
counted AS (
    SELECT feature, unnest([1, 2, 3, 4]) AS step_no,
           unnest(['open', 'start', 'complete', 'share']) AS event_name,
           unnest([count(*),
                   (SELECT count(*) FROM started s WHERE s.feature = o.feature),
                   (SELECT count(*) FROM completed s WHERE s.feature = o.feature),
                   (SELECT count(*) FROM shared s WHERE s.feature = o.feature)]) AS members
    FROM opened o
    GROUP BY feature
)
SELECT *,
       members / nullif(lag(members) OVER (PARTITION BY feature ORDER BY step_no), 0) AS conversion
FROM counted
