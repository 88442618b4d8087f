WITH mature AS ${mature_members},
early AS (
    SELECT DISTINCT member_id, feature, retained
    FROM mature JOIN ${dated_events} USING (member_id)
    WHERE event_date - signup_date BETWEEN 0 AND 6
),
counted AS (
    SELECT feature, count(*) AS users, count(*) FILTER (retained) AS users_retained,
           (SELECT count(*) FROM mature) - users AS non_users,
           (SELECT count(*) FROM mature WHERE retained) - users_retained AS non_users_retained
    FROM early
    GROUP BY feature
)
SELECT *, users_retained / users AS retention_users,
       non_users_retained / nullif(non_users, 0) AS retention_non_users,
       retention_users / nullif(retention_non_users, 0) AS lift
FROM counted
