WITH unexpected AS (
    SELECT 'members' AS source, 'plan_type' AS column_name, plan_type AS value, member_id
    FROM members WHERE plan_type NOT IN ('free', 'pro', 'enterprise')
    UNION ALL
    SELECT 'members', 'acquisition_channel', acquisition_channel, member_id
    FROM members WHERE acquisition_channel NOT IN ('organic', 'social', 'paid', 'referral')
    UNION ALL
    SELECT 'subscriptions', 'plan_type', plan_type, member_id
    FROM subscriptions WHERE plan_type NOT IN ('free', 'pro', 'enterprise')
)
SELECT source, column_name, value, count(*) AS n_rows, count(DISTINCT member_id) AS n_members
FROM unexpected
GROUP BY ALL
