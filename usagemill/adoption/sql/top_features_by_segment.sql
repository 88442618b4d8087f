WITH totals AS (
    SELECT plan_type, acquisition_channel, feature, sum(unique_users)::BIGINT AS user_weeks
    FROM ${adoption_by_segment}
    GROUP BY ALL
)
SELECT plan_type, acquisition_channel,
       (row_number() OVER (segment ORDER BY user_weeks DESC, feature))::INT AS feature_rank,
       feature, user_weeks, user_weeks / sum(user_weeks) OVER segment AS share
FROM totals
WINDOW segment AS (PARTITION BY plan_type, acquisition_channel)
QUALIFY feature_rank <= 5
