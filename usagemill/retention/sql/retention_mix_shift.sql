WITH cells AS (
    SELECT date_trunc('month', signup_date)::DATE AS signup_month,
           to_json([plan_type, acquisition_channel]) AS segment, avg(retained::INT) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY signup_month) AS share
    FROM ${mature_members}
    JOIN (SELECT DISTINCT member_id, plan_type, acquisition_channel FROM members) USING (member_id)
    GROUP BY signup_month, segment
),
month_before AS (
    SELECT * REPLACE ((signup_month + INTERVAL 1 MONTH)::DATE AS signup_month) FROM cells
),
paired AS (
    SELECT signup_month, coalesce(n.share, 0) AS share, coalesce(b.share, 0) AS old_share,
           coalesce(n.rate, b.rate) AS rate, coalesce(b.rate, n.rate) AS old_rate
    FROM cells n FULL JOIN month_before b USING (signup_month, segment)
)
SELECT signup_month, sum(share * rate) AS retention,
       sum(old_share * old_rate) AS previous_retention,
       sum((share - old_share) * (rate + old_rate) / 2) AS mix_effect,
       retention - previous_retention - mix_effect AS rate_effect
FROM paired
GROUP BY signup_month
HAVING sum(share) > 0 AND sum(old_share) > 0
