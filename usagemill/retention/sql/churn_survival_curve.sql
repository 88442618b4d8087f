WITH steps AS (
    SELECT acquisition_channel, lifetime_days,
           (sum(count(*)) OVER (
               PARTITION BY acquisition_channel ORDER BY lifetime_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (is_gone) AS churned, count(*) FILTER (NOT is_gone) AS censored
    FROM ${member_lifetimes}
    JOIN (SELECT DISTINCT member_id, acquisition_channel FROM members) USING (member_id)
    GROUP BY acquisition_channel, lifetime_days
)
SELECT *, product(1 - churned / at_risk)
              OVER (PARTITION BY acquisition_channel ORDER BY lifetime_days) AS survival
FROM steps
