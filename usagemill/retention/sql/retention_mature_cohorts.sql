WITH horizons AS (
    SELECT *, unnest([7, 30, 90]) AS horizon_day,
           signup_date + unnest([6, 28, 88]) AS first_day,
           signup_date + unnest([8, 32, 92]) AS last_day
    FROM ${member_signups}
    JOIN (SELECT DISTINCT member_id, plan_type, acquisition_channel FROM members) USING (member_id)
),
judged AS (
    SELECT *, (last_day <= ${today}) IS TRUE AS has_ended,
           EXISTS (FROM daily_metrics d WHERE d.member_id = h.member_id
                   AND metric_date BETWEEN first_day AND last_day) AS was_active
    FROM horizons h
)
SELECT plan_type, acquisition_channel, horizon_day,
       count(*) FILTER (has_ended) AS eligible,
       count(*) FILTER (NOT has_ended) AS too_young,
       count(*) FILTER (has_ended AND was_active) AS active,
       active / nullif(eligible, 0) AS retention
FROM judged
GROUP BY plan_type, acquisition_channel, horizon_day
