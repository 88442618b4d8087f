SELECT * EXCLUDE (level, plan_type, acquisition_channel)
FROM ${pooled_retention}
WHERE level = 'week'
