WITH loaded_in_time AS (SELECT * FROM feature_events WHERE loaded_at < '2025-01-01'),
stale AS (WITH feature_events AS (FROM loaded_in_time) FROM ${fct_feature_adoption})
SELECT *, TRUE AS rebuilt
FROM ${fct_feature_adoption}
WHERE week_start BETWEEN '2024-11-04' AND '2025-01-27'
UNION ALL
SELECT *, FALSE FROM stale WHERE (week_start BETWEEN '2024-11-04' AND '2025-01-27') IS NOT TRUE
