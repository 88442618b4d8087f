WITH earlier_members AS (SELECT * FROM members WHERE loaded_at < '2025-01-01'),
earlier_metrics AS (SELECT * FROM daily_metrics WHERE loaded_at < '2025-01-01'),
stale AS (
    WITH members AS (FROM earlier_members), daily_metrics AS (FROM earlier_metrics)
    FROM ${fct_retention_cohorts}
)
SELECT *, TRUE AS rebuilt
FROM ${fct_retention_cohorts}
WHERE cohort_week BETWEEN '2024-11-04' AND '2025-01-27'
UNION ALL
SELECT *, FALSE FROM stale WHERE (cohort_week BETWEEN '2024-11-04' AND '2025-01-27') IS NOT TRUE
