WITH assigned AS (
    SELECT * FROM experiment_assignments
    WHERE member_id IS NOT NULL AND experiment_id IS NOT NULL
      AND variant IS NOT NULL AND assignment_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY member_id, experiment_id ORDER BY assignment_date, variant) = 1
),
arms AS (
    SELECT experiment_id, variant, count(DISTINCT member_id) AS cohort_size,
           count(DISTINCT member_id) FILTER (age BETWEEN 6 AND 8) AS active_d7,
           count(DISTINCT member_id) FILTER (age BETWEEN 28 AND 32) AS active_d30,
           count(DISTINCT member_id) FILTER (age BETWEEN 88 AND 92) AS active_d90,
           active_d7 / cohort_size AS retention_d7,
           active_d30 / cohort_size AS retention_d30,
           active_d90 / cohort_size AS retention_d90
    FROM (SELECT *, metric_date - assignment_date AS age
          FROM assigned LEFT JOIN ${active_days} USING (member_id))
    GROUP BY experiment_id, variant
)
SELECT arms.*, arms.retention_d30 / nullif(control.retention_d30, 0) AS lift_d30
FROM arms
LEFT JOIN arms control ON control.experiment_id = arms.experiment_id AND control.variant = 'control'
