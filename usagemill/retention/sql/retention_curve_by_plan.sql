SELECT plan_type, unnest([0, 7, 30, 90]) AS horizon_day,
       upper(plan_type[1]) || plan_type[2:] AS plan_label,
       unnest([1::DOUBLE, retention_d7, retention_d30, retention_d90]) AS retention
FROM ${retention_of_listed_plans}
