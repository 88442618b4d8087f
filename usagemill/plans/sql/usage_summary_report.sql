SELECT 'rows' AS section, if(model = 'fct_feature_adoption', 1, 2) AS item_no, model AS item,
       row_count::DOUBLE AS value, format('{:,}', row_count) AS label
FROM ${model_row_counts}
UNION ALL
SELECT 'top_feature', feature_rank, feature, user_weeks, format('{:,}', user_weeks)
FROM ${top_features}
UNION ALL
SELECT 'retention', item_no, item, active / nullif(cohort_size, 0),
       printf('%.1f%%', round_even(1000 * active / nullif(cohort_size, 0), 0) / 10)
FROM (SELECT cohort_size, unnest([1, 2, 3]) AS item_no, unnest(['D7', 'D30', 'D90']) AS item,
             unnest([active_d7, active_d30, active_d90]) AS active
      FROM ${retention_overall})
