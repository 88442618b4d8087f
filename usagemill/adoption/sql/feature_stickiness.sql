SELECT *, repeat_users / nullif(new_adopters, 0) AS stickiness FROM ${fct_feature_adoption}
