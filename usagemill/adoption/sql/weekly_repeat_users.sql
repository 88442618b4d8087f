SELECT week_start, feature, repeat_users FROM ${fct_feature_adoption}
