SELECT week_start, feature, unique_users FROM ${fct_feature_adoption}
