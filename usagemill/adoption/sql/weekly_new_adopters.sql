SELECT week_start, feature, new_adopters FROM ${fct_feature_adoption}
