SELECT feature, week_start, feature_rank, unique_users
FROM ${fct_feature_adoption} JOIN ${top_features} USING (feature)
