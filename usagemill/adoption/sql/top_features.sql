SELECT feature, user_weeks, feature_rank FROM ${feature_user_weeks} WHERE feature_rank <= 5
