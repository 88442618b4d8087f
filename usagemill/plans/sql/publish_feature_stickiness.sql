SELECT * FROM ${feature_stickiness}
