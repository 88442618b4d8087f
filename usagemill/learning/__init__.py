"""Models trained on usage data: bundles, segments, suggestions, churn risk and forecasts."""
