"""Engagement metrics: active users, activity frequency and session duration."""
