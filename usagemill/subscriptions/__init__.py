"""Subscription plan history and plan change detection."""
