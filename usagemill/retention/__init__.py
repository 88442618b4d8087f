"""Retention analysis: whether members remain active at given intervals after signup."""
