"""Approximate metrics from sketches and samples, for when exact counts are too expensive."""
