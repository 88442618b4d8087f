"""Streaming jobs that keep stored tables up to date and can be safely restarted at any point."""
