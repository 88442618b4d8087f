"""Feature adoption analytics: usage, first use and adoption order."""
