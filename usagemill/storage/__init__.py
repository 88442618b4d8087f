"""Storage for job output and state. Files from earlier runs are never deleted."""
