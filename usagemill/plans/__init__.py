"""End-to-end jobs that write tables: builds, reports, incremental merges and backfills."""
