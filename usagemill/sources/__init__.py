"""Readers for raw tables (Parquet, catalog or database) and event CSV files."""
