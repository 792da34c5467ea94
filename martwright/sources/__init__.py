"""Data sources: Parquet tables, CSV exports, the catalog and generators."""
