"""Storage layer: published Parquet tables and scratch data on shared storage."""
