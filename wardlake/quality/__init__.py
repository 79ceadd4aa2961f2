"""Data quality checks for source data and the tables derived from it."""
