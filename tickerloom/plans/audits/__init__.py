"""Data quality checks for the raw feeds and the stored tables."""
