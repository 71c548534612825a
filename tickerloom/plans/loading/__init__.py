"""Dry runs of the jobs. Each runs on a clone of the data directory and returns the result."""
