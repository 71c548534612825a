"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory is either a store or a set of plain ``<table>.parquet`` exports. Queries never modify
it: those that run a job use a scratch copy. A ``.sql`` file next to a query holds the equivalent
DuckDB query, and the tests compare their results.
"""
