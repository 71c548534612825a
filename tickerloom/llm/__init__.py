"""LLM training data preparation: filtering, deduplication, leakage, formatting and tokenization.

Operators that evaluate each text independently are column functions that return a struct, so they
need no shuffle and avoid column name collisions. All other operators take and return DataFrames.
"""
