"""Aggregates and time series over daily prices."""
