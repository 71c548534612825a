"""Compute ratios and valuation multiples from share prices and financial statements on Spark."""

from tickerloom.sources.store import Store

__all__ = ["Store"]
