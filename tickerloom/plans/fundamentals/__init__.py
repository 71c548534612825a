"""Ratios, valuation multiples and other queries over company financial reports."""
