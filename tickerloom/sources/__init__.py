"""Readers for feeds and landed files, and the table store that jobs write to."""
