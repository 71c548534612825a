"""Statistical significance tests and machine learning models."""
