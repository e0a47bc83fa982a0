"""Ratewright: explore movie ratings, fit additive rating models and export predictions with PySpark."""

__version__ = "0.1.0"
