"""Tabular machine-learning workflows on Spark: profile, clean, encode, train, explain and score."""

__version__ = "0.1.0"
