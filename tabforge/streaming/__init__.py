"""Incremental updates to features, predictions and statistics as new files arrive."""
