"""Workout pipelines: exploratory analysis, body feature engineering and calorie prediction."""
