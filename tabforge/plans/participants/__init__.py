"""Health study participants: a wide table with many missing values, time series and an ordinal severity label."""
