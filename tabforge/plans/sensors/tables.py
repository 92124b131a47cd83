"""Sensor table definition."""

from tabforge.sources.tables import Table

CHANNEL_TYPES = {
    "accel_x": "float",
    "accel_y": "float",
    "accel_z": "float",
    "motion": "float",
    "tilt": "float",
    "non_wear": "float",
    "light": "float",
    "battery_mv": "float",
    "time_of_day": "int",
    "day_of_week": "int",
    "year_quarter": "int",
    "study_day": "int",
}
CHANNELS = list(CHANNEL_TYPES)

SENSOR_SERIES = Table(
    "sensor_series", {"id": "string", "step": "bigint", **CHANNEL_TYPES}, is_series=True
)
