"""Workout table definitions."""

from tabforge.sources.tables import Table

LABEL = "calories"

WORKOUTS_TRAIN = Table(
    "workouts_train",
    {
        "id": "bigint",
        "sex": "string",
        "age": "double",
        "height": "double",
        "weight": "double",
        "duration": "double",
        "heart_rate": "double",
        "body_temp": "double",
        "calories": "double",
    },
)
WORKOUTS_TEST = WORKOUTS_TRAIN.without(LABEL, "workouts_test")

NUMERIC_FEATURES = WORKOUTS_TEST.columns_of("double")
