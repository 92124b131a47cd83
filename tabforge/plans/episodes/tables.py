"""Table schemas for the episodes dataset."""

from tabforge.sources.tables import Table

LABEL = "listening_time_minutes"

EPISODES_TRAIN = Table(
    "episodes_train",
    {
        "id": "bigint",
        "podcast_name": "string",
        "episode_title": "string",
        "episode_length_minutes": "double",
        "genre": "string",
        "host_popularity": "double",
        "publication_day": "string",
        "publication_time": "string",
        "guest_popularity": "double",
        "ad_count": "double",
        "episode_sentiment": "string",
        "listening_time_minutes": "double",
    },
    line_breaks=True,
)
EPISODES_TEST = EPISODES_TRAIN.without(LABEL, "episodes_test")

NUMERIC_COLUMNS = EPISODES_TEST.columns_of("double")
CATEGORICAL_COLUMNS = EPISODES_TEST.columns_of("string")
