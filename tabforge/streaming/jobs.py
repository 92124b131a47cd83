"""Streaming jobs that read Parquet files from a landing directory and incrementally update a table.

A job restarted with the same ``output_dir`` resumes from its checkpoint. No job uses a watermark:
late data is never dropped, and state grows with the number of keys, not the number of rows.
"""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tabforge.functions.derived import from_log_scale
from tabforge.operators.profile import category_counts
from tabforge.operators.rare import DEFAULT_MIN_COUNT
from tabforge.operators.summaries import mergeable_statistics
from tabforge.plans.common import KEY
from tabforge.plans.episodes.prepare import PREPARED_FEATURES
from tabforge.plans.episodes.tables import EPISODES_TEST
from tabforge.plans.sensors.tables import CHANNELS, SENSOR_SERIES
from tabforge.plans.survey.tables import CATEGORICAL_COLUMNS, SURVEY_TRAIN
from tabforge.plans.workouts.tables import WORKOUTS_TEST
from tabforge.sources.tables import Table
from tabforge.stages import Chain
from tabforge.streaming.sinks import start_append_sink, start_upsert_sink


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory with its micro-batch size and trigger settings.

    ``every`` is the trigger interval, such as '1 minute'. If unset, a job processes the available files and stops.
    """

    path: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the directory as a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)


def summarise_readings(
    spark: SparkSession, inbox: FileStreamSource, output_dir: str
) -> StreamingQuery:
    """Maintain the count, mean, standard deviation, min and max per participant and sensor channel."""
    statistics = mergeable_statistics(inbox.read(spark, SENSOR_SERIES), CHANNELS, [KEY])
    channel_stats = statistics.withColumnRenamed("column_name", "channel").drop(
        "null_cells"
    )
    return start_upsert_sink(channel_stats, [KEY, "channel"], output_dir, inbox.every)


def count_answers(
    spark: SparkSession, inbox: FileStreamSource, output_dir: str
) -> StreamingQuery:
    """Maintain counts of categorical answers and flag those frequent enough to train on."""
    counts = category_counts(
        inbox.read(spark, SURVEY_TRAIN), CATEGORICAL_COLUMNS, key=KEY
    )
    flagged = counts.withColumn("is_frequent", col("n") >= DEFAULT_MIN_COUNT)
    return start_upsert_sink(
        flagged, ["column_name", "category"], output_dir, inbox.every
    )


def transform_episodes(
    spark: SparkSession, inbox: FileStreamSource, output_dir: str, model_path: str
) -> StreamingQuery:
    """Transform incoming episodes using saved medians and category encodings, and append them to a feature table."""
    features = Chain.load(model_path).transform(inbox.read(spark, EPISODES_TEST))
    return start_append_sink(
        features.select(KEY, *PREPARED_FEATURES), output_dir, inbox.every
    )


def predict_calories(model: Transformer, workouts: DataFrame) -> DataFrame:
    """Predict ``calories`` for a batch or streaming DataFrame of workouts using a log-scale model."""
    return model.transform(workouts).select(
        KEY, from_log_scale("prediction").alias("calories")
    )


def score_workouts(
    spark: SparkSession, inbox: FileStreamSource, output_dir: str, model_path: str
) -> StreamingQuery:
    """Score incoming workouts with a saved model and append the calorie predictions."""
    predictions = predict_calories(
        Chain.load(model_path), inbox.read(spark, WORKOUTS_TEST)
    )
    return start_append_sink(predictions, output_dir, inbox.every)
