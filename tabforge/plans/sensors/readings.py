"""Batch queries over the sensor readings, which are heavily skewed towards one participant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from tabforge.functions.columns import number
from tabforge.operators.ranking import add_row_numbers_with_ties
from tabforge.operators.summaries import approximate_quartiles, describe_groups
from tabforge.plans.common import KEY
from tabforge.plans.sensors.tables import CHANNELS, SENSOR_SERIES
from tabforge.sources.outputs import JobFolder
from tabforge.sources.series import read_partitioned_series, write_partitioned_series
from tabforge.sources.versions import replacing


def series_folder_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readings partitioned by participant, then read them back and summarize each partition."""
    path = JobFolder.open(spark, output_dir, "series-folders").path(SENSOR_SERIES.name)
    with replacing(spark, path) as new_path:
        write_partitioned_series(SENSOR_SERIES.read(spark, data_dir), new_path, KEY)
    return (
        read_partitioned_series(spark, path, SENSOR_SERIES.schema)
        .groupBy(KEY)
        .agg(
            count("*").alias("readings"),
            count_distinct("step").alias("distinct_steps"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            count(number("motion")).alias("motion_values"),
            avg(number("motion")).alias("mean_motion"),
        )
    )


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based row numbers to all readings, ordered by participant and step."""
    readings = SENSOR_SERIES.read(spark, data_dir).select(KEY, "step")
    return add_row_numbers_with_ties(readings, [KEY, "step"], "row_no").select(
        "row_no", KEY, "step"
    )


def summarize_channels(readings: DataFrame) -> DataFrame:
    """Compute exact statistics and quartiles per participant and ``channel``. NaN is treated as missing."""
    return (
        describe_groups(readings, CHANNELS, [KEY])
        .withColumnRenamed("column_name", "channel")
        .drop("null_cells")
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor table and compute exact statistics and quartiles per participant and channel."""
    return summarize_channels(SENSOR_SERIES.read(spark, data_dir))


def approx_series_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per participant and channel, within a rank error of 0.1%."""
    quartiles = approximate_quartiles(
        SENSOR_SERIES.read(spark, data_dir), CHANNELS, [KEY]
    )
    return quartiles.withColumnRenamed("column_name", "channel")
