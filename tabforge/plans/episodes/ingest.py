"""Ingest episode CSV exports into a typed table. Free-text fields may contain any character."""

from pyspark.sql import DataFrame, SparkSession

from tabforge.plans.common import KEY
from tabforge.plans.episodes.tables import EPISODES_TRAIN, LABEL
from tabforge.sources.delimited import read_csv
from tabforge.sources.intake import CsvIngestor
from tabforge.sources.outputs import JobFolder


def read_episode_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read episodes from a CSV file or directory, preserving values. Files of any size are split across tasks.

    A title such as 'None' stays a string: only an unquoted empty field is read as null.
    """
    table = EPISODES_TRAIN
    return read_csv(
        spark,
        csv_path,
        table.schema,
        table.column_for,
        line_breaks=True,
        missing_tokens=(),
    )


def ingest_episode_csv(
    spark: SparkSession, csv_path: str, output_dir: str, table: str = "episodes_train"
) -> DataFrame:
    """Convert an episode CSV file to a Parquet table so that downstream jobs do not have to reparse it."""
    return JobFolder(spark, output_dir).write_table(
        table, read_episode_csv(spark, csv_path)
    )


def ingest_episode_deliveries(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    max_bad_share: float | None = None,
) -> DataFrame:
    """Load episode files from multiple sources into ``episodes_train`` and ``quarantine``, using each file's header.

    A bad record is quarantined in full with its starting line number, even if it spans multiple lines.
    If the fraction of bad records exceeds ``max_bad_share``, the job fails and the table is left unchanged.
    """
    folder = JobFolder.open(spark, output_dir, "episode-deliveries")
    return CsvIngestor(EPISODES_TRAIN, KEY, optional=[LABEL], missing_tokens=()).load(
        csv_dir, folder, max_bad_share
    )
