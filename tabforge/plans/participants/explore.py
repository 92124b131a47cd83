"""Validation and profiling of the participant data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround

from tabforge.operators import correlation, metrics
from tabforge.operators.frames import columns_matching, numeric_columns, stack
from tabforge.operators.profile import validate_domain
from tabforge.operators.summaries import describe
from tabforge.plans.common import KEY
from tabforge.plans.participants.tables import (
    LABEL,
    PARTICIPANTS_TEST,
    PARTICIPANTS_TRAIN,
    SEASONS,
)
from tabforge.runtime import spread


def season_domain_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count invalid values in each season column. With ``strict``, fail if any are found."""
    datasets = {
        "train": PARTICIPANTS_TRAIN.read(spark, data_dir),
        "test": PARTICIPANTS_TEST.read(spark, data_dir),
    }
    return stack(
        {
            origin: validate_domain(
                df, columns_matching(df, "_season$"), SEASONS, KEY, strict
            )
            for origin, df in datasets.items()
        }
    )


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, null count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    participants = PARTICIPANTS_TRAIN.read(spark, data_dir)
    return describe(participants, numeric_columns(participants))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of numeric columns, using pairwise-complete rows."""
    participants = PARTICIPANTS_TRAIN.read(spark, data_dir)
    return correlation.correlation_matrix(
        spread(participants), numeric_columns(participants)
    )


def quadratic_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quadratic weighted kappa between rounded daily internet hours and severity, overall and by age."""
    participants = PARTICIPANTS_TRAIN.read(spark, data_dir)
    predicted = bround("internet_hours")
    scopes = {"age": ["age"], "all": []}
    return stack(
        {
            s: metrics.quadratic_kappa(participants, LABEL, predicted, by)
            for s, by in scopes.items()
        },
        "scope",
    )
