"""Exploratory analysis of listening time, overall and per podcast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from tabforge.operators import distributions
from tabforge.operators.frames import stack
from tabforge.operators.joins import anti_join
from tabforge.operators.profile import approximate_distinct_counts
from tabforge.operators.ranking import top_n_rows
from tabforge.operators.summaries import (
    group_summary,
    top_categories,
    top_group_summary,
)
from tabforge.plans.common import KEY
from tabforge.plans.episodes.tables import (
    EPISODES_TEST,
    EPISODES_TRAIN,
    LABEL,
    NUMERIC_COLUMNS,
)


def podcast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise listening time per podcast, with exact medians regardless of group size."""
    return group_summary(EPISODES_TRAIN.read(spark, data_dir), "podcast_name", LABEL)


def top_podcasts(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the podcasts with the most episodes."""
    return top_categories(EPISODES_TRAIN.read(spark, data_dir), "podcast_name", count)


def top_title_summary(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Summarise listening time for the most frequent episode titles."""
    return top_group_summary(
        EPISODES_TRAIN.read(spark, data_dir), "episode_title", LABEL, count
    )


def podcast_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of listening time per podcast, excluding null podcast names."""
    episodes_df = EPISODES_TRAIN.read(spark, data_dir).filter(
        col("podcast_name").isNotNull()
    )
    return distributions.compute_box_stats(episodes_df, [LABEL], ["podcast_name"]).drop(
        "column_name"
    )


def sorted_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the episodes with the shortest and longest listening times."""
    episodes_df = EPISODES_TRAIN.read(spark, data_dir).select(
        KEY, "podcast_name", "episode_title", LABEL
    )
    sort_orders = {"asc": asc_nulls_last(LABEL), "desc": desc_nulls_last(LABEL)}
    previews = {
        direction: top_n_rows(episodes_df, [order, col(KEY)], count)
        for direction, order in sort_orders.items()
    }
    return stack(previews, "direction").select(
        "direction", "place", *episodes_df.columns
    )


def listening_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute a histogram of listening time with equal-width bins."""
    return distributions.compute_histograms(
        EPISODES_TRAIN.read(spark, data_dir), [LABEL], bins
    ).drop("column_name")


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density estimate of each numeric column for density and violin plots."""
    return distributions.compute_density_curves(
        EPISODES_TRAIN.read(spark, data_dir), [*NUMERIC_COLUMNS, LABEL]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to help choose its encoding."""
    return approximate_distinct_counts(EPISODES_TRAIN.read(spark, data_dir))


def episodes_of_new_podcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start test episodes, whose podcast has no labelled training episode."""
    known_podcasts_df = (
        EPISODES_TRAIN.read(spark, data_dir)
        .filter(col(LABEL).isNotNull())
        .select("podcast_name")
    )
    return anti_join(EPISODES_TEST.read(spark, data_dir), known_podcasts_df).select(
        KEY, "podcast_name", "genre"
    )
