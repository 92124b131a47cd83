"""Distributions and correlations of the workout data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tabforge.functions.derived import to_log_scale
from tabforge.operators import correlation, distributions, profile
from tabforge.operators.encode import CategoryEncoder
from tabforge.operators.frames import stack
from tabforge.operators.summaries import describe_with_moments
from tabforge.plans.common import KEY
from tabforge.plans.workouts.tables import (
    LABEL,
    NUMERIC_FEATURES,
    WORKOUTS_TEST,
    WORKOUTS_TRAIN,
)
from tabforge.runtime import run_concurrently
from tabforge.sources.outputs import JobFolder

NUMERIC_COLUMNS = [*NUMERIC_FEATURES, LABEL]
LOG_LABEL = "log_calories"
PAIR_BINS = 30


def _encode_sex(df: DataFrame) -> DataFrame:
    return CategoryEncoder(["sex"]).fit(df).transform(df)


def workout_explore_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return summary statistics for the training and test workouts, including raw and log calories.

    Writes these statistics to ``reports``, along with table sizes, column types and null counts, box
    plot statistics, correlations with sex encoded, and histograms of calories on both scales.
    """
    job_folder = JobFolder.open(spark, output_dir, "workout-explore")
    train_df = WORKOUTS_TRAIN.read(spark, data_dir)
    test_df = WORKOUTS_TEST.read(spark, data_dir)
    log_label_df = train_df.withColumn(LOG_LABEL, to_log_scale(LABEL))
    encoded_df = _encode_sex(train_df)
    reports = job_folder.write_reports(
        train_statistics=lambda: describe_with_moments(
            log_label_df, [*NUMERIC_COLUMNS, LOG_LABEL]
        ),
        test_statistics=lambda: describe_with_moments(test_df, NUMERIC_FEATURES),
        columns=lambda: stack(
            {
                "train": profile.profile_columns(train_df),
                "test": profile.profile_columns(test_df),
            }
        ),
        train_boxes=lambda: distributions.compute_box_stats(train_df, NUMERIC_COLUMNS),
        test_boxes=lambda: distributions.compute_box_stats(test_df, NUMERIC_FEATURES),
        correlations=lambda: correlation.correlation_matrix(
            encoded_df, ["sex", *NUMERIC_COLUMNS]
        ),
        target_correlations=lambda: correlation.target_correlation(
            encoded_df, ["sex", *NUMERIC_COLUMNS], LABEL
        ),
        histograms=lambda: distributions.compute_histograms(
            log_label_df, [LABEL, LOG_LABEL], bins=30
        ),
    )
    return stack(
        {"train": reports["train_statistics"], "test": reports["test_statistics"]}
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's distinct values in order of first appearance."""
    return profile.distinct_values(WORKOUTS_TRAIN.read(spark, data_dir), KEY)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns and encoded sex by their correlation with calories."""
    encoded_df = _encode_sex(WORKOUTS_TRAIN.read(spark, data_dir))
    return correlation.target_correlation(encoded_df, ["sex", *NUMERIC_COLUMNS], LABEL)


def column_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values outside their column's IQR fences, such as heights entered in metres."""
    return distributions.find_outliers(
        WORKOUTS_TRAIN.read(spark, data_dir), NUMERIC_COLUMNS, KEY
    )


def normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot points for calories, to check whether the target needs a transform."""
    return distributions.compute_normal_qq(
        WORKOUTS_TRAIN.read(spark, data_dir), LABEL, KEY
    )


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram for every pair of numeric columns, as an alternative to scatter plots."""
    return distributions.compute_pairwise_histograms(
        WORKOUTS_TRAIN.read(spark, data_dir), NUMERIC_COLUMNS
    ).drop("centre_a", "centre_b")


def write_chart_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report: str = "charts",
) -> DataFrame:
    """Write the data points of the Q-Q plot, pair plot and density curves as one report.

    The report is partitioned by ``chart`` ('qq', 'pair', 'density') and overwrites the previous run's.
    A relative path is resolved against the output directory. The Q-Q reference line is written to
    ``reports/normal_line.json``. Returns the written report.
    """
    job_folder = JobFolder.open(spark, output_dir, "workout-charts")
    train_df = _encode_sex(WORKOUTS_TRAIN.read(spark, data_dir)).withColumn(
        LOG_LABEL, to_log_scale(LABEL)
    )
    qq_df, pairs_df, density_df = run_concurrently(
        spark,
        lambda: distributions.compute_normal_qq(train_df, LABEL, KEY),
        lambda: distributions.compute_pairwise_histograms(
            train_df, ["sex", *NUMERIC_COLUMNS], PAIR_BINS
        ),
        lambda: distributions.compute_density_curves(
            train_df, ["sex", *NUMERIC_COLUMNS, LOG_LABEL]
        ),
    )
    reference_line = qq_df.select("slope", "intercept").first() or (None, None)
    job_folder.write_figures(
        "normal_line", dict(zip(("slope", "intercept"), reference_line))
    )
    point_no_expr = f"{PAIR_BINS} * bin_a + bin_b AS point_no"
    charts = {
        "qq": qq_df.selectExpr(
            f"'{LABEL}' AS column_a",
            "place AS point_no",
            "normal_quantile x",
            f"{LABEL} y",
        ),
        "pair": pairs_df.selectExpr(
            "column_a", "column_b", point_no_expr, "centre_a x", "centre_b y", "n"
        ),
        "density": density_df.selectExpr(
            "column_name AS column_a", "grid_no AS point_no", "grid_value x", "density"
        ),
    }
    points_df = stack(charts, "chart").withColumn(
        "column_b", coalesce("column_b", lit(""))
    )
    report_df = points_df.select(
        "chart", "column_a", "column_b", "point_no", "x", "y", "n", "density"
    )
    return job_folder.write_table(report, report_df, divided_by=["chart"])


def workout_chart_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`write_chart_report` twice on the same path to show that a rerun overwrites the output."""
    job_folder = JobFolder.open(spark, output_dir, "workout-charts")
    write_chart_report(spark, data_dir, job_folder.root)
    return write_chart_report(spark, data_dir, job_folder.root)
