"""Survey data profiling and schema comparison across source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tabforge.operators.correlation import correlation_matrix
from tabforge.operators.distributions import compute_density_curves, compute_histograms
from tabforge.operators.frames import (
    numeric_columns,
    require_columns,
    stack,
    string_columns,
)
from tabforge.operators.metrics import compare_scores
from tabforge.operators.profile import (
    ranked_category_counts,
    profile_columns,
    token_counts,
)
from tabforge.plans.common import KEY
from tabforge.plans.survey.tables import (
    LABEL,
    NAME_COLUMN,
    NUMERIC_COLUMNS,
    SURVEY_EXTRA,
    SURVEY_TEST,
    SURVEY_TRAIN,
)
from tabforge.runtime import run_concurrently, create_small_df
from tabforge.sources.outputs import JobFolder


def survey_explore_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``category_report``: each string column's values ranked by descending frequency.

    The report is partitioned by column name. Also writes the row count, types and null counts to ``reports``,
    along with the histograms, densities and correlations of the numeric features.
    """
    folder = JobFolder.open(spark, output_dir, "survey-explore")
    survey_df = SURVEY_TRAIN.read(spark, data_dir)
    numeric_cols = numeric_columns(survey_df, except_for=[KEY, LABEL])
    report, _ = run_concurrently(
        spark,
        lambda: folder.write_table(
            "category_report",
            ranked_category_counts(survey_df, string_columns(survey_df)),
            ["column_name"],
        ),
        lambda: folder.write_reports(
            columns=lambda: profile_columns(survey_df),
            histograms=lambda: compute_histograms(survey_df, numeric_cols),
            densities=lambda: compute_density_curves(survey_df, numeric_cols),
            correlations=lambda: correlation_matrix(survey_df, numeric_cols),
        ),
    )
    return report


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each training column's role, and its type and null count in each of the three files.

    ``layout`` indicates whether the column matches the training schema. A file with missing feature
    columns is unusable and raises an error that lists them.
    """
    tables = {"train": SURVEY_TRAIN, "test": SURVEY_TEST, "extra": SURVEY_EXTRA}
    datasets = {origin: table.read(spark, data_dir) for origin, table in tables.items()}
    train_df = datasets["train"]
    roles = dict.fromkeys(train_df.columns, "categorical") | dict.fromkeys(
        numeric_columns(train_df), "numeric"
    )
    non_feature_roles = {KEY: "key", LABEL: "label", NAME_COLUMN: "dropped"}
    for origin, df in datasets.items():
        require_columns(
            df,
            (name for name in roles if name not in non_feature_roles),
            tables[origin].name,
        )

    expected_df = create_small_df(
        spark,
        [
            (origin, name, position, non_feature_roles.get(name, roles[name]), dtype)
            for origin in datasets
            for position, (name, dtype) in enumerate(train_df.dtypes, 1)
        ],
        "origin string, column_name string, column_no int, column_role string, training_type string",
    )
    actual_df = stack(
        {
            origin: profile_columns(df).drop("column_no")
            for origin, df in datasets.items()
        }
    )
    row_counts = actual_df.groupBy("origin").agg(F.max("row_count").alias("row_count"))
    schema_status = (
        when(col("type_name").isNull(), "missing")
        .when(col("type_name") != col("training_type"), "other_type")
        .otherwise("same")
    )
    return (
        expected_df.join(actual_df.drop("row_count"), ["origin", "column_name"], "left")
        .join(row_counts, "origin")
        .withColumn("layout", schema_status)
        .select(
            *expected_df.columns[:-1],
            "type_name",
            "layout",
            "row_count",
            "filled_cells",
            "null_cells"
        )
    )


def sentinel_counts(spark: SparkSession, data_dir: str, token: str = "No") -> DataFrame:
    """Count values equal to ``token`` per column, to detect answers left unencoded or entered in the wrong field."""
    tables = {"train": SURVEY_TRAIN, "extra": SURVEY_EXTRA}
    return stack(
        {
            origin: token_counts(table.read(spark, data_dir), token)
            for origin, table in tables.items()
        }
    )


def auto_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each numeric feature, choosing the bin count from the data."""
    return compute_histograms(SURVEY_TRAIN.read(spark, data_dir), NUMERIC_COLUMNS)


def pr_auc_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each numeric feature as a depression score by ROC AUC, PR AUC and the blend used for tuning."""
    metrics_df = compare_scores(
        SURVEY_TRAIN.read(spark, data_dir), LABEL, NUMERIC_COLUMNS
    )
    return metrics_df.selectExpr(
        "score_name", "positives + negatives AS n", "roc_auc", "pr_auc", "blend"
    )
