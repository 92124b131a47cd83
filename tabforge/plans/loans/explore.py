"""Loan data profiling and evaluation of individual columns as risk scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tabforge.functions.derived import ratio
from tabforge.operators.correlation import correlation_matrix
from tabforge.operators.frames import filled_cells, numeric_columns, union_all
from tabforge.operators.metrics import approximate_roc_auc, compare_scores
from tabforge.operators.profile import category_counts, crosstab, profile_columns
from tabforge.operators.summaries import describe
from tabforge.plans.common import KEY
from tabforge.plans.loans.tables import CATEGORICAL_COLUMNS, LABEL, LOANS
from tabforge.sources.outputs import JobFolder


def loan_profile_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the loans in long format, with columns ``measure``, ``column_name``, ``item`` and ``figure``.

    Includes row and null counts, summary statistics, category frequencies overall and by loan status, and
    pairwise correlations. Writes the result to ``profile`` and the column types to ``reports/columns``.
    """
    folder = JobFolder.open(spark, output_dir, "loan-profile")
    raw_df = LOANS.read(spark, data_dir)
    loans = raw_df.drop(KEY)
    numeric_cols = numeric_columns(loans)
    reports = folder.write_reports(
        columns=lambda: profile_columns(raw_df),
        statistics=lambda: describe(loans, numeric_cols),
        correlations=lambda: correlation_matrix(loans, numeric_cols),
    )
    row_counts = loans.agg(
        count("*").alias("rows"),
        count_if(filled_cells(loans.columns) == len(loans.columns)).alias(
            "complete_rows"
        ),
    )
    null_counts = (
        reports["columns"]
        .filter(col("column_name") != KEY)
        .selectExpr("column_name", "null_cells AS nulls")
    )
    statistics = reports["statistics"].selectExpr(
        "column_name",
        "mean",
        "std",
        "min_value AS min",
        "q25",
        "median",
        "q75",
        "max_value AS max",
    )
    correlations = reports["correlations"].selectExpr(
        "column_a AS column_name", "column_b AS item", "pearson_r AS pearson"
    )
    metric_dfs = (
        row_counts,
        null_counts,
        statistics,
        _category_frequencies(loans),
        correlations,
    )
    return folder.write_table("profile", union_all(map(_unpivot_metrics, metric_dfs)))


def _category_frequencies(loans: DataFrame) -> DataFrame:
    counts = category_counts(
        loans.withColumn("status", col(LABEL)),
        [LABEL, *CATEGORICAL_COLUMNS],
        ["status"],
    )

    def count_for_status(status: int) -> Column:
        return F.sum(when(col("status") == status, col("n"))).alias(f"status_{status}")

    return counts.groupBy("column_name", col("category").alias("item")).agg(
        F.sum("n").alias("frequency"), count_for_status(0), count_for_status(1)
    )


def _unpivot_metrics(part: DataFrame) -> DataFrame:
    """Unpivot the metric columns of ``part``. An absent ``column_name`` or ``item`` defaults to an empty string."""
    id_cols = [
        col(name) if name in part.columns else lit("").alias(name)
        for name in ("column_name", "item")
    ]
    metric_cols = [
        col(name).cast("double") for name in part.drop("column_name", "item").columns
    ]
    long_df = part.select(*id_cols, *metric_cols).unpivot(
        ["column_name", "item"], None, "measure", "figure"
    )
    is_label_self_count = (col("column_name") == LABEL) & col("measure").startswith(
        "status_"
    )
    return long_df.filter(~is_label_self_count).select(
        "measure", "column_name", "item", "figure"
    )


def home_ownership_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by home ownership type, with one column per loan status."""
    return crosstab(
        LOANS.read(spark, data_dir), "person_home_ownership", LABEL, values=[0, 1]
    )


def _read_candidate_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    loans = LOANS.read(spark, data_dir).withColumn(
        "amount_to_income", ratio("loan_amount", "person_income")
    )
    return loans, numeric_columns(loans, except_for=[KEY, LABEL])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC against loan status for each numeric column and the amount-to-income ratio."""
    loans, score_cols = _read_candidate_scores(spark, data_dir)
    return compare_scores(loans, LABEL, score_cols).selectExpr(
        "score_name", "positives", "negatives", "roc_auc AS auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`roc_auc` to within 0.002 without sorting the loans."""
    loans, score_cols = _read_candidate_scores(spark, data_dir)
    return approximate_roc_auc(loans, LABEL, score_cols)
