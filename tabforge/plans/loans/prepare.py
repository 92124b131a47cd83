"""Preprocessing of loan applications for model training."""

from pyspark.sql import DataFrame, SparkSession

from tabforge.operators.encode import IndicatorEncoder
from tabforge.operators.frames import drop_incomplete_rows
from tabforge.plans.loans.tables import CATEGORICAL_COLUMNS, LABEL, LOANS
from tabforge.runtime import run_concurrently
from tabforge.sources.outputs import JobFolder


def loan_prepare_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop incomplete applications and one-hot encode home ownership and prior defaults.

    Writes the rows to ``prepared`` and the feature name for each index of the ``indicators`` array
    to ``indicator_names``.
    """
    folder = JobFolder.open(spark, output_dir, "loan-prepare")
    complete_df = drop_incomplete_rows(LOANS.read(spark, data_dir))
    encoder = IndicatorEncoder(CATEGORICAL_COLUMNS).fit(complete_df)
    prepared_df = encoder.transform(complete_df).select(
        *complete_df.drop(*CATEGORICAL_COLUMNS, LABEL).columns,
        encoder.as_array().alias("indicators"),
        LABEL
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: folder.write_table("prepared", prepared_df),
        lambda: folder.write_table("indicator_names", encoder.names().orderBy("place")),
    )
    return written_df
