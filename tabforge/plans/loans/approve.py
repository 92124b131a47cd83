"""Predict the status of new loan applications."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tabforge.functions.classes import binary_class
from tabforge.learning.features import FeatureEncoder, materialize_training_table
from tabforge.operators.encode import IndicatorEncoder
from tabforge.operators.frames import align_columns, drop_incomplete_rows, stack
from tabforge.operators.split import assign_holdout
from tabforge.plans.common import KEY
from tabforge.plans.loans.ingest import parse_and_quarantine
from tabforge.plans.loans.tables import CATEGORICAL_COLUMNS, LABEL, LOANS
from tabforge.runtime import materialize
from tabforge.sources.outputs import JobFolder

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def loan_approval_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prediction_file: str = "predictions.csv",
    trees: int = 100,
    depth: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Train a random forest on 80% of the complete loan records, then parse and score new applications.

    Malformed lines are written to ``quarantine``, and accuracy on the 20% holdout to
    ``reports/held_out.json``. Predicted classes for new applications go to ``prediction_file``; a relative
    path is resolved against the output directory. Returns the probability for every loan and parsed line.
    """
    folder = JobFolder.open(spark, output_dir, "loan-approval")
    complete_df = drop_incomplete_rows(
        align_columns(LOANS.read(spark, data_dir), list(LOANS.types), LOANS.name)
    )
    parsed_df = parse_and_quarantine(folder, data_dir).filter("status = 'ok'")
    dfs_by_origin = {
        "train": assign_holdout(complete_df, KEY, 0.2, seed).withColumn(
            "row_key", col(KEY)
        ),
        "new": parsed_df.select(col("line_id").alias("row_key"), *LOANS.types),
    }
    encoded_df, max_bins = _encode_features(materialize(stack(dfs_by_origin)))
    label = col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=max_bins,
        minInstancesPerNode=5,
        seed=seed,
    )
    model = classifier.fit(
        materialize_training_table(
            encoded_df.filter("NOT held_out").select(KEY, "features", label), KEY
        )
    )

    probability = vector_to_array(col("probability"))[1].alias("probability")
    scored_df = model.transform(encoded_df).select(
        "origin", "row_key", KEY, "held_out", LABEL, probability
    )
    predictions_df = materialize(
        scored_df.withColumn("predicted", binary_class("probability"))
    )
    is_correct = (col("predicted") == col(LABEL)).cast("int")
    folder.write_figures(
        "held_out",
        {"accuracy": predictions_df.filter("held_out").agg(avg(is_correct)).first()[0]},
    )
    folder.write_csv_file(
        predictions_df.filter("origin = 'new'").select(
            KEY, col("predicted").alias(LABEL)
        ),
        prediction_file,
    )
    return predictions_df


def _encode_features(df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``features`` using encoders fitted on the training split. Also return the required ``maxBins``."""
    indicator_model = IndicatorEncoder(CATEGORICAL_COLUMNS).fit(
        df.filter("NOT held_out")
    )
    # Name indicators by index, since values that differ only in case would produce colliding column names.
    indicator_cols = {
        f"indicator_{i}": column
        for i, column in enumerate(indicator_model.as_columns())
    }
    one_hot_df = indicator_model.transform(df).withColumns(indicator_cols)
    encoder = FeatureEncoder(
        [
            *(
                name
                for name in LOANS.types
                if name not in (KEY, LABEL, *CATEGORICAL_COLUMNS)
            ),
            *indicator_cols,
        ]
    )
    return (
        encoder.fit(one_hot_df.filter("NOT held_out")).transform(one_hot_df),
        encoder.max_bins,
    )
