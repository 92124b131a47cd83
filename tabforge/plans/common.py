"""Constants and helpers shared by all datasets."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabforge.learning.boosting import BoostedRegressor
from tabforge.learning.features import materialize_training_table
from tabforge.learning.search import SearchResult
from tabforge.learning.settings import Boosting
from tabforge.learning.validation import CrossValidationResult
from tabforge.operators.frames import require_columns, stack
from tabforge.runtime import create_small_df
from tabforge.sources.tables import Table
from tabforge.stages import Chain, fit_transform

KEY = "id"
SETTINGS_FILE = "settings.json"
SEARCHES_DIR = "searches"


def read_train_and_test(
    spark: SparkSession, data_dir: str, train: Table, test: Table
) -> DataFrame:
    """Read and union the train and test tables, tagged by ``origin``. The label is null in test rows.

    Missing columns raise an error, since the union would silently fill them with nulls.
    """
    dfs_by_origin = {}
    for origin, table in (("train", train), ("test", test)):
        dfs_by_origin[origin] = table.read(spark, data_dir)
        require_columns(dfs_by_origin[origin], table.types, table.name)
    return stack(dfs_by_origin)


def is_train_row() -> Column:
    """Return a predicate for the rows of a train/test union that may be used for fitting."""
    return col("origin") != "test"


def is_test_row() -> Column:
    """Return a predicate for the rows of a train/test union that are used only for scoring."""
    return col("origin") == "test"


def fit_regression_pipeline(
    labelled_df: DataFrame,
    feature_stages: Sequence[Estimator | Transformer],
    settings: Boosting,
) -> Chain:
    """Fit the stages that produce ``features``, then boosted trees, as one pipeline that scores raw rows."""
    feature_model, encoded_df = fit_transform(labelled_df, lit(True), feature_stages)
    train_df = materialize_training_table(
        encoded_df.select(KEY, "features", "label"), KEY, labelled_df.count()
    )
    return Chain(
        [feature_model, BoostedRegressor(settings).fit(train_df)], asdict(settings)
    )


def trial_history(
    spark: SparkSession, search: SearchResult[Boosting, CrossValidationResult]
) -> DataFrame:
    """Return one row per boosted-tree search trial with its hyperparameters, state, scores and ``is_best`` flag."""
    param_types = {
        "rounds": "int",
        "learning_rate": "double",
        "depth": "int",
        "min_gain": "double",
        "subsample": "double",
        "feature_share": "double",
        "min_leaf_rows": "int",
        "class_weighting": "string",
    }
    rows = [
        (
            t.number,
            *(getattr(t.candidate, name) for name in param_types),
            t.state,
            t.fold_scores,
            t.score,
            t is search.best,
        )
        for t in search.trials
    ]
    param_schema = ", ".join(f"{name} {dtype}" for name, dtype in param_types.items())
    result_schema = (
        "state string, fold_scores array<double>, mean_score double, is_best boolean"
    )
    return create_small_df(
        spark, rows, f"trial_no int, {param_schema}, {result_schema}"
    )
