"""Baseline severity models for benchmarking the ensembles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tabforge.functions.classes import majority
from tabforge.learning.ensemble import Ensemble, random_forest
from tabforge.learning.features import FeatureEncoderModel, materialize_training_table
from tabforge.learning.linear import LinearBaseline
from tabforge.learning.thresholds import tune_thresholds
from tabforge.learning.validation import fit_folds
from tabforge.operators.impute import MedianImputer
from tabforge.operators.joins import lookup_join
from tabforge.operators.split import assign_folds
from tabforge.plans.common import KEY
from tabforge.plans.participants.prepare import read_labelled
from tabforge.plans.participants.tables import LABEL, NUMERIC_COLUMNS, PARTICIPANTS_TEST
from tabforge.runtime import create_small_df
from tabforge.stages import Chain

TOP_FEATURES = ["age", "internet_hours", "sds_total_raw"]
ENSEMBLE_WEIGHTS = [4.0, 4.0, 5.0, 4.0]


def weighted_ensemble_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test participants with four univariate linear models and their weighted and unweighted means."""
    estimators = [
        LinearBaseline([name], LABEL) for name in (*TOP_FEATURES, "physical_bmi")
    ]
    ensemble = Ensemble(estimators, ENSEMBLE_WEIGHTS).fit(
        read_labelled(spark, data_dir)
    )
    predictions = [col("predictions")[i] for i in range(len(estimators))]
    return ensemble.transform(PARTICIPANTS_TEST.read(spark, data_dir)).select(
        KEY,
        *(
            prediction.alias(f"member_{i}")
            for i, prediction in enumerate(predictions, 1)
        ),
        col("prediction").alias("weighted_score"),
        (sum(predictions) / len(predictions)).alias("uniform_score"),
    )


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity by majority vote of three features, each voting for the most frequent label for its value.

    A feature casts no vote if its value is null or does not occur in the labelled data.
    """
    labelled_df = read_labelled(spark, data_dir)
    test_df = PARTICIPANTS_TEST.read(spark, data_dir).select(KEY, *TOP_FEATURES)
    feature_by_vote = {
        f"vote_{i}": feature for i, feature in enumerate(TOP_FEATURES, 1)
    }
    for vote_col, feature in feature_by_vote.items():
        counts = (
            labelled_df.filter(col(feature).isNotNull()).groupBy(feature, LABEL).count()
        )
        label_modes = counts.groupBy(feature).agg(
            F.min(struct(-col("count"), LABEL))[LABEL].alias(vote_col)
        )
        test_df = lookup_join(test_df, label_modes, [feature])
    return test_df.select(
        KEY, *feature_by_vote, majority(list(feature_by_vote)).alias(LABEL)
    )


def optimize_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three thresholds on a linear severity score that maximize quadratic weighted kappa."""
    labelled_df = read_labelled(spark, data_dir)
    model = LinearBaseline(TOP_FEATURES, LABEL, require_unique=False).fit(labelled_df)
    tuned = tune_thresholds(model.transform(labelled_df), LABEL, "prediction")
    return create_small_df(
        spark,
        [(tuned.n, tuned.start_kappa, *tuned.cuts, tuned.kappa)],
        "n bigint, start_kappa double, cut_1 double, cut_2 double, cut_3 double, tuned_kappa double",
    )


def forest_regression(
    spark: SparkSession,
    data_dir: str,
    trees: int = 100,
    depth: int = 6,
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return out-of-fold random forest severity scores. Imputation medians also exclude the held-out fold."""
    labelled_df = read_labelled(spark, data_dir).select(
        KEY, *NUMERIC_COLUMNS, col(LABEL).alias("label")
    )
    cv_df = materialize_training_table(
        assign_folds(labelled_df, KEY, folds, seed, ["label"]), KEY
    )
    imputers = MedianImputer(NUMERIC_COLUMNS).fit_without_each_fold(cv_df, folds)

    def fit_fold(train_df: DataFrame, fold: int) -> Chain:
        encoder = FeatureEncoderModel(NUMERIC_COLUMNS, imputers[fold].values)
        return Chain(
            [
                encoder,
                random_forest(trees, depth, seed).fit(encoder.transform(train_df)),
            ]
        )

    scored_df = fit_folds(cv_df, folds, fit_fold).out_of_fold(cv_df)
    return scored_df.select(
        KEY, col("label").alias(LABEL), "fold", col("prediction").alias("score")
    )
