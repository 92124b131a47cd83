"""Linear calorie baselines that benchmark the boosted models and need only a few scans.

Folds are assigned by id modulo the fold count, so scores stay comparable as workouts are added.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, regr_intercept, regr_slope, when

from tabforge.functions.columns import constant
from tabforge.functions.derived import from_log_scale, to_log_scale
from tabforge.learning.linear import (
    LinearBaseline,
    compute_fold_moments,
    validation_rmse,
)
from tabforge.learning.search import (
    Abandon,
    Evaluation,
    MedianPruner,
    Trial,
    run_search,
    collect_scores_until_pruned,
)
from tabforge.learning.validation import explode_fold_predictions
from tabforge.operators.metrics import compute_fold_rmsle, rmsle
from tabforge.operators.quantiles import explode_training_folds
from tabforge.operators.split import assign_folds_by_key
from tabforge.plans.common import KEY
from tabforge.plans.workouts.tables import (
    LABEL,
    NUMERIC_FEATURES,
    WORKOUTS_TEST,
    WORKOUTS_TRAIN,
)
from tabforge.runtime import run_concurrently, create_small_df
from tabforge.sources.outputs import JobFolder

NUM_FOLDS = 5
LINEAR_FEATURES = ["age", "duration", "heart_rate", "body_temp"]


def _read_train_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_folds_by_key(
        WORKOUTS_TRAIN.read(spark, data_dir), KEY, NUM_FOLDS
    ).withColumn("label", to_log_scale(LABEL))


def out_of_fold_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an out-of-fold prediction for each workout from a linear model of log calories.

    Saves the five models as ``fold_models`` and their training and validation RMSLE as a report.
    """
    job_folder = JobFolder.open(spark, output_dir, "workout-baseline")
    train_df = _read_train_with_folds(spark, data_dir)
    models = LinearBaseline(LINEAR_FEATURES).fit_folds(train_df, NUM_FOLDS)
    scored_df = models.transform(train_df)
    metrics_df = (
        explode_fold_predictions(scored_df)
        .groupBy(col("model").alias("fold"), "held_out")
        .agg(rmsle(LABEL, from_log_scale("prediction")).alias("rmsle"))
    )
    run_concurrently(
        spark,
        lambda: job_folder.write_model("fold_models", models),
        lambda: job_folder.write_reports(fold_rmsle=lambda: metrics_df),
    )
    oof_prediction = col("predictions")[col("fold")]
    return scored_df.select(
        KEY,
        "fold",
        LABEL,
        oof_prediction.alias("log_prediction"),
        from_log_scale(oof_prediction).alias("prediction"),
    )


def fold_average_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_file: bool = False,
) -> DataFrame:
    """Average the five linear fold models' test predictions on the log scale and return the written output."""
    models = LinearBaseline(LINEAR_FEATURES).fit_folds(
        _read_train_with_folds(spark, data_dir), NUM_FOLDS
    )
    scored_df = models.transform(WORKOUTS_TEST.read(spark, data_dir))
    job_folder = JobFolder.open(spark, output_dir, "workout-baseline", one_file)
    return job_folder.write_predictions(
        scored_df.select(KEY, from_log_scale("prediction").alias(LABEL))
    )


def fold_rmsle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSLE of a linear regression on duration, per fold and pooled.

    If duration is null or no regression can be fitted, the prediction falls back to the training folds' mean calories.
    """
    train_df = _read_train_with_folds(spark, data_dir)
    params_df = (
        train_df.withColumn("fold", explode_training_folds("fold", NUM_FOLDS))
        .groupBy("fold")
        .agg(
            when(
                F.min("duration") < F.max("duration"), regr_slope(LABEL, "duration")
            ).alias("slope"),
            regr_intercept(LABEL, "duration").alias("intercept"),
            avg(LABEL).alias("mean"),
        )
    )
    params_by_fold = {row.fold: row.asDict() for row in params_df.collect()}
    params_array = constant(
        [params_by_fold.get(k) for k in range(NUM_FOLDS)],
        "array<struct<slope:double,intercept:double,mean:double>>",
    )
    params = params_array[col("fold")]
    prediction = coalesce(
        params["intercept"] + params["slope"] * col("duration"), params["mean"]
    )
    return compute_fold_rmsle(train_df, LABEL, prediction)


def median_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every pair of numeric features, pruning trials that score worse than the median."""
    feature_pairs = list(combinations(NUMERIC_FEATURES, 2))
    moments = dict(
        zip(
            feature_pairs,
            compute_fold_moments(
                _read_train_with_folds(spark, data_dir), feature_pairs, "label"
            ),
        )
    )

    def evaluate(pair: tuple[str, str], should_prune: Abandon | None) -> Evaluation:
        fold_scores = (
            validation_rmse(moments[pair], fold) for fold in range(NUM_FOLDS)
        )
        return Evaluation(collect_scores_until_pruned(fold_scores, should_prune))

    def count_evaluated_folds(trial: Trial) -> int:
        return sum(
            fold < len(trial.fold_scores or []) for fold in moments[trial.candidate]
        )

    search = run_search(
        spark,
        feature_pairs,
        evaluate,
        maximize=False,
        pruner=MedianPruner(startup_trials=5),
    )
    return create_small_df(
        spark,
        [
            (
                t.number,
                *t.candidate,
                t.state,
                count_evaluated_folds(t),
                t.score,
                t is search.best,
            )
            for t in search.trials
        ],
        "trial_no int, feature_a string, feature_b string, "
        "state string, folds_run int, mean_score double, is_best boolean",
    )
