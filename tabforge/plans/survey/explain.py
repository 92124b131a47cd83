"""Depression classifier explanations using exact Shapley values on the log-odds scale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tabforge.learning.boosting import BoostedClassifier, BoostedTrees, probability
from tabforge.learning.explain import Explainer
from tabforge.learning.features import (
    FeatureEncoder,
    FeatureEncoderModel,
    materialize_training_table,
)
from tabforge.learning.settings import Boosting
from tabforge.operators.frames import union_all
from tabforge.plans.budget import FULL, QUICK, TrainingBudget
from tabforge.plans.common import KEY, is_train_row
from tabforge.plans.survey.combined import CombinedSurveys, read_both_surveys
from tabforge.plans.survey.tables import (
    CATEGORICAL_COLUMNS,
    LABEL,
    NAME_COLUMN,
    NUMERIC_COLUMNS,
    SURVEY_TRAIN,
)
from tabforge.runtime import materialize
from tabforge.sources.outputs import JobFolder
from tabforge.stages import Chain

EXPLAINER_SETTINGS = Boosting(rounds=100, learning_rate=0.05, depth=4)
QUESTION_COLUMNS = [
    name for name in SURVEY_TRAIN.types if name not in (KEY, NAME_COLUMN, LABEL)
]


def _fit_explainer(
    spark: SparkSession, data_dir: str, settings: Boosting
) -> tuple[Explainer, DataFrame]:
    """Fit a classifier on the full training set and return its explainer and the encoded training rows."""
    survey_df = (
        SURVEY_TRAIN.read(spark, data_dir)
        .drop(NAME_COLUMN)
        .withColumnRenamed(LABEL, "label")
    )
    encoder = FeatureEncoder([*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]).fit(survey_df)
    train_df = materialize_training_table(
        encoder.transform(survey_df), KEY, survey_df.count()
    )
    return (
        Explainer.of(BoostedClassifier(settings).fit(train_df), encoder.inputs),
        train_df,
    )


def shapley_values(
    spark: SparkSession,
    data_dir: str,
    settings: Boosting = EXPLAINER_SETTINGS,
    budget: TrainingBudget = FULL,
) -> DataFrame:
    """Compute each feature's contribution to each prediction. Contributions plus the base value sum to the margin."""
    explainer, train_df = _fit_explainer(spark, data_dir, budget.apply(settings))
    return explainer.contributions(train_df, [KEY])


def shapley_importance(
    spark: SparkSession,
    data_dir: str,
    settings: Boosting = EXPLAINER_SETTINGS,
    budget: TrainingBudget = FULL,
) -> DataFrame:
    """Rank features by Shapley importance over all training rows."""
    explainer, train_df = _fit_explainer(spark, data_dir, budget.apply(settings))
    return explainer.importance(train_df)


def shapley_dependence(
    spark: SparkSession,
    data_dir: str,
    settings: Boosting = EXPLAINER_SETTINGS,
    features: Sequence[str] | None = None,
    budget: TrainingBudget = FULL,
) -> DataFrame:
    """Return feature values with their contributions, by default for the two most important features."""
    explainer, train_df = _fit_explainer(spark, data_dir, budget.apply(settings))
    return explainer.dependence(train_df, KEY, features)


def explain_prediction(
    spark: SparkSession,
    data_dir: str,
    settings: Boosting = EXPLAINER_SETTINGS,
    ids: Sequence[int] | None = None,
    budget: TrainingBudget = FULL,
) -> DataFrame:
    """Return ranked feature contributions for the given ``ids``, defaulting to the lowest id."""
    return _rank_contributions(
        *_fit_explainer(spark, data_dir, budget.apply(settings)), ids
    )


def _rank_contributions(
    explainer: Explainer, df: DataFrame, ids: Sequence[int] | None
) -> DataFrame:
    selected_df = df.filter(col(KEY).isin(list(ids or df.agg(F.min(KEY)).first())))
    return explainer.ranked_contributions(selected_df, KEY).select(
        KEY,
        "feature",
        "place",
        "contribution",
        "base_value",
        probability(col("margin")).alias("probability"),
    )


def explain_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_path: str = "model",
    features: Sequence[str] = (),
    ids: Sequence[int] = (),
) -> DataFrame:
    """Explain a classifier saved by a training job, without refitting.

    A relative ``model_path`` is resolved against the output folder; a missing model raises ``FileNotFoundError``.
    Over the labelled rows of both sources, ``reports/importance`` ranks the features and
    ``reports/dependence`` lists values and contributions for ``features`` (default: the top two).
    ``reports/explanations`` ranks the contributions for the training ``ids`` (default: the lowest id).
    Returns each row's base value and contributions, in ``QUESTION_COLUMNS`` order.
    """
    folder = JobFolder(spark, output_dir)
    model = folder.read_model(model_path)
    explainer = Explainer.of(
        model.find(BoostedTrees),
        model.find(FeatureEncoderModel).inputs,
        QUESTION_COLUMNS,
    )
    df = read_both_surveys(spark, data_dir).withColumn(
        "as_given", struct(*QUESTION_COLUMNS)
    )
    encoded_df = (
        Chain(model.stages[:-1])
        .transform(df)
        .select("origin", KEY, LABEL, "as_given.*", "features")
    )
    explained_df = materialize(explainer.explain(encoded_df).drop("features"))
    folder.write_reports(
        importance=lambda: explainer.importance(explained_df.filter(is_train_row())),
        dependence=lambda: explainer.dependence(
            explained_df.filter(is_train_row()), KEY, features or None
        ),
        explanations=lambda: _rank_contributions(
            explainer, explained_df.filter("origin = 'train'"), ids
        ),
    )
    return explained_df.select("origin", KEY, LABEL, "base_value", "contributions")


def survey_explain_saved_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: TrainingBudget = QUICK,
) -> DataFrame:
    """Tune and save a classifier, then join :func:`explain_saved_model` with the in-memory model's probabilities."""
    folder = JobFolder.open(spark, output_dir, "survey-explain")
    surveys = CombinedSurveys.prepare(spark, data_dir)
    _, model = surveys.tune_and_save(folder, budget)
    scored_df = model.transform(
        union_all([surveys.labelled.filter("origin = 'train'"), surveys.test])
    )
    probabilities = scored_df.select(
        "origin", KEY, col("prediction").alias("probability")
    )
    explained_df = explain_saved_model(spark, data_dir, folder.root).join(
        probabilities, ["origin", KEY]
    )
    return explained_df.select(
        "origin", KEY, LABEL, "probability", "base_value", "contributions"
    )
