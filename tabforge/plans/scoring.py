"""Batch scoring with a model saved by an earlier job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tabforge.functions.classes import binary_class
from tabforge.functions.columns import col
from tabforge.functions.derived import from_log_scale
from tabforge.plans.common import KEY
from tabforge.plans.episodes import tables as episodes
from tabforge.plans.survey import tables as survey
from tabforge.plans.workouts import tables as workouts
from tabforge.sources.outputs import JobFolder
from tabforge.sources.tables import Table

# Per dataset: the table to score, its label column, and the function that converts model output to a label.
_TARGETS: dict[str, tuple[Table, str, Callable[[str], Column]]] = {
    "episodes": (episodes.EPISODES_TEST, episodes.LABEL, col),
    "survey": (survey.SURVEY_TEST, survey.LABEL, binary_class),
    "workouts": (workouts.WORKOUTS_TEST, workouts.LABEL, from_log_scale),
}


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    dataset: str,
    one_file: bool = False,
) -> DataFrame:
    """Score the test table of 'episodes', 'survey' or 'workouts' with the ``model`` in a job's folder.

    The saved model includes its preprocessing, so no training data is read. Overwrites the folder's
    ``predictions`` and returns them as written.
    """
    if dataset not in _TARGETS:
        raise ValueError(
            f"the dataset must be one of {', '.join(_TARGETS)}, got {dataset!r}"
        )
    table, label_col, to_label = _TARGETS[dataset]
    folder = JobFolder(spark, output_dir, one_file)
    scored_df = folder.read_model().transform(table.read(spark, data_dir))
    return folder.write_predictions(
        scored_df.select(KEY, to_label("prediction").alias(label_col))
    )
