"""Union and shared cleaning of the two survey sources."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tabforge.operators.encode import CategoryEncoder, IndicatorEncoder, OrdinalMapper
from tabforge.operators.frames import require_columns, stack, union_all
from tabforge.operators.impute import MedianImputer, ModeImputer
from tabforge.operators.neighbours import NeighbourImputer
from tabforge.operators.profile import token_counts
from tabforge.operators.rare import RareValueMasker
from tabforge.plans.common import KEY, is_test_row, is_train_row
from tabforge.plans.survey.prepare import (
    IMPUTED_CATEGORIES,
    read_survey,
    segment_defaults,
)
from tabforge.plans.survey.tables import (
    BINARY_COLUMNS,
    CATEGORICAL_COLUMNS,
    LABEL,
    LABEL_CODES,
    NAME_COLUMN,
    NUMERIC_COLUMNS,
    HIGH_CARDINALITY_COLUMNS,
    ORDINAL_RANKS,
    SURVEY_EXTRA,
    SURVEY_TRAIN,
)
from tabforge.runtime import run_concurrently
from tabforge.sources.outputs import JobFolder
from tabforge.stages import Chain, ParallelEstimator, fit_transform

STUDY_NUMERIC_COLUMNS = [
    "academic_pressure",
    "cgpa",
    "study_satisfaction",
    "work_study_hours",
]
NUMERIC_FEATURES = [*NUMERIC_COLUMNS, *ORDINAL_RANKS, *BINARY_COLUMNS]
AUGMENTED_FEATURES = [*NUMERIC_FEATURES, *HIGH_CARDINALITY_COLUMNS]


def read_second_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the second source with origin 'extra' and its label encoded as 0, 1 or null. It has no id column."""
    extra_df = SURVEY_EXTRA.read(spark, data_dir).drop(NAME_COLUMN)
    require_columns(
        extra_df, [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, LABEL], SURVEY_EXTRA.name
    )
    return stack({"extra": OrdinalMapper({LABEL: LABEL_CODES}).transform(extra_df)})


def _label_counts(df: DataFrame) -> DataFrame:
    return df.filter(is_train_row()).groupBy("origin", LABEL).agg(count("*").alias("n"))


def append_second_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Both labelled sources as one table, repeats kept. Writes ``reports/label_counts``."""
    train_df = stack({"train": SURVEY_TRAIN.read(spark, data_dir).drop(NAME_COLUMN)})
    combined_df = union_all([train_df, read_second_survey(spark, data_dir)])
    JobFolder.open(spark, output_dir, "survey-append").write_reports(
        label_counts=lambda: _label_counts(combined_df)
    )
    return combined_df


def clean_combined(df: DataFrame) -> tuple[Chain, DataFrame]:
    """Mask rare categories, impute by segment, nearest neighbours, mode and median, and encode.

    City, profession and degree remain strings so the caller can choose an encoding that suits its model.
    """
    categorical_pipeline = Pipeline(
        stages=[
            ModeImputer(IMPUTED_CATEGORIES),
            OrdinalMapper(ORDINAL_RANKS),
            CategoryEncoder(BINARY_COLUMNS),
        ]
    )
    preprocessor, cleaned_df = fit_transform(
        df,
        is_train_row(),
        [RareValueMasker(CATEGORICAL_COLUMNS), segment_defaults()],
        [
            ParallelEstimator(
                [NeighbourImputer(STUDY_NUMERIC_COLUMNS, KEY), categorical_pipeline]
            )
        ],
        [MedianImputer(NUMERIC_FEATURES)],
    )
    cleaned_df = cleaned_df.withColumns(
        {name: col(name).cast("int") for name in BINARY_COLUMNS}
    )
    return preprocessor, cleaned_df.select("origin", KEY, *AUGMENTED_FEATURES, LABEL)


def survey_augment_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_snapshot: bool = False,
) -> DataFrame:
    """Clean both labelled sources and the test rows together, and save a snapshot for later runs.

    The snapshot contains the tables ``train`` and ``test``, with a shared one-hot encoding in ``indicators``,
    and its feature names in ``indicator_names``. ``reports`` contains label counts per source and counts of
    unencoded 'No' values. With ``from_snapshot``, the existing snapshot is loaded instead of recomputed.
    """
    folder = JobFolder.open(spark, output_dir, "survey-augment")
    if not from_snapshot:
        _write_snapshot(
            folder,
            union_all(
                [read_survey(spark, data_dir), read_second_survey(spark, data_dir)]
            ),
        )
    snapshot = folder.read_snapshot()
    return union_all([snapshot["train"], snapshot["test"]]).drop("indicators")


def _write_snapshot(folder: JobFolder, survey_df: DataFrame) -> None:
    _, cleaned_df = clean_combined(survey_df)
    encoder = IndicatorEncoder(HIGH_CARDINALITY_COLUMNS).fit(
        cleaned_df.filter(is_train_row())
    )
    encoded_df = encoder.transform(cleaned_df).select(
        *cleaned_df.columns, encoder.as_vector().alias("indicators")
    )
    run_concurrently(
        folder.spark,
        lambda: folder.write_snapshot(
            train=encoded_df.filter(is_train_row()),
            test=encoded_df.filter(is_test_row()).drop(LABEL),
            indicator_names=encoder.names(),
        ),
        lambda: folder.write_reports(
            label_counts=lambda: _label_counts(cleaned_df),
            unencoded_answers=lambda: token_counts(
                cleaned_df.select(*AUGMENTED_FEATURES, LABEL), "No"
            ),
        ),
    )
