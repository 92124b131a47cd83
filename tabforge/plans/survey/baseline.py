"""Baseline preprocessing: numeric standardization, one-hot encoding and sleep duration features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    lit,
    size,
    transform,
)

from tabforge.functions.columns import col, constant
from tabforge.functions.derived import map_category
from tabforge.functions.vectors import sparse_vector
from tabforge.operators.encode import (
    IndicatorEncoder,
    IndicatorEncoderModel,
    Standardizer,
)
from tabforge.operators.frames import (
    numeric_columns,
    require_columns,
    stack,
    string_columns,
)
from tabforge.operators.impute import ConstantImputer, MedianImputer, SegmentImputer
from tabforge.operators.rare import RareRowRemover
from tabforge.plans.common import KEY
from tabforge.plans.survey.tables import (
    LABEL,
    NAME_COLUMN,
    NOT_APPLICABLE_DEFAULTS,
    SEGMENT_COLUMN,
    SLEEP_HOURS,
    SURVEY_TEST,
    SURVEY_TRAIN,
)
from tabforge.runtime import run_concurrently, materialize, create_small_df
from tabforge.sources.outputs import JobFolder
from tabforge.stages import Chain, Stage, fit_transform

SLEEP_COLUMN = "sleep_duration"
REQUIRED_COLUMNS = ["gender", "age", "city", SEGMENT_COLUMN, SLEEP_COLUMN]
SLEEP_FEATURES = [
    "sleep_hours",
    "is_recommended_sleep",
    "is_short_sleep",
    "is_long_sleep",
]


@dataclass(eq=False)
class SleepHoursParser(Stage):
    """Adds ``sleep_hours``, which is null for unrecognized sleep duration values."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "sleep_hours", map_category(SLEEP_COLUMN, SLEEP_HOURS, "double")
        )


@dataclass(eq=False)
class BaselineFeatures(Stage):
    """Fitted baseline preprocessor. Also adds a ``features`` vector, indexed as listed by :meth:`names`."""

    numbers: list[str]
    scaling: Chain
    indicators: IndicatorEncoderModel

    @classmethod
    def fit(cls, df: DataFrame) -> "BaselineFeatures":
        """Fit on training rows, choosing each column's preprocessing by its data type."""
        numeric_cols = numeric_columns(df, except_for=[KEY, LABEL])
        stages = [
            SegmentImputer(SEGMENT_COLUMN, NOT_APPLICABLE_DEFAULTS, overwrite=True),
            SleepHoursParser(),
            MedianImputer([*numeric_cols, "sleep_hours"], fallback=None),
            Standardizer(numeric_cols),
            ConstantImputer(dict.fromkeys(numeric_cols, 0.0)),
        ]
        (scaling, _), encoder = run_concurrently(
            df.sparkSession,
            lambda: fit_transform(df, lit(True), stages),
            lambda: IndicatorEncoder(
                string_columns(df, except_for=[NAME_COLUMN, SLEEP_COLUMN])
            ).fit(df),
        )
        return cls(numeric_cols, scaling, encoder)

    def names(self) -> DataFrame:
        """Return each feature's vector index (``place``), ``feature_name``, ``source_column`` and ``kind``."""
        indicator_names = self.indicators.names().withColumns(
            {"place": F.col("place") + len(self.numbers), "kind": lit("indicator")}
        )
        feature_rows = [
            (i, name, name, "numeric") for i, name in enumerate(self.numbers)
        ]
        feature_rows += [
            (i, name, SLEEP_COLUMN, "sleep")
            for i, name in zip(self._sleep_places(), SLEEP_FEATURES)
        ]
        schema = "place int, feature_name string, source_column string, kind string"
        return create_small_df(
            indicator_names.sparkSession, feature_rows, schema
        ).unionByName(indicator_names)

    def _sleep_places(self) -> range:
        start = len(self.numbers) + self.indicators.count
        return range(start, start + len(SLEEP_FEATURES))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        categorical_cols = self.indicators.vocabulary.columns
        require_columns(dataset, [*self.numbers, *categorical_cols, SLEEP_COLUMN])
        categorical_imputer = ConstantImputer(dict.fromkeys(categorical_cols, "Other"))
        encoded_df = Chain(
            [self.scaling, categorical_imputer, self.indicators]
        ).transform(dataset)
        hours = F.col("sleep_hours")
        sleep_flags = dict(
            zip(SLEEP_FEATURES[1:], (hours.between(7, 9), hours < 6, hours > 9))
        )
        indices = concat(
            constant(list(range(len(self.numbers))), "array<int>"),
            transform("hot_places", lambda index: index + len(self.numbers)),
            constant(list(self._sleep_places()), "array<int>"),
        )
        values = concat(
            array(*map(col, self.numbers)),
            array_repeat(lit(1.0), size("hot_places")),
            array(
                *(coalesce(F.col(name), lit(float("nan"))) for name in SLEEP_FEATURES)
            ),
        )
        return encoded_df.withColumns(
            {name: flag.cast("int") for name, flag in sleep_flags.items()}
        ).withColumn(
            "features", sparse_vector(self._sleep_places().stop, indices, values)
        )


def _drop_rare_rows(train_df: DataFrame) -> DataFrame:
    """Drop training rows with a null or rare value in any categorical column."""
    require_columns(train_df, REQUIRED_COLUMNS, SURVEY_TRAIN.name)
    df = train_df.drop(NAME_COLUMN)
    return materialize(RareRowRemover(string_columns(df)).fit(df).transform(df))


def survey_baseline_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop training rows with rare categories, then apply the same preprocessing to training and test rows.

    Writes the rows and their feature vectors to ``train_features`` and ``test_features``, the vector layout
    to ``feature_names`` and the fitted preprocessor to ``preprocessing``. The ``indicators`` column lists
    each row's active one-hot features.
    """
    train_df, test_df = SURVEY_TRAIN.read(spark, data_dir), SURVEY_TEST.read(
        spark, data_dir
    )
    require_columns(test_df, REQUIRED_COLUMNS, SURVEY_TEST.name)
    filtered_df = _drop_rare_rows(train_df)
    model = BaselineFeatures.fit(filtered_df)
    output_cols = [
        KEY,
        "features",
        *map(col, model.numbers),
        F.col("hot_names").alias("indicators"),
        *SLEEP_FEATURES,
    ]

    folder = JobFolder.open(spark, output_dir, "survey-baseline")
    train_df, test_df, *_ = run_concurrently(
        spark,
        lambda: folder.write_table(
            "train_features", model.transform(filtered_df).select(*output_cols, LABEL)
        ),
        lambda: folder.write_table(
            "test_features", model.transform(test_df).select(*output_cols)
        ),
        lambda: folder.write_table("feature_names", model.names().orderBy("place")),
        lambda: folder.write_model("preprocessing", model),
    )
    return stack({"train": train_df, "test": test_df}).drop("features")


def feature_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the output features of the fitted baseline preprocessor with their vector indices."""
    return BaselineFeatures.fit(
        _drop_rare_rows(SURVEY_TRAIN.read(spark, data_dir))
    ).names()
