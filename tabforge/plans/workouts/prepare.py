"""Feature engineering and fold assignment for workouts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabforge.functions.derived import (
    body_mass_index,
    temperature_elevation,
    to_log_scale,
)
from tabforge.operators.encode import CategoryEncoder
from tabforge.operators.frames import require_columns
from tabforge.operators.split import assign_folds
from tabforge.plans.common import KEY, is_train_row, read_train_and_test
from tabforge.plans.workouts.tables import (
    LABEL,
    NUMERIC_FEATURES,
    WORKOUTS_TEST,
    WORKOUTS_TRAIN,
)
from tabforge.stages import Stage, fit_transform


@dataclass(eq=False)
class BodyFeatures(Stage):
    """Adds the enabled derived features and optionally drops height and weight in favour of BMI."""

    bmi: bool = True
    temp_elevation: bool = False
    log_duration: bool = False
    drop_height_and_weight: bool = True

    @property
    def measures(self) -> list[str]:
        """The names of the numeric feature columns this stage outputs."""
        return [
            *(name for name in NUMERIC_FEATURES if name not in self._dropped()),
            *self._switched_on(),
        ]

    def _switched_on(self) -> list[str]:
        return [
            name
            for name in ("bmi", "temp_elevation", "log_duration")
            if getattr(self, name)
        ]

    def _dropped(self) -> list[str]:
        return ["height", "weight"] if self.drop_height_and_weight else []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, NUMERIC_FEATURES, "the workout table")
        feature_exprs = {
            "bmi": body_mass_index("weight", "height"),
            "temp_elevation": temperature_elevation("body_temp"),
            "log_duration": to_log_scale("duration"),
        }
        enabled_features = (
            feature_exprs[name].alias(name) for name in self._switched_on()
        )
        return dataset.select("*", *enabled_features).drop(*self._dropped())


RAW_FEATURES = BodyFeatures(bmi=False, drop_height_and_weight=False)
WITH_BMI = BodyFeatures()
ALL_FEATURES = BodyFeatures(temp_elevation=True, log_duration=True)


def workout_body_features(
    spark: SparkSession, data_dir: str, body_features: BodyFeatures = ALL_FEATURES
) -> DataFrame:
    """Return training and test workouts with derived features (all by default) and encoded sex."""
    workouts_df = read_train_and_test(spark, data_dir, WORKOUTS_TRAIN, WORKOUTS_TEST)
    _, features_df = fit_transform(
        workouts_df,
        is_train_row(),
        [CategoryEncoder(["sex"], suffix="_code"), body_features],
    )
    return features_df.select(
        "origin",
        KEY,
        "sex_code",
        *body_features.measures,
        to_log_scale(LABEL).alias("log_calories")
    )


def kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign workouts to shuffled, reproducible folds of equal size."""
    return assign_folds(
        WORKOUTS_TRAIN.read(spark, data_dir).select(KEY), KEY, folds, seed
    )
