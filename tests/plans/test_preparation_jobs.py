"""Tests for preparation job outputs and for parity between CSV and Parquet inputs."""

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tabforge.operators.frames import MissingColumnsError
from tabforge.plans.episodes.tables import EPISODES_TRAIN
from tabforge.plans.loans.ingest import loan_csv_ingest
from tabforge.plans.loans.tables import LOANS
from tabforge.plans.participants.tables import PARTICIPANTS_TRAIN
from tabforge.plans.survey.augment import survey_augment_job
from tabforge.plans.survey.baseline import (
    SLEEP_FEATURES,
    BaselineFeatures,
    survey_baseline_job,
)
from tabforge.plans.survey.explore import column_inventory
from tabforge.plans.survey.tables import SURVEY_EXTRA, SURVEY_TEST, SURVEY_TRAIN
from tabforge.plans.workouts.prepare import BodyFeatures, workout_body_features
from tabforge.plans.workouts.tables import WORKOUTS_TRAIN
from tabforge.runtime import create_small_df
from tests.support import assert_same_rows, to_pandas

TABLES = [
    LOANS,
    SURVEY_TRAIN,
    SURVEY_EXTRA,
    EPISODES_TRAIN,
    WORKOUTS_TRAIN,
    PARTICIPANTS_TRAIN,
]
SLEEP_SCHEMA = "age double, segment string, sleep_duration string"


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_csv_input_matches_parquet(spark, small_data, tmp_path, table):
    arrow_table = pq.read_table(f"{small_data}/{table.name}.parquet")
    pyarrow.csv.write_csv(arrow_table, tmp_path / f"{table.name}.csv")
    expected_df = table.read(spark, small_data).replace(
        ["NA", "N/A", "NULL", "null", "None", "NaN", "nan"], None
    )
    assert_same_rows(table.read(spark, str(tmp_path)).toArrow(), expected_df.toArrow())


def test_loan_ingestion_is_idempotent(spark, odd_data, folder):
    for _ in range(2):
        status_counts = dict(
            loan_csv_ingest(spark, odd_data, folder.root)
            .groupBy("status")
            .count()
            .collect()
        )
        assert folder.read_table("loans").count() == status_counts.pop("ok")
        assert (
            dict(folder.read_table("quarantine").groupBy("reason").count().collect())
            == status_counts
        )
    assert folder.read_table("loans").dtypes == list(LOANS.types.items())
    assert folder.read_table("quarantine").columns == [
        "line_id",
        "file_name",
        "raw_line",
        "reason",
    ]


def test_baseline_vectors_match_feature_names_and_reloaded_model(
    spark, small_data, folder
):
    survey_baseline_job(spark, small_data, folder.root)
    feature_names = [
        row.feature_name for row in sorted(folder.read_table("feature_names").collect())
    ]
    transformed_df = folder.read_model("preprocessing").transform(
        SURVEY_TEST.read(spark, small_data)
    )
    vectors_by_id = dict(transformed_df.select("id", "features").collect())
    for row in folder.read_table("test_features").collect():
        expected = [
            row[name] if name in row else name in row.indicators
            for name in feature_names
        ]
        assert row.features.toArray().tolist() == expected
        assert row.features == vectors_by_id[row.id]


def test_parses_sleep_duration_into_hours_and_buckets(spark):
    durations = [
        "7-8 hours",
        "Less than 5 hours",
        "More than 8 hours",
        "sometimes",
        None,
    ]
    df = create_small_df(
        spark, [(20.0, "Student", text) for text in durations], SLEEP_SCHEMA
    )
    actual = BaselineFeatures.fit(df).transform(df).select(*SLEEP_FEATURES).collect()
    assert actual == [
        (7.5, 1, 0, 0),
        (4.0, 0, 1, 0),
        (9.0, 1, 0, 0),
        (7.5, 1, 0, 0),
        (7.5, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    "job", [survey_baseline_job, column_inventory, survey_augment_job]
)
def test_error_lists_missing_columns(spark, tiny_data, tmp_path, job):
    for table in (SURVEY_TRAIN, SURVEY_TEST, SURVEY_EXTRA):
        arrow_table = pq.read_table(f"{tiny_data}/{table.name}.parquet")
        columns_to_drop = ["age", "city"] if table is SURVEY_TEST else []
        pq.write_table(
            arrow_table.drop_columns(columns_to_drop),
            tmp_path / f"{table.name}.parquet",
        )
    with pytest.raises(
        MissingColumnsError, match="survey_test lacks the columns: age, city"
    ):
        job(spark, str(tmp_path))


def test_augmented_snapshot_uses_same_vector_layout_for_train_and_test(
    spark, odd_data, folder
):
    df = survey_augment_job(spark, odd_data, folder.root)
    snapshot = folder.read_snapshot()
    vectors = [
        row.indicators
        for split in ("train", "test")
        for row in snapshot[split].collect()
    ]
    assert len(vectors) == df.count()
    assert survey_augment_job(
        spark, folder.path("no-tables"), folder.root, from_snapshot=True
    ).sameSemantics(df)
    assert {(vector.size, vector.numNonzeros()) for vector in vectors} == {
        (snapshot["indicator_names"].count(), 3)
    }
    assert (
        to_pandas(folder.read_table("reports/label_counts")).n.sum()
        == snapshot["train"].count()
    )


def test_body_features_are_configurable(spark, tiny_data):
    config = BodyFeatures(bmi=False, log_duration=True, drop_height_and_weight=False)
    columns = set(workout_body_features(spark, tiny_data, config).columns)
    assert {"height", "weight", "log_duration"} <= columns
    assert not {"bmi", "temp_elevation"} & columns
