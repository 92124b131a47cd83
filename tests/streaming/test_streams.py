"""Verify that streaming results match batch results regardless of arrival order, batching and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, raise_error, when

from tabforge.operators.profile import category_counts
from tabforge.plans.episodes.tables import EPISODES_TEST
from tabforge.plans.scoring import score_with_saved_model
from tabforge.plans.sensors.readings import summarize_channels, series_summary
from tabforge.plans.sensors.tables import SENSOR_SERIES
from tabforge.plans.survey.tables import CATEGORICAL_COLUMNS, SURVEY_TRAIN
from tabforge.runtime import session_setting
from tabforge.streaming import deliveries, jobs
from tabforge.streaming.deliveries import ReadingStore
from tabforge.streaming.sinks import read_upsert_table
from tests.support import assert_same_rows


@pytest.fixture
def stream(odd_data, tmp_path):
    """Stream a table to a job in two out-of-order halves, simulating a crash between them."""

    def run_stream(table_name, start_query):
        table = pq.read_table(f"{odd_data}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "out"
        input_dir.mkdir()
        pq.write_table(table[len(table) // 2 :], input_dir / "first.parquet")
        start_query(
            jobs.FileStreamSource(str(input_dir)), str(output_dir)
        ).awaitTermination()
        # Clear the checkpoint commit log so the already written micro-batch is replayed on restart.
        for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        pq.write_table(table[: len(table) // 2], input_dir / "second.parquet")
        start_query(
            jobs.FileStreamSource(str(input_dir)), str(output_dir)
        ).awaitTermination()
        return str(output_dir)

    return run_stream


def test_streaming_statistics_match_batch(spark, odd_data, stream):
    output_dir = stream(
        "sensor_series",
        lambda source, sink_path: jobs.summarise_readings(spark, source, sink_path),
    )
    expected_df = series_summary(spark, odd_data).drop("q25", "median", "q75")
    assert_same_rows(
        read_upsert_table(spark, output_dir).toArrow(), expected_df.toArrow()
    )


def test_streaming_counts_match_batch(spark, odd_data, stream):
    output_dir = stream(
        "survey_train",
        lambda source, sink_path: jobs.count_answers(spark, source, sink_path),
    )
    counts_df = category_counts(
        SURVEY_TRAIN.read(spark, odd_data), CATEGORICAL_COLUMNS, key="id"
    )
    assert_same_rows(
        read_upsert_table(spark, output_dir).toArrow(),
        counts_df.selectExpr("*", "n >= 100 AS is_frequent").toArrow(),
    )


def test_handles_overlapping_interrupted_and_replayed_deliveries(
    spark, odd_data, tmp_path, monkeypatch
):
    readings_df = SENSOR_SERIES.read(spark, odd_data)
    store = ReadingStore(spark, str(tmp_path), buckets=2, rewrite_at=2)
    store.apply(readings_df.filter("step < 100"), 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deliveries, "write_buckets", lambda *_: 1 / 0)
        ReadingStore(spark, str(tmp_path)).apply(readings_df.filter("step >= 50"), 2)
    store.apply(readings_df.filter("step >= 50"), 2)
    files_before_replay = set(tmp_path.rglob("*"))
    summary_df = deliveries.merge_delivery(spark, odd_data, str(tmp_path), 3, buckets=2)

    assert set(tmp_path.rglob("*")) == files_before_replay
    assert all(
        "batch_no=0000000002-all" in file for file in store.readings().inputFiles()
    )
    assert store.readings().count() == readings_df.distinct().count()
    last_delivery_df = readings_df.groupBy("id").agg(
        expr("IF(max(step) >= 100, 2, 1) AS last_delivery")
    )
    assert_same_rows(
        summary_df.toArrow(),
        summarize_channels(readings_df.distinct())
        .join(last_delivery_df, "id")
        .toArrow(),
    )


def test_single_participant_delivery_writes_one_bucket_and_twelve_summary_rows(
    spark, tiny_data, tmp_path
):
    readings_df = SENSOR_SERIES.read(spark, tiny_data)
    store = ReadingStore(spark, str(tmp_path))
    store.apply(readings_df, 1)
    store.apply(
        readings_df.orderBy("id", "step").limit(1).withColumn("step", lit(10**12)), 2
    )
    assert len(list(tmp_path.glob("readings/batch_no=0000000002/bucket=*"))) == 1
    assert (
        spark.read.parquet(str(tmp_path / "summary" / "batch_no=0000000002")).count()
        == 12
    )


def test_replayed_delivery_is_deduplicated_using_only_key_columns(spark, tmp_path):
    key_exprs = {"id": "string(id % 3)", "step": "id"}
    column_exprs = (
        f"CAST({key_exprs.get(name, 1)} AS {dtype}) AS {name}"
        for name, dtype in SENSOR_SERIES.types.items()
    )
    readings_df = spark.range(30).selectExpr(*column_exprs)
    store = ReadingStore(spark, str(tmp_path), buckets=2)
    store.apply(readings_df.union(readings_df), 1)
    raise_on_read = when(
        col("step") >= 0, raise_error("a measurement was read")
    ).otherwise(col("motion"))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        store.apply(readings_df.withColumn("motion", raise_on_read), 2)
    assert sorted(row.step for row in store.readings().collect()) == list(range(30))
    assert {row.last_delivery for row in store.summary().collect()} == {1}
