"""Verify that outputs are replaced atomically and that output from earlier runs is never deleted."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tabforge.runtime import create_small_df
from tabforge.sources.batches import BatchStore
from tabforge.sources.outputs import JobFolder


def make_failing_df(spark):
    return spark.range(3).selectExpr(
        "IF(id < 2, id, raise_error('stopped on purpose')) AS id"
    )


def test_overwrite_exposes_latest_output_and_archives_previous(spark, folder, tmp_path):
    for num_rows in (5, 2):
        folder.write_table("numbers", spark.range(num_rows))
        folder.write_predictions(spark.range(num_rows))
    for df in (
        spark.read.parquet(f"{tmp_path}/numbers"),
        spark.read.csv(f"{tmp_path}/predictions", header=True),
    ):
        assert (df.columns, df.count()) == (["id"], 2)
    (archive_path,) = tmp_path.glob("_history/numbers/*/replaced")
    assert spark.read.parquet(str(archive_path)).count() == 5


def test_refuses_to_overwrite_unmanaged_directory(spark, folder, tmp_path):
    for name in ("theirs", "empty"):
        (tmp_path / name).mkdir()
    (tmp_path / "theirs" / "notes.txt").touch()
    assert folder.write_table("empty", spark.range(1)).count() == 1
    with pytest.raises(FileExistsError, match="not the output of an earlier run"):
        folder.write_table("theirs", spark.range(1))


def test_failed_write_keeps_previous_snapshot_current(spark, folder):
    with pytest.raises(FileNotFoundError, match="snapshot"):
        folder.read_snapshot()
    folder.write_snapshot(train=spark.range(5), test=spark.range(1))
    with pytest.raises(PySparkException, match="stopped on purpose"):
        folder.write_snapshot(train=spark.range(9), test=make_failing_df(spark))
    assert {name: df.count() for name, df in folder.read_snapshot().items()} == {
        "train": 5,
        "test": 1,
    }


def test_writes_predictions_as_single_sorted_file(spark, tmp_path):
    folder = JobFolder(spark, str(tmp_path), one_file=True)
    df = create_small_df(
        spark, [("1e3", 0.1), ("007", 2.5)], "id string, y double"
    ).repartition(2)
    assert folder.write_predictions(df.limit(0)).collect() == []
    assert sorted(folder.write_predictions(df).collect()) == sorted(df.collect())
    assert (tmp_path / "predictions.csv").read_text() == "id,y\n007,2.5\n1e3,0.1\n"


def test_history_is_append_only(spark, folder):
    initial_history = folder.append_history(
        "scores", spark.sql("SELECT 0.5D AS auc")
    ).collect()
    history = sorted(
        folder.append_history("scores", spark.sql("SELECT 0.7D AS auc")).collect()
    )
    assert history[:1] == initial_history
    assert (history[1].run_no, history[1].auc) == (2, 0.7)
    assert history[0].logged_at <= history[1].logged_at


def make_key_value_df(spark, values_by_key):
    return create_small_df(spark, values_by_key.items(), "key string, n int")


def test_batches_write_only_changes_and_compaction_limits_directories_read(
    spark, tmp_path
):
    store = BatchStore(spark, str(tmp_path), rewrite_at=4)
    expected = {}
    initial_batch = dict.fromkeys([*map(str, range(1_000)), None], 0)
    for batch_no, changes in enumerate(
        [initial_batch, {None: 1}, {}, {"1": 2, "new": 2}, {"1": 3}, {"new": 5}], 7
    ):
        store.write(batch_no, make_key_value_df(spark, changes))
        store.rewrite_if_due(lambda: store.latest(["key"]))
        expected |= changes
        assert spark.read.parquet(
            str(tmp_path / f"batch_no={batch_no:010d}")
        ).count() == len(changes)
    latest_df = store.latest(["key"])
    assert dict(latest_df.collect()) == expected and latest_df.count() == len(expected)
    assert len({Path(file).parent for file in latest_df.inputFiles()}) == 3


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no batch"):
        store.read()
    for _ in range(2):
        store.write(0, spark.range(1))
    with pytest.raises(PySparkException, match="stopped on purpose"):
        store.write(1, make_failing_df(spark))
    assert (store.last_number(), store.read().count()) == (0, 1)
