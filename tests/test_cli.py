"""Tests for the CLI and the shared directory that jobs depend on."""

from types import SimpleNamespace

import pytest

from tabforge import cli, runtime
from tabforge.streaming.jobs import FileStreamSource


def test_severity_vote_uses_exact_search_unless_recall_is_set():
    argv = "severity-vote --data-dir in --output-dir out".split()
    assert cli.parse_command(argv)[1]["recall"] is None
    assert cli.parse_command([*argv, "--recall", "0.9"])[1]["recall"] == 0.9


def test_command_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.parse_command(["loans-prepare", "--data-dir", "in"])
    assert "--output-dir" in capsys.readouterr().err


def test_command_runs_job(tiny_data, folder, capsys):
    cli.main(["loans-prepare", "--data-dir", tiny_data, "--output-dir", folder.root])
    assert "indicators" in capsys.readouterr().out
    assert not folder.read_table("indicator_names").isEmpty()


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert runtime.new_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 classes"):
        runtime.collect_bounded(spark.range(4), 3, "classes")
