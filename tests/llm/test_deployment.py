"""Test the corpus jobs as deployed: the package exists only on the driver, and its code is serialized with the tasks."""

import os
import subprocess
import sys
from pathlib import Path

import tabforge

JOB_SCRIPT = """
import importlib.util, sys
root, data_dir = sys.argv[1:]
sys.path.append(root)

import corpus_pipeline
from tabforge.llm.__main__ import REPORTS
from tabforge.runtime import map_concurrently
from tabforge.session import build_session

settings = {"spark.checkpoint.dir": "shared", "spark.sql.shuffle.partitions": "2", "spark.driver.memory": "3g"}
settings["spark.driver.extraJavaOptions"] = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
spark = build_session("deployed", "local[4]", settings)
assert not spark.sparkContext.range(1).map(lambda _: importlib.util.find_spec("tabforge")).first()
jobs = [corpus_pipeline.run, *REPORTS.values()]
assert all(map_concurrently(spark, lambda job: job(spark, data_dir).collect(), jobs))
"""


def test_reports_and_pipeline_run_without_package_on_executors(tmp_path, tiny_data):
    command = [
        sys.executable,
        "-c",
        JOB_SCRIPT,
        str(Path(tabforge.__file__).parents[1]),
        tiny_data,
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        capture_output=True,
        text=True,
    )
    assert result.returncode == 0, result.stderr[-3_000:]
