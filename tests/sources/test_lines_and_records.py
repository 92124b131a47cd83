"""Tests for reading lines and records across file splits. All data is synthetic, some of it deliberately malformed."""

import csv
import gzip
import random
import re
from collections import Counter

import pytest

from tabforge.plans.episodes.ingest import ingest_episode_csv
from tabforge.plans.loans.ingest import (
    csv_type_inference,
    ingest_loan_folder,
    loan_csv_ingest,
)
from tabforge.plans.loans.tables import LOANS
from tabforge.runtime import session_setting
from tabforge.sources.delimited import read_csv
from tabforge.sources.lines import read_lines
from tabforge.sources.records import read_records
from tests.support import read_pandas

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
VALID_LINE = '7,30,5000,RENT,NA,"cars, ""new""",100,1.5,0.2,N,3,1'


def assert_lines_are_numbered(spark, directory, split_bytes):
    rng, expected = random.Random(split_bytes), []
    for name in ("a b+%41.csv", "empty.csv", "packed.csv.gz", "z.csv"):
        text = "".join(
            rng.choices(
                ["\n", "\r", "\r\n", "é", '"', "x"], k=0 if name == "empty.csv" else 25
            )
        )
        (directory / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        expected += [
            (name, line, line_no) for line_no, line in enumerate(text.splitlines(), 1)
        ]
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, split_bytes):
        lines_df = read_lines(spark, str(directory))
    assert sorted(lines_df.collect()) == [
        (line_id, *line) for line_id, line in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("split_bytes", [3, 1 << 27])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, split_bytes):
    assert_lines_are_numbered(spark, tmp_path, split_bytes)


def test_line_numbers_are_correct_when_splits_exceed_broadcast_limit(
    cramped_spark, tmp_path
):
    assert_lines_are_numbered(cramped_spark, tmp_path, 11)


def test_reads_files_recursively_and_reports_relative_paths(spark, tmp_path):
    file_names = ["a.csv", "2024/m 3+/a.csv", "day=1/a.csv", "day=2/a.csv"]
    for index, name in enumerate([*file_names, "_unfinished/a.csv"]):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"n\n{index}\n")
    for path, expected in {
        "": file_names,
        "day=*": file_names[2:],
        "day=1/a.csv": ["a.csv"],
    }.items():
        lines_df = read_lines(spark, f"{tmp_path}/{path}").select(
            "file_name", "line_no"
        )
        assert sorted(lines_df.collect()) == [
            (name, line_no) for name in sorted(expected) for line_no in (1, 2)
        ]
    for line_breaks in (False, True):
        df = read_csv(spark, str(tmp_path), "n int", line_breaks=line_breaks)
        assert sorted(row.n for row in df.collect()) == [0, 1, 2, 3]


def test_loan_folder_ingestion_is_idempotent(spark, tmp_path):
    (input_dir := tmp_path / "loan_lines.csv").mkdir()
    header = ",".join(LOANS.types)
    unclosed_quote_line = '8,30,"cut'
    non_numeric_line = VALID_LINE.replace("30", "thirty")
    (input_dir / "1.csv").write_bytes(
        f"{header}\r\n{unclosed_quote_line}\n\n{VALID_LINE}\r{VALID_LINE}".encode()
    )
    (input_dir / "2.csv").write_text(
        f"{header}\n{non_numeric_line}\n{VALID_LINE[1:]}\n"
    )
    valid_values = (7, 30, 5000, "RENT", None, 'cars, "new"', 100, 1.5, 0.2, "N", 3, 1)
    null_values = (None,) * 12
    for split_bytes in (90, 1 << 27):
        with session_setting(spark, MAX_PARTITION_BYTES_KEY, split_bytes):
            rows = ingest_loan_folder(
                spark, str(input_dir), str(tmp_path / "out")
            ).collect()
        assert sorted(rows) == [
            ("1.csv", 2, "bad_shape", unclosed_quote_line, *null_values),
            ("1.csv", 4, "ok", None, *valid_values),
            ("1.csv", 5, "ok", None, *valid_values),
            ("2.csv", 2, "bad_number", non_numeric_line, *null_values),
            ("2.csv", 3, "no_id", VALID_LINE[1:], *null_values),
        ]
    assert [
        spark.read.parquet(str(tmp_path / "out" / name)).count()
        for name in ("loans", "quarantine")
    ] == [2, 3]
    assert Counter(
        row.status for row in loan_csv_ingest(spark, str(tmp_path)).collect()
    ) == Counter(r[2] for r in rows)
    inferred_types = dict(
        csv_type_inference(spark, str(tmp_path))
        .select("column_name", "inferred_type")
        .collect()
    )
    assert [inferred_types[name] for name in ("id", "person_age", "loan_rate")] == [
        "bigint",
        "string",
        "double",
    ]


def field(cell):
    return (
        f'"{cell.replace('"', '""')}"'
        if cell is not None and re.search(r'\A\Z|\A"|[,\r\n]', cell)
        else cell or ""
    )


@pytest.mark.parametrize(
    ("split_bytes", "count", "session"),
    [(17, 25, "spark"), (1 << 27, 12_000, "cramped_spark")],
)
def test_free_text_round_trips_at_any_split_size(
    request, tmp_path, split_bytes, count, session
):
    spark = request.getfixturevalue(session)
    rng = random.Random(count)
    expected = []

    def generate_value():
        tokens = rng.choices(
            ['"', '"', ",", "\n", "\r\n", "\r", "\\", " ", "NA", "é"],
            k=rng.randrange(5),
        )
        return "".join(tokens) if rng.random() < 0.9 else None

    for name, line_ending in (("a.csv", "\n"), ("b.csv", "\r\n")):
        rows = [(generate_value(), generate_value()) for _ in range(count)] + [
            ('12" vinyl', "no quote\n" * 9)
        ]
        (tmp_path / name).write_bytes(
            line_ending.join(
                ["", "a,b", *(",".join(map(field, row)) for row in rows)]
            ).encode()
        )
        expected += rows
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, split_bytes), session_setting(
        spark, "spark.sql.files.minPartitionNum", 1
    ):
        actual_df = read_csv(
            spark,
            str(tmp_path),
            "a string, b string",
            line_breaks=True,
            missing_tokens=(),
        )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_episode_csv_is_split_across_tasks_and_matches_native_reader(
    spark, small_data, tmp_path
):
    episodes_pdf = read_pandas(small_data, "episodes_train").replace("", "empty")
    path = str(tmp_path / "episodes.csv")
    episodes_pdf.loc[::3, "episode_title"] = 'Part "one",\nand two'
    episodes_pdf.to_csv(path, index=False, quoting=csv.QUOTE_MINIMAL)
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, 100_000):
        ingested_df = ingest_episode_csv(spark, path, str(tmp_path))
    assert len(ingested_df.inputFiles()) > 5
    expected_df = spark.read.csv(
        path, ingested_df.schema, header=True, escape='"', multiLine=True
    )
    assert sorted(ingested_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("line_breaks", [False, True])
def test_quote_in_unquoted_field_is_literal(spark, tmp_path, line_breaks):
    (tmp_path / "a.csv").write_text('a,b\n12" vinyl,""\nsays ""hi"","x,"\n')
    df = read_csv(spark, str(tmp_path), "a string, b string", line_breaks=line_breaks)
    assert df.collect() == [('12" vinyl', ""), ('says ""hi""', "x,")]


def test_per_split_aggregation_uses_hash_aggregate(
    spark, tmp_path, monkeypatch, capsys
):
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n')
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    records = read_records(spark, str(tmp_path)).collect()
    assert sorted(row.raw_line for row in records) == ['1,"two\nlines"', "id,note"]
    physical_plans = capsys.readouterr().out
    assert "HashAggregate" in physical_plans and "SortAggregate" not in physical_plans
