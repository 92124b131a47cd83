"""Tests for ingesting CSV files with differing schemas. All data is synthetic, much of it deliberately malformed."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tabforge.plans.participants.tables import PARTICIPANTS_TRAIN
from tabforge.plans.survey.tables import SURVEY_EXTRA
from tabforge.runtime import session_setting, create_small_df
from tabforge.sources.intake import STATUSES, CsvIngestor, TooManyBadRecordsError
from tabforge.sources.tables import Table
from tests.sources.test_lines_and_records import MAX_PARTITION_BYTES_KEY, field

NOTES = Table("notes", {"id": "bigint", "free_text": "string", "score": "double"})
INTAKE = CsvIngestor(NOTES, "id", optional=["score"])

# Maps each file name to (header, is_valid).
HEADERS = {
    "a.csv": (["id", "free_text", "score"], True),
    "north/a.csv": (["Score", "other, ignored", " ID ", "Free Text"], True),
    "north/2024/a.csv": (["free_text", "id"], True),
    "lacking.csv": (["id", "score"], False),
    "twice.csv": (["id", "free_text", "score", "SCORE"], False),
}


def generate_record(rng, header, line_breaks):
    """Return a random CSV record as bytes, with its expected status and parsed values."""
    status = rng.choice(["ok", "ok", *STATUSES[1:]])
    tokens = ['"', ",", " ", "é", *["\n", "\r\n"] * line_breaks]
    text = rng.choice([None, "".join(rng.choices(tokens, k=rng.randrange(6)))])
    key = rng.randrange(5)
    score = rng.choice([None, 0.25])
    encoded_values = {
        "id": {"no_id": "NA", "bad_number": "1.5"}
        .get(status, rng.choice([f"{key}", f'"{key}.0"']))
        .encode(),
        "free_text": (
            "café".encode("latin-1")
            if status == "bad_encoding"
            else field(text).encode()
        ),
        "score": str(score).encode(),
    }
    fields = [
        encoded_values.get(NOTES.column_for(name), b'12" vinyl') for name in header
    ] + [b""] * (status == "bad_shape")
    return b",".join(fields), status, (key, text, score if len(header) > 2 else None)


def write_csv_files(directory, line_breaks):
    """Write a CSV file for each entry in HEADERS and return the expected parsed rows."""
    rng, expected = random.Random(1), []
    for file_name, (header, is_valid) in HEADERS.items():
        content = ",".join(map(field, header)).encode("utf-8-sig")
        if not is_valid:
            expected.append(
                (file_name, 1, "bad_header", ",".join(header), None, None, None)
            )
        for _ in range(40):
            content += rng.choice([b"\n", b"\r\n", b"\n\n"])
            record, status, values = generate_record(rng, header, line_breaks)
            status = status if is_valid else "bad_header"
            expected_fields = (
                (None, *values)
                if status == "ok"
                else (record.decode(errors="replace"), None, None, None)
            )
            expected.append(
                (file_name, content.count(b"\n") + 1, status, *expected_fields)
            )
            content += record
        (directory / file_name).parent.mkdir(parents=True, exist_ok=True)
        (directory / file_name).write_bytes(content)
    return expected


@pytest.mark.parametrize("line_breaks", [False, True])
@pytest.mark.parametrize(
    ("split_bytes", "session"), [(101, "spark"), (1 << 27, "cramped_spark")]
)
def test_parse_returns_location_status_and_values_per_record(
    request, tmp_path, line_breaks, split_bytes, session
):
    spark = request.getfixturevalue(session)
    expected = write_csv_files(tmp_path, line_breaks)
    ingestor = replace(INTAKE, table=replace(NOTES, line_breaks=line_breaks))
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, split_bytes):
        parsed_df = ingestor.parse(spark, str(tmp_path))
    assert {row[2] for row in expected} == set(STATUSES)
    assert Counter(map(tuple, parsed_df.collect())) == Counter(expected)


def test_exceeding_bad_record_threshold_leaves_table_unchanged(
    folder, tmp_path_factory
):
    input_dir = tmp_path_factory.mktemp("files")
    (input_dir / "a.csv").write_text("free_text,id\ngood,1\nbad,one\n")
    assert sorted(INTAKE.load(str(input_dir), folder, max_bad_share=0.5).collect()) == [
        ("a.csv", 2, "ok", None, 1, "good", None),
        ("a.csv", 3, "bad_number", "bad,one", None, None, None),
    ]
    (input_dir / "b.csv").write_text('id,free_text\n2,new\n3,"cut\n')
    (input_dir / "c.csv").write_text("4,no header\n")
    with pytest.raises(TooManyBadRecordsError, match="3 of 5"):
        INTAKE.load(str(input_dir), folder, max_bad_share=0.5)
    assert folder.read_table("notes").collect() == [("a.csv", 2, 1, "good", None)]
    assert folder.read_table("quarantine").count() == 3
    assert sorted(folder.read_table("reports/files").collect()) == [
        ("a.csv", 2, 0, 0, 0, 1, 0, 1, 3),
        ("b.csv", 2, 0, 0, 1, 0, 0, 1, 3),
        ("c.csv", 1, 1, 0, 0, 0, 0, 0, 1),
    ]


def test_files_without_records_produce_empty_result(folder, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    (input_dir / "a.csv").write_text("id,free_text,score\n")
    (input_dir / "b.csv").touch()
    assert (
        CsvIngestor(NOTES, "id").load(str(input_dir), folder, max_bad_share=0).collect()
        == []
    )


def test_out_of_range_threshold_raises_before_reading(folder):
    with pytest.raises(ValueError, match="between 0 and 1"):
        INTAKE.load("nowhere", folder, max_bad_share=5)


@pytest.mark.parametrize("table", [SURVEY_EXTRA, PARTICIPANTS_TRAIN])
def test_spark_header_normalization_matches_python(spark, table):
    headers = [
        "Work/Study Hours",
        "Basic_Demos-Enroll_Season",
        " Größe ?",
        "",
        *table.types,
        *table.spellings,
    ]
    df = create_small_df(spark, zip(headers), "header string").select(
        "header", table.column_in(col("header"))
    )
    assert dict(df.collect()) == {
        header: table.column_for(header) for header in headers
    }
