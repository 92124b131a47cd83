"""Test lossless WARC round trips and record layouts used by other crawlers. All pages are synthetic."""

import gzip
import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from tabforge.llm.queries import archive_round_trip, get_reference_sql
from tabforge.llm.warc.archive_files import ArchiveFolder, resolve_folder
from tabforge.llm.warc.captures import assemble_captures
from tabforge.llm.warc.reader import read_records
from tabforge.llm.warc.writer import write_archives
from tabforge.runtime import session_setting, create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def record(record_type, record_id, *headers, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_round_trip_preserves_payload_bytes_with_one_gzip_member_per_record(
    spark, tmp_path
):
    rng = random.Random(1)
    bodies = [
        "".join(rng.choices(["\r", "\n", "\r\n", "\0", "é"], k=size % 12))
        for size in range(200)
    ]
    bodies += [
        None,
        record("response", "inner").decode(),
        "x" * (17 << 20),
        "\r\n\r" * 100_000,
    ]
    folder = tmp_path / "archives"
    write_archives(
        pages(
            spark, [(i, f"http://a.test/{i}", body) for i, body in enumerate(bodies)]
        ),
        str(folder),
    )
    captures = assemble_captures(read_records(spark, str(folder))).collect()
    assert Counter(
        (c.metadata[0].payload, c.request.http_head, c.response.payload)
        for c in captures
    ) == {
        (
            f"page-id: {i}\r\n".encode(),
            f"GET /{i} HTTP/1.1\r\nHost: a.test",
            (body or "").encode(),
        ): 1
        for i, body in enumerate(bodies)
    }
    member_prefixes = []
    for data in map(lambda file: file.read_bytes(), folder.glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            member_prefixes.append(decompressor.decompress(data)[:8])
            data = decompressor.unused_data
    assert member_prefixes == [b"WARC/1.1"] * 3 * len(bodies)


def test_deduplicates_large_payloads(any_spark, tmp_path):
    large_body = "é" * 500
    small_body = "x" * 999
    other_body = "y" * 2000
    rows = [(i, "http://a.test/", large_body) for i in range(100)] + [
        (100, None, small_body),
        (101, "", small_body),
        (102, "é", None),
    ]
    rows += [(200, "http://b.test/\r\nWARC-Type: x", other_body)] * 3 + [
        (None, None, other_body),
        (0, "http://a.test/", large_body),
    ]
    pages(any_spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    report = archive_round_trip(any_spark, str(tmp_path))
    assert_matches_sql(
        report.toArrow(), get_reference_sql("archive_round_trip"), str(tmp_path)
    )
    assert Counter(map(tuple, report.collect())) == Counter(expected_captures(rows))


def expected_captures(rows):
    page_id_by_payload = {}
    for page_id, _, html in sorted(
        rows, key=lambda row: -1 if row[0] is None else row[0], reverse=True
    ):
        payload = (html or "").encode()
        record_type = "revisit" if payload in page_id_by_payload else "response"
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), record_type, page_id_by_payload.get(payload)
        if len(payload) >= 1000:
            page_id_by_payload.setdefault(payload, page_id)


def test_duplicate_rows_are_written_by_multiple_tasks(cramped_spark, tmp_path):
    write_archives(
        pages(cramped_spark, [(7, "http://a.test/", "x" * 1000)] * 801),
        str(tmp_path / "archives"),
    )
    records_df = read_records(cramped_spark, str(tmp_path / "archives")).select(
        "archive", "record_id", "record_type"
    )
    archives, record_ids, record_types = zip(*records_df.collect())
    assert Counter(record_types) == {
        "request": 801,
        "response": 1,
        "revisit": 800,
        "metadata": 801,
    }
    assert len(set(record_ids)) == len(record_ids)
    assert max(Counter(archives).values()) < len(record_ids) / 2


def test_task_retry_replaces_archive_and_failed_writes_are_ignored(spark, tmp_path):
    def generate_records(*record_ids, fail_at_end=False):
        yield from (
            gzip.compress(record("resource", record_id)) for record_id in record_ids
        )
        if fail_at_end:
            raise ConnectionError

    folder = resolve_folder(spark, str(tmp_path))
    folder.write_archive(generate_records("a", "b"), partition=0, attempt=1)
    folder.write_archive(generate_records("b", "a"), partition=0, attempt=2)
    for partition in (0, 1):
        with pytest.raises(ConnectionError):
            folder.write_archive(
                generate_records("c", fail_at_end=True),
                partition,
                attempt=3 + partition,
            )
    assert [row.record_id for row in read_records(spark, str(tmp_path)).collect()] == [
        "<b>",
        "<a>",
    ]


def test_writer_accepts_path_or_archive_folder_and_refuses_to_overwrite(
    spark, tmp_path
):
    single_page_df = pages(spark, [(1, "http://a.test/", "text")])
    folders = {
        "crawl #1 100% é": f"file:{tmp_path}/crawl #1 100% é",
        "mounted": ArchiveFolder(
            SubTreeFileSystem(str(tmp_path), LocalFileSystem()), "mounted"
        ),
    }
    for name, folder in folders.items():
        write_archives(single_page_df, folder)
        assert sorted(file.name for file in (tmp_path / name).iterdir()) == [
            "_SUCCESS",
            "part-00000.warc.gz",
        ]
    with pytest.raises(FileExistsError):
        write_archives(single_page_df, str(tmp_path / "mounted"))


@pytest.mark.parametrize("split_bytes", [97, 1_000])
def test_reads_all_uncompressed_records_at_any_split_size(spark, tmp_path, split_bytes):
    blocks = {f"<r{i}>": b"\r\n" * (i % 7) + b"x" * (i % 3) for i in range(60)}
    (tmp_path / "a.warc").write_bytes(
        b"".join(record("resource", key[1:-1], block=b) for key, b in blocks.items())
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        assert (
            dict(
                read_records(spark, str(tmp_path))
                .select("record_id", "payload")
                .collect()
            )
            == blocks
        )


def test_joins_records_by_id_in_both_directions_across_archives(any_spark, tmp_path):
    first_archive = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("metadata", "m2", "WARC-Concurrent-To: <q1>"),
        record("revisit", "r2", "WARC-Refers-To:", "  <r1>"),
        record("revisit", "r3", "WARC-Refers-To: <elsewhere>"),
        record("request", "orphan", "WARC-Concurrent-To: <gone>"),
    ]
    second_archive = [
        record("response", "r1", "WARC-Concurrent-To: <q1>", block=b"body"),
        record(
            "metadata", "m1", "WARC-Concurrent-To: <r1>", "WARC-Concurrent-To: <r2>"
        ),
        record("request", "q2", "WARC-Concurrent-To: <r2>"),
        first_archive[3],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, first_archive)))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_archive)))
    captures_df = assemble_captures(
        with_conflicting_columns(read_records(any_spark, str(tmp_path)))
    )
    columns = [
        "response.record_id",
        "request.record_id",
        "metadata.record_id",
        "original.response.payload",
    ]
    assert sorted(map(tuple, captures_df.select(*columns).collect())) == [
        ("<r1>", "<q1>", ["<m1>", "<m2>"], None),
        ("<r2>", "<q2>", ["<m1>"], b"body"),
        ("<r3>", None, [], None),
    ]


@pytest.mark.parametrize(
    "content",
    [record("response", "r", block=b"0123456789")[:-9], b"<html>", b"WARC/1.0\r\n\r\n"],
)
def test_corrupt_archive_raises(spark, tmp_path, content):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(Exception, match=r"a\.warc\.gz: "):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archive_round_trip(spark, str(tmp_path)).collect() == []


def test_report_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        archive_round_trip(spark, small_data).toArrow(),
        get_reference_sql("archive_round_trip"),
        small_data,
    )
