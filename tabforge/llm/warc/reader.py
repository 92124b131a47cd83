"""Read records from WARC archives.

Spark's text source opens and decompresses each archive in one task and streams it in chunks delimited
by blank lines. The task reassembles the chunks and frames records by their declared length, so it
buffers only a few records at a time regardless of archive size.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES, _RECORD_OVERHEAD = 8 << 20, 1024

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files at ``path``, returning one row per record.

    The columns are the ``archive`` file name, the header fields ``record_id``, ``record_type``,
    ``date``, ``target_uri``, ``concurrent_to`` (an array), ``refers_to`` and ``declared_digest``,
    and the content block. HTTP blocks are split into ``http_head`` and an undecoded ``payload``;
    other blocks go entirely into ``payload``. A malformed or truncated record fails the job.
    """
    is_compressed = all(
        file.endswith(".gz") for file in spark.read.text(path).inputFiles()
    )
    # Blank-line delimiters can overlap, so tasks reading splits of one file might disagree on the boundaries.
    delimiter = _BLANK_LINE if is_compressed else b"\n"
    chunk = concat(col("value").cast("binary"), lit(delimiter)).alias("piece")
    raw_chunks = spark.read.text(path, lineSep=delimiter.decode())
    chunks = raw_chunks.select(
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        chunk,
    )
    if not is_compressed:
        # Spark splits uncompressed files across tasks, but records can only be framed from the start of a file.
        repartitioned = chunks.withColumn(
            "place", monotonically_increasing_id()
        ).repartition("file_path")
        chunks = repartitioned.sortWithinPartitions(
            "file_path", "file_block_start", "place"
        )
    return chunks.select("file_name", "piece").mapInArrow(
        _read_record_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffer, buffered_bytes = [], 0
    for archive, archive_chunks in groupby(chunks, itemgetter(0)):
        for record in _parse_records(
            archive, io.BufferedReader(_ChunkStream(map(itemgetter(1), archive_chunks)))
        ):
            buffer.append(record)
            buffered_bytes += len(record["payload"]) + _RECORD_OVERHEAD
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _parse_records(archive: str, stream: io.BufferedReader) -> Iterator[dict]:
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(
                f"{archive}: expected a record, found {version_line[:40]!r}"
            )
        header = _read_header(stream)
        fields = dict(header)
        record_id = fields.get("warc-record-id")
        length = fields.get("content-length", "")
        if record_id is None or not length.isdecimal():
            raise ValueError(f"{archive}: a record lacks its id or length")
        http_head = None
        payload = stream.read(int(length))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"{archive}: record {record_id} does not have its declared length"
            )
        if fields.get("content-type", "").lower().startswith("application/http"):
            head, _, payload = payload.partition(_BLANK_LINE)
            http_head = head.decode("latin-1")
        yield {
            "archive": archive,
            "record_id": record_id,
            "record_type": fields.get("warc-type"),
            "date": fields.get("warc-date"),
            "target_uri": fields.get("warc-target-uri"),
            "concurrent_to": [
                value for name, value in header if name == "warc-concurrent-to"
            ],
            "refers_to": fields.get("warc-refers-to"),
            "declared_digest": fields.get("warc-payload-digest"),
            "http_head": http_head,
            "payload": payload,
        }


def _read_header(stream: io.BufferedReader) -> list[tuple[str, str]]:
    """Read header fields up to the next blank line, lowercasing names and unfolding continuation lines."""
    lines = []
    while line := stream.readline().rstrip(b"\r\n"):
        if lines and line.startswith((b" ", b"\t")):
            lines[-1] += b" " + line.strip()
        else:
            lines.append(line)
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    return [(name.lower(), value.strip()) for name, _, value in fields]


class _ChunkStream(io.RawIOBase):
    """A readable stream over byte chunks, which must be non-empty."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = iter(chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(target), len(chunk))
        target[:size], self._rest = chunk[:size], chunk[size:]
        return size
