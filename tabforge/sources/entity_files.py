"""Executor-side Parquet I/O for ``<key>=<value>`` partition directories on a mounted file system."""

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
CHUNK_SCHEMA = "file string, piece bigint, pieces bigint"

# Partition directory names follow the Spark and Hive escaping rules.
_SPECIAL_CHAR_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_ESCAPE_SEQUENCE_PATTERN = re.compile("%([0-9A-Fa-f]{2})")
_CHUNK_BYTES = 64 << 20


def write_folders(
    batches: Iterator[pa.RecordBatch], root: str, key: str
) -> Iterator[pa.RecordBatch]:
    """Write rows presorted by a string partition key. Files are committed atomically and overwritten on retry."""
    task_context, file_count = TaskContext.get(), 0
    file_name = f"part-{task_context.partitionId():05d}.parquet"
    for value, runs in groupby(_runs(batches, key), itemgetter(0)):
        partition_dir = Path(
            root,
            f"{_escape_partition_value(key)}={_escape_partition_value(value) or HIVE_DEFAULT_PARTITION}",
        )
        partition_dir.mkdir(exist_ok=True)
        temp_path = partition_dir / f".{file_name}.{task_context.taskAttemptId()}"
        first_run = next(runs)
        with pq.ParquetWriter(
            temp_path, first_run[1].schema, store_schema=False
        ) as writer:
            for _, batch in chain([first_run], runs):
                writer.write_batch(batch)
        temp_path.replace(partition_dir / file_name)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def is_partitioned_by(root: str, key: str) -> bool:
    """Return whether ``root`` is partitioned by ``key``."""
    return (
        os.path.isdir(root) and next(_iter_partition_dirs(root, key), None) is not None
    )


def list_pieces(
    root: str, key: str, share: int, shares: int
) -> Iterator[tuple[str, int, int]]:
    """List the files in one hash shard of the partition directories, splitting large files into chunks."""
    for partition_dir in _iter_partition_dirs(root, key):
        if zlib.crc32(os.fsencode(partition_dir.name)) % shares == share:
            for file in _iter_data_files(partition_dir):
                num_chunks = -(-file.stat().st_size // _CHUNK_BYTES)
                yield from (
                    (os.path.relpath(file, root), chunk_index, num_chunks)
                    for chunk_index in range(num_chunks)
                )


def read_pieces(
    batches: Iterator[pa.RecordBatch], root: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the listed chunks, matching partition and file columns case-insensitively. Missing columns are null."""
    for chunk in chain.from_iterable(batch.to_pylist() for batch in batches):
        partition_pairs = (
            map(_unescape_partition_value, segment.split("=", 1))
            for segment in Path(chunk["file"]).parts[:-1]
            if "=" in segment
        )
        partition_values = {
            name.lower(): None if value == HIVE_DEFAULT_PARTITION else value
            for name, value in partition_pairs
        }
        with pq.ParquetFile(Path(root, chunk["file"])) as file:
            row_groups = range(chunk["piece"], file.num_row_groups, chunk["pieces"])
            for data_batch in (
                file.iter_batches(row_groups=row_groups, use_threads=False)
                if row_groups
                else ()
            ):
                columns = dict(
                    zip(map(str.lower, data_batch.schema.names), data_batch.columns)
                )
                columns |= {
                    name: pa.repeat(pa.scalar(value, pa.string()), len(data_batch))
                    for name, value in partition_values.items()
                }
                null_column = pa.nulls(len(data_batch))
                yield pa.record_batch(
                    [columns.get(name.lower(), null_column) for name in schema.names],
                    schema=schema,
                )


def _runs(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[key].fill_null(""))
        data_batch = batch.drop_columns(key)
        for value, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield value, data_batch[start:end]


def _iter_partition_dirs(root: str, key: str) -> Iterator[os.DirEntry]:
    prefix = f"{_escape_partition_value(key)}="
    with os.scandir(root) as entries:
        yield from (
            entry
            for entry in entries
            if entry.name.startswith(prefix) and entry.is_dir()
        )


def _iter_data_files(directory: os.DirEntry) -> Iterator[os.DirEntry]:
    for entry in os.scandir(directory):
        if not entry.name.startswith((".", "_")) and not entry.name.endswith(
            "._COPYING_"
        ):
            yield from _iter_data_files(entry) if entry.is_dir() else [entry]


def _escape_partition_value(text: str) -> str:
    return _SPECIAL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)


def _unescape_partition_value(text: str) -> str:
    return _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
