"""Write records to archive files, one file per partition.

Spark has no sink for raw bytes, so tasks write through Arrow's file systems. Each task attempt writes
to its own hidden temporary file, then renames it to the partition's file name. Readers never see a
partial archive, and a retried or speculative attempt overwrites earlier output instead of duplicating it.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, starmap
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tabforge.sources.files import qualify_path

_BUFFER_BYTES = 1 << 20

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class ArchiveFolder:
    """A folder of ``.warc.gz`` files at ``path`` on a file system accessible to all executors."""

    file_system: FileSystem
    path: str

    def write(self, df: DataFrame, serialize: Callable[..., bytes]) -> None:
        """Create the folder, write one archive per partition, then add a ``_SUCCESS`` marker.

        ``serialize`` converts a row's values to compressed records. Empty partitions are skipped.
        Raises ``FileExistsError`` if the folder already exists.
        """
        if self.file_system.get_file_info(self.path).type != FileType.NotFound:
            raise FileExistsError(f"{self.path} exists already")
        self.file_system.create_dir(self.path)
        archives = df.mapInArrow(
            partial(self._write_partition, serialize), "archive string"
        )
        archives.write.format("noop").mode("append").save()
        self.file_system.open_output_stream(f"{self.path}/_SUCCESS").close()

    def write_archive(
        self, records: Iterable[bytes], partition: int, attempt: int
    ) -> str:
        """Stream records to a temporary file, commit it as the partition's archive, and return the file name."""
        file_name = f"part-{partition:05d}.warc.gz"
        temp_path = f"{self.path}/.{file_name}.{attempt}.open"
        with self.file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for record in records:
                stream.write(record)
        self.file_system.move(temp_path, f"{self.path}/{file_name}")
        return file_name

    def _write_partition(
        self, serialize: Callable[..., bytes], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        context = TaskContext.get()
        records = starmap(serialize, rows)
        if (first_record := next(records, None)) is not None:
            file_name = self.write_archive(
                chain([first_record], records),
                context.partitionId(),
                context.taskAttemptId(),
            )
            yield pa.record_batch({"archive": [file_name]})


def resolve_folder(spark: SparkSession, folder: str) -> ArchiveFolder:
    """Resolve a Spark path to an ``ArchiveFolder`` on a shared mount, HDFS, S3, Google Cloud Storage or Azure."""
    uri = urlsplit(quote(qualify_path(spark, folder), safe="/:@"))
    scheme = _ARROW_SCHEMES.get(uri.scheme, uri.scheme)
    return ArchiveFolder(*FileSystem.from_uri(f"{scheme}://{uri.netloc}{uri.path}"))
