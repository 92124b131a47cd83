"""Incrementally loaded tables, stored as one plain Parquet directory per batch number."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from tabforge.functions.columns import col
from tabforge.sources.files import list_directory
from tabforge.sources.versions import replacing

BATCH_COLUMN = "batch_no"
_COMPACTED_SUFFIX = "-all"


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to Parquet without repartitioning or sorting."""
    rows.write.parquet(path)


@dataclass(frozen=True)
class BatchStore:
    """Stores batches as ``batch_no=<n>`` partitions under one root. Supports one writer at a time.

    A ``batch_no=<n>-all`` partition is a compacted snapshot of everything up to that batch. Readers
    start at the latest snapshot, so a retention policy may delete earlier partitions.
    """

    spark: SparkSession
    root: str
    write_folder: Callable[[DataFrame, str], None] = write_parquet
    rewrite_at: int = 16

    def write(self, batch_no: int, rows: DataFrame) -> None:
        """Write a batch atomically, overwriting any existing batch with the same number."""
        self._write(f"{batch_no:010d}", rows)

    def last_number(self) -> int | None:
        """Return the highest batch number, or ``None`` if the store is empty."""
        return max(
            (
                int(
                    name.removeprefix(f"{BATCH_COLUMN}=").removesuffix(
                        _COMPACTED_SUFFIX
                    )
                )
                for name in self._current()
            ),
            default=None,
        )

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all rows, with a string ``batch_no`` that sorts in batch order. An empty store requires ``schema``."""
        paths = [f"{self.root}/{name}" for name in self._current()]
        if not (paths or schema):
            raise FileNotFoundError(f"no batch has been written to {self.root}")
        schema_ddl = schema or self.spark.read.parquet(paths[-1]).schema.toDDL()
        reader = self.spark.read.schema(f"{schema_ddl}, {BATCH_COLUMN} string")
        return (
            reader.option("basePath", self.root).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, by batch number."""
        df = self.read()
        latest_row = max_by(
            struct(*map(col, df.drop(BATCH_COLUMN).columns)), BATCH_COLUMN
        ).alias("_row")
        return df.groupBy(*map(col, keys)).agg(latest_row).select("_row.*")

    def rewrite_if_due(self, build_snapshot: Callable[[], DataFrame]) -> None:
        """Compact the table into one partition from ``build_snapshot`` once reads span ``rewrite_at`` partitions."""
        if len(self._current()) >= self.rewrite_at:
            self._write(
                f"{self.last_number():010d}{_COMPACTED_SUFFIX}", build_snapshot()
            )

    def _write(self, partition_value: str, rows: DataFrame) -> None:
        with replacing(
            self.spark, f"{self.root}/{BATCH_COLUMN}={partition_value}"
        ) as path:
            self.write_folder(rows, path)

    def _current(self) -> list[str]:
        partitions = [
            name
            for name in list_directory(self.spark, self.root)
            if name.startswith(f"{BATCH_COLUMN}=")
        ]
        return partitions[
            max(
                (
                    i
                    for i, name in enumerate(partitions)
                    if name.endswith(_COMPACTED_SUFFIX)
                ),
                default=0,
            ) :
        ]
