"""A job's output directory: tables, reports, predictions, models, snapshots and run history."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from tabforge.functions.columns import col
from tabforge.runtime import map_concurrently, new_scratch_dir
from tabforge.sources.files import list_directory, read_json, rename, write_json
from tabforge.sources.versions import VersionStore, replacing
from tabforge.stages import Stage

logger = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class JobFolder:
    """Reads and writes named outputs under a root directory.

    Each output has a stable path that any tool can read, and writing it again replaces the previous
    output. With ``one_file``, predictions go to ``<name>.csv`` instead of a directory of part files.
    """

    spark: SparkSession
    root: str
    one_file: bool = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        output_dir: str | None,
        job_name: str,
        one_file: bool = False,
    ) -> "JobFolder":
        """Open ``output_dir``, defaulting to a new directory in shared scratch space."""
        folder = cls(
            spark, str(output_dir or new_scratch_dir(spark, job_name)), one_file
        )
        logger.info("%s writes to %s", job_name, folder.root)
        return folder

    def path(self, name: str) -> str:
        """Resolve a file or output name against the root. Absolute paths and URLs are returned unchanged."""
        return name if name.startswith("/") or ":/" in name else f"{self.root}/{name}"

    def write_table(
        self, name: str, df: DataFrame, divided_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by ``divided_by``, and read it back."""
        if df.isLocal():
            # Small local results are easiest to read from a single file that preserves row order.
            df = df.coalesce(1)
        with replacing(self.spark, self.path(name)) as path:
            df.write.partitionBy(*divided_by).parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(self.path(name))
        return stored.select(*map(col, df.columns)) if divided_by else stored

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table. Use ``reports/<name>`` to read a report."""
        return self.spark.read.parquet(self.path(name))

    def write_reports(self, **reports: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build report tables concurrently and write each to ``reports/<name>``."""
        stored = map_concurrently(
            self.spark,
            lambda name: self.write_table(f"reports/{name}", reports[name]()),
            reports,
        )
        return dict(zip(reports, stored))

    def write_figures(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log a small set of metrics and write them to ``reports/<name>.json``."""
        logger.info("%s: %s", name, metrics)
        write_json(self.spark, self.path(f"reports/{name}.json"), metrics)

    def read_figures(self, name: str) -> dict:
        """Read the latest metrics written under ``name``."""
        return read_json(self.spark, self.path(f"reports/{name}.json"))

    def write_predictions(self, df: DataFrame, name: str = "predictions") -> DataFrame:
        """Write predictions as CSV with a header and read them back."""
        if self.one_file:
            return self.write_csv_file(df, f"{name}.csv")
        with replacing(self.spark, self.path(name)) as path:
            df.write.csv(path, **CSV_OPTIONS)
        return self.spark.read.csv(self.path(name), schema=df.schema, **CSV_OPTIONS)

    def write_csv_file(self, df: DataFrame, name: str) -> DataFrame:
        """Write a single CSV file, sorted by all columns, and read it back.

        Rows are computed in parallel but written by one task, so use this only for narrow results.
        """
        with replacing(self.spark, self.path(name)) as path:
            parts_dir = f"{path}-parts"
            df.repartition(1).sortWithinPartitions(*map(col, df.columns)).write.csv(
                parts_dir, **CSV_OPTIONS
            )
            (part_file,) = (
                file
                for file in list_directory(self.spark, parts_dir)
                if file.endswith(".csv")
            )
            rename(self.spark, f"{parts_dir}/{part_file}", path)
        return self.spark.read.csv(self.path(name), schema=df.schema, **CSV_OPTIONS)

    def write_model(self, name: str, model: Stage) -> str:
        """Save a fitted stage or pipeline and return its path."""
        with replacing(self.spark, self.path(name)) as path:
            model.write().session(self.spark).save(path)
        return self.path(name)

    def read_model(self, name: str = "model") -> Stage:
        """Load a saved stage or pipeline."""
        return Stage.read().session(self.spark).load(self.path(name))

    def write_snapshot(self, **tables: DataFrame) -> None:
        """Write prepared tables as a single snapshot so that later runs can skip preprocessing."""
        with replacing(self.spark, self.path("snapshot")) as path:
            map_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{path}/tables/{name}"),
                tables,
            )

    def read_snapshot(self) -> dict[str, DataFrame]:
        """Read the tables of the latest complete snapshot."""
        path = self.path("snapshot/tables")
        if not (names := list_directory(self.spark, path)):
            raise FileNotFoundError(f"{self.root} has no snapshot")
        return {name: self.spark.read.parquet(f"{path}/{name}") for name in names}

    def append_history(self, name: str, entry: DataFrame) -> DataFrame:
        """Append ``entry`` with the next ``run_no`` and a timestamp, and return the full history."""
        history = VersionStore(self.spark, self.path(name))
        prev_paths = list(history.published())
        run_df = entry.select(
            lit(len(prev_paths) + 1).alias("run_no"),
            current_timestamp().alias("logged_at"),
            "*",
        )
        with history.publishing() as path:
            run_df.write.parquet(path)
        return self.spark.read.schema(run_df.schema).parquet(*prev_paths, path)
