"""Exact time series summaries, updated incrementally from overlapping deliveries of sensor readings.

Exact quartiles cannot be maintained with bounded state, so the deduplicated readings are stored
and summaries are recomputed only for participants with new readings.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tabforge.operators.frames import align_columns
from tabforge.operators.joins import semi_join
from tabforge.plans.common import KEY
from tabforge.plans.sensors.readings import summarize_channels
from tabforge.plans.sensors.tables import SENSOR_SERIES
from tabforge.runtime import materialize
from tabforge.sources.batches import BATCH_COLUMN, BatchStore
from tabforge.sources.files import exists, read_json, write_json

READING_KEYS = [KEY, "step"]
DEFAULT_BUCKETS = 32

# Target rows per file in a delivery's buckets, and consecutive steps per chunk when splitting a long series.
_FILE_ROWS, _RUN_STEPS = 250_000, 1_024


class ReadingStore:
    """Manages the ``readings`` and ``summary`` tables under one root. Not safe for concurrent writers.

    Readings are hash-partitioned by participant into ``buckets`` directories, so a small delivery scans few of them.
    Choose ``buckets`` for the store's eventual size; an existing store keeps its original bucket count.
    Both tables are compacted after ``rewrite_at`` deliveries, which caps the number of batch directories to read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int = DEFAULT_BUCKETS,
        rewrite_at: int = 64,
    ):
        self._additions = BatchStore(
            spark, f"{root}/readings", write_buckets, rewrite_at
        )
        self._summaries = BatchStore(spark, f"{root}/summary", rewrite_at=rewrite_at)
        if not exists(spark, layout_path := f"{root}/layout.json"):
            write_json(spark, layout_path, {"buckets": buckets})
        self._buckets = read_json(spark, layout_path)["buckets"]

    def readings(self) -> DataFrame:
        """Return all deduplicated readings with their participant's ``bucket``."""
        return self._additions.read(f"{SENSOR_SERIES.schema}, bucket int").drop(
            BATCH_COLUMN
        )

    def summary(self) -> DataFrame:
        """Return statistics per participant and channel, with the ``last_delivery`` that updated them."""
        return self._summaries.latest([KEY, "channel"])

    def apply(self, delivery: DataFrame, delivery_no: int) -> None:
        """Merge a delivery idempotently, inserting only readings with a new id and step combination.

        New readings are published only after their summaries. If the run fails before that point,
        they still count as new, so retrying the delivery gives the same result.
        """
        incoming = align_columns(delivery, list(SENSOR_SERIES.types), "the delivery")
        incoming = incoming.withColumn(
            "bucket", pmod(xxhash64(KEY), lit(self._buckets)).cast("int")
        )
        stats = incoming.agg(
            count("*"),
            collect_set("bucket"),
            F.min(KEY),
            F.max(KEY),
            F.min("step"),
            F.max("step"),
        )
        row_count, buckets, min_id, max_id, min_step, max_step = stats.first()
        # These filters are pushed down to the scan to prune partitions and row groups.
        existing = self.readings().filter(
            col("bucket").isin(buckets) & col(KEY).between(min_id, max_id)
        )
        overlap = existing.filter(col("step").between(min_step, max_step))
        batch_id = (self._additions.last_number() or 0) + 1
        # Detect a replay from the keys alone to avoid shuffling the measurement columns.
        if (
            batch_id > 1
            and incoming.select(*READING_KEYS)
            .join(overlap, READING_KEYS, "left_anti")
            .isEmpty()
        ):
            return
        new_readings = materialize(
            _deduplicate_new_readings(
                incoming,
                overlap,
                files=row_count // (_FILE_ROWS * max(len(buckets), 1)) + 1,
            )
        )
        summaries = summarize_channels(
            semi_join(existing, new_readings.select(KEY)).unionByName(new_readings)
        )
        self._summaries.write(
            batch_id, summaries.withColumn("last_delivery", lit(delivery_no))
        )
        self._additions.write(batch_id, new_readings)
        self._summaries.rewrite_if_due(self.summary)
        self._additions.rewrite_if_due(
            lambda: self.readings().hint("rebalance", "bucket")
        )


def _deduplicate_new_readings(
    incoming: DataFrame, existing: DataFrame, files: int
) -> DataFrame:
    """Deduplicate incoming readings and drop those already stored.

    The single shuffle also partitions the result for writing ``files`` files per bucket.
    """
    existing_keys = existing.select("bucket", *READING_KEYS, lit(False).alias("is_new"))
    combined = incoming.withColumn("is_new", lit(True)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    with_file_id = combined.withColumn(
        "file", pmod(F.hash(KEY, expr(f"step DIV {_RUN_STEPS}")), lit(files))
    )
    dedup_window = Window.partitionBy("bucket", "file", *READING_KEYS).orderBy("is_new")
    ranked = with_file_id.repartition("bucket", "file").withColumn(
        "copy_no", row_number().over(dedup_window)
    )
    return ranked.filter("copy_no = 1 AND is_new").select(*incoming.columns)


def write_buckets(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``bucket`` and sorted by key. Each task writes one file per bucket it holds."""
    rows.sortWithinPartitions("bucket", *READING_KEYS).write.partitionBy(
        "bucket"
    ).parquet(path)


def merge_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    delivery_no: int,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge the sensor readings in ``data_dir`` into the store in ``output_dir``, and return its summaries."""
    store = ReadingStore(spark, output_dir, buckets)
    store.apply(SENSOR_SERIES.read(spark, data_dir), delivery_no)
    return store.summary()
