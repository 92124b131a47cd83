"""Exactly-once streaming sinks on plain Parquet.

On restart, Spark replays the last uncommitted micro-batch with the same rows. Both sinks are
idempotent, so no row is lost or duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabforge.sources.batches import BatchStore
from tabforge.sources.files import read_json, write_json


def _start_query(
    writer: DataStreamWriter, root: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_upsert_sink(
    agg_df: DataFrame,
    keys: Sequence[str],
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, writing one directory of updated rows per micro-batch.

    With a ``trigger_interval`` such as '1 minute', the query keeps running; otherwise it stops once caught up.
    """
    store = BatchStore(agg_df.sparkSession, f"{root}/rows")
    write_json(store.spark, f"{root}/keys.json", list(keys))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.write(batch_id, batch_df)
        store.rewrite_if_due(lambda: store.latest(keys))

    return _start_query(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        root,
        trigger_interval,
    )


def read_upsert_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the table written by :func:`start_upsert_sink`, as of its last complete batch."""
    return BatchStore(spark, f"{root}/rows").latest(
        read_json(spark, f"{root}/keys.json")
    )


def start_append_sink(
    df: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a table. The file sink's metadata log hides files from uncommitted batches."""
    return _start_query(
        df.writeStream.format("parquet").option("path", f"{root}/rows"),
        root,
        trigger_interval,
    )


def read_append_table(spark: SparkSession, root: str) -> DataFrame:
    """Read all rows written by :func:`start_append_sink`."""
    return spark.read.parquet(f"{root}/rows")
