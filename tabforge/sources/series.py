"""Time series partitioned by entity into Hive-style ``<key>=<value>`` directories.

This layout produces many small files. On a mounted file system, Hadoop spawns processes for each file it
writes, and Spark commits and lists them all centrally. In that case, tasks do their own file I/O instead.
"""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabforge.functions.columns import col, quoted
from tabforge.runtime import register_pickle_by_value, session_setting
from tabforge.sources import entity_files
from tabforge.sources.files import exists, qualify_path

register_pickle_by_value(entity_files)

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_partitioned_series(series: DataFrame, path: str, key: str = "id") -> None:
    """Write Parquet partitioned by ``key``, one directory per entity. The path must not exist yet.

    Rebalancing sends a short series to one task, producing one file, and splits a very long series.
    """
    rebalanced = series.hint("rebalance", col(key))
    if (root := _to_local_path(series.sparkSession, path)) is None:
        rebalanced.write.partitionBy(key).parquet(path)
        return
    Path(root).mkdir(parents=True)
    sorted_df = rebalanced.withColumn(
        key, col(key).cast("string")
    ).sortWithinPartitions(col(key))
    file_counts = sorted_df.mapInArrow(
        partial(entity_files.write_folders, root=root, key=key), "files bigint"
    )
    file_counts.write.format("noop").mode("append").save()
    Path(root, "_SUCCESS").touch()


def read_partitioned_series(
    spark: SparkSession, path: str, schema_ddl: str, key: str = "id"
) -> DataFrame:
    """Read all entity partitions as one DataFrame with the given DDL schema.

    The key type must be explicit: partition type inference would read ``id=00000007`` and ``id=000001e3``
    as the numbers 7 and 1000. Spark also reads an empty key as null, so the empty string is restored.
    """
    schema = StructType.fromDDL(schema_ddl)
    root = _to_local_path(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    if root is not None and entity_files.is_partitioned_by(root, key):
        shard_ids = spark.sparkContext.parallelize(range(parallelism), parallelism)
        chunk_rdd = shard_ids.flatMap(
            partial(entity_files.list_pieces, root, key, shares=parallelism)
        )
        chunks = spark.createDataFrame(
            chunk_rdd, entity_files.CHUNK_SCHEMA
        ).repartition(4 * parallelism, "file", "piece")
        series = chunks.mapInArrow(
            partial(
                entity_files.read_pieces, root=root, schema=to_arrow_schema(schema)
            ),
            schema,
        )
    else:
        # By default, partition discovery launches one listing task per directory.
        with session_setting(spark, _LISTING_PARALLELISM_CONF, 4 * parallelism):
            series = spark.read.schema(schema).parquet(path)
    if exists(spark, f"{path}/{key}={entity_files.HIVE_DEFAULT_PARTITION}"):
        series = series.na.fill("", [key])
    return series.selectExpr(*map(quoted, schema.names))


def _to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or ``None`` if the path is only accessible through Hadoop."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None
