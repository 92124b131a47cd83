"""Execution helpers: shared scratch space, checkpointing, bounded collects and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import ModuleType

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tabforge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tabforge/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it can be reused and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions across all cores before expensive per-row work.

    A scan with at least half as many partitions as cores is returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism)
    )


def jobs_at_once(materialized_df: DataFrame) -> int:
    """Return the number of jobs to run concurrently over a materialized DataFrame.

    Jobs over a small table leave idle cores that other jobs can use. Over a large table they would
    only compete for memory, because each model fit caches its own copy of the data.
    """
    parallelism = materialized_df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(
            3 * parallelism // max(materialized_df.rdd.getNumPartitions(), 1),
            MAX_CONCURRENT_JOBS,
        ),
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a Spark SQL config for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def register_pickle_by_value(*modules: ModuleType) -> None:
    """Pickle the given NumPy helper modules by value so that executors do not need the package installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}, found more")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows via Arrow, without starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def map_concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Apply ``action``, which runs Spark jobs, to the items concurrently and return results in input order.

    This lets independent fits and reports use cores that a single job leaves idle between stages.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
