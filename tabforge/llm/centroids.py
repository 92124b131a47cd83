"""Exact k-means on integer vectors, which gives the same clusters on any cluster and in any row order.

Vectors are packed into blocks and placed once. Every iteration sends each block its heaps of bounds
(see ``gap_heaps``), at eight bytes a vector, and stores the new ones. Only vectors that change
cluster contribute to the sums, so the driver receives at most one row per centroid and component.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    create_map,
    explode,
    floor,
    forall,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    transform,
)

from tabforge.functions.columns import col
from tabforge.llm.gap_heaps import Centroids, GapHeaps
from tabforge.runtime import materialize

_TASK_BYTES = 64 << 20
_CLUSTER_MAP_TYPE = pa.map_(pa.int32(), pa.list_(pa.int64()))
_STATE_SCHEMA = "block bigint, heaps map<int, array<bigint>>, changes map<int, array<bigint>>, rescanned bigint"


def quantize(
    df: DataFrame,
    dimensions: int,
    scale: int,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The key and the integer ``point`` floor(scale * x) of each vector with so many components, all of them finite.

    Null vectors, and those with a null component or another length, are left out. Other columns are ignored.
    """
    values = col(vector).cast("array<double>")
    is_usable = (F.size(values) == dimensions) & forall(
        values, lambda x: F.abs(x) < math.inf
    )
    return df.filter(is_usable).select(
        col(key), transform(values, lambda x: floor(scale * x)).alias("point")
    )


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids``, and per input row the key, its ``cluster`` and the squared ``distance`` to that.

    ``rescanned`` counts, for each iteration, the vectors that had to be compared with all centroids.
    """

    centroids: list[list[int]]
    assignments: DataFrame
    rescanned: list[int]


@dataclass(frozen=True)
class CentroidClustering:
    """Lloyd's algorithm in integers: assign, move each centroid to the floor of its vectors' mean, and assign again.

    Centroids start as the points with the smallest SHA-256 of ``<seed>:<key>``, null keys last and
    equal keys by their points. A tie goes to the smaller cluster number, and a centroid without
    vectors stays. Repeated rows all count. Fewer rows than ``clusters`` give as many centroids as
    there are rows, and an empty table none. Every task gets the centroids, whose size the data does not affect.
    """

    clusters: int = 8
    iterations: int = 10
    seed: int = 3
    block_rows: int = 4_096

    def __post_init__(self) -> None:
        if self.clusters < 1 or self.block_rows < 1 or self.iterations < 0:
            raise ValueError(
                "clusters and block_rows must be positive, and iterations not negative"
            )

    def fit(
        self, points: DataFrame, key: str = "vec_id", point: str = "point"
    ) -> ClusteringResult:
        """Cluster equally long integer arrays, as :func:`quantize` gives them.

        Null and empty arrays, and those with a null component, are left out. Arrays of different lengths
        fail the job, as do components so large that a squared distance might not fit 64 bits.
        """
        rows = _filter_valid_points(points, key, point)
        result = _default_assignments(rows)
        draw = sha2(concat(lit(f"{self.seed}:"), F.col("id").cast("string")), 256)
        seeds = [
            row.point
            for row in rows.orderBy(draw.asc_nulls_last(), "point").take(self.clusters)
        ]
        if not seeds:
            return ClusteringResult([], result.toDF(key, "cluster", "distance"), [])

        blocks = self._placed_blocks(rows, len(seeds[0]))
        try:
            centroids, paired, rescanned = self._iterate(
                blocks, np.array(seeds, np.int64)
            )
            assigned = materialize(
                paired.mapInArrow(
                    partial(_assign_blocks, centroids=centroids),
                    result.schema.toNullable(),
                )
            )
        finally:
            blocks.unpersist()
        return ClusteringResult(
            centroids.points.tolist(),
            assigned.toDF(key, "cluster", "distance"),
            rescanned,
        )

    def _placed_blocks(self, rows: DataFrame, dimensions: int) -> DataFrame:
        """A row per ``block`` with its ``ids`` and ``vectors``. A lost cache is refilled from the stored copy."""
        numbered = rows.withColumn("row_no", monotonically_increasing_id())
        schema = f"block bigint, ids array<{rows.schema['id'].dataType.simpleString()}>, vectors binary"
        pack = partial(_pack_blocks, block_rows=self.block_rows, dimensions=dimensions)
        blocks = materialize(numbered.mapInArrow(pack, schema))
        count, size = blocks.agg(F.count("*"), F.sum(length("vectors"))).first()
        tasks = max(
            min(count, rows.sparkSession.sparkContext.defaultParallelism),
            math.ceil(size / _TASK_BYTES),
        )
        return blocks.repartition(tasks, "block").persist()

    def _iterate(
        self, blocks: DataFrame, seeds: np.ndarray
    ) -> tuple[Centroids, DataFrame, list[int]]:
        """The final centroids, the blocks with their latest heaps, and the number of rescans per iteration."""
        centroids = Centroids(seeds, np.zeros(len(seeds), np.int64))
        rescanned = []
        paired = blocks.withColumn(
            "heaps", create_map().cast("map<int, array<bigint>>")
        )
        # Per cluster the count and then each component's sum, as Python integers, which cannot overflow.
        totals = np.zeros((len(seeds), 1 + seeds.shape[1]), object)
        for _ in range(self.iterations):
            state = materialize(
                paired.drop("ids").mapInArrow(
                    partial(_update_blocks, centroids=centroids), _STATE_SCHEMA
                )
            )
            paired = blocks.join(
                state.select("block", "heaps").hint("shuffle_hash"), "block"
            )
            rescanned.append(state.agg(F.sum("rescanned")).first()[0])
            cells = state.select(explode("changes")).select("key", posexplode("value"))
            summed = cells.groupBy("key", "pos").agg(
                F.sum(F.col("col").cast("decimal(38)"))
            )
            for cluster, place, change in summed.collect():
                totals[cluster, place] += int(change)
            counts, sums = totals[:, :1], totals[:, 1:]
            means = np.where(
                counts > 0, sums // np.maximum(counts, 1), centroids.points
            ).astype(np.int64)
            if np.array_equal(means, centroids.points):
                break
            centroids = centroids.moved_to(means)
        return centroids, paired, rescanned


def assign_clusters(
    points: DataFrame,
    centroids: Sequence[Sequence[int]],
    key: str = "vec_id",
    point: str = "point",
) -> DataFrame:
    """Place later points among the centroids of an earlier fit, in one scan and without a shuffle.

    Columns, ties, and the rows that are left out or fail the job are those of :meth:`CentroidClustering.fit`.
    """
    if not len(centroids):
        raise ValueError("there is no centroid to assign points to")
    fixed = Centroids(
        _validate_range(np.array(centroids, np.int64)),
        np.zeros(len(centroids), np.int64),
    )
    rows = _filter_valid_points(points, key, point)
    placed = rows.mapInArrow(
        partial(_assign_points, centroids=fixed),
        _default_assignments(rows).schema.toNullable(),
    )
    return placed.toDF(key, "cluster", "distance")


def _filter_valid_points(points: DataFrame, key: str, point: str) -> DataFrame:
    rows = points.select(
        col(key).alias("id"), col(point).cast("array<bigint>").alias("point")
    )
    return rows.filter((F.size("point") > 0) & forall("point", lambda x: x.isNotNull()))


def _default_assignments(rows: DataFrame) -> DataFrame:
    return rows.select(
        "id", lit(0).alias("cluster"), lit(0).cast("bigint").alias("distance")
    )


def _to_matrix(points: pa.ListArray, dimensions: int) -> np.ndarray:
    if (points.value_lengths().to_numpy() != dimensions).any():
        raise ValueError(
            f"the points must all have {dimensions} components, like the first centroid"
        )
    return _validate_range(points.flatten().to_numpy().reshape(-1, dimensions))


def _validate_range(vectors: np.ndarray) -> np.ndarray:
    limit = math.isqrt((2**63 - 1) // vectors.shape[1]) // 2
    if vectors.min(initial=0) < -limit or vectors.max(initial=0) > limit:
        raise OverflowError(
            f"components must lie within {limit} of zero; choose a smaller scale"
        )
    return vectors


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Blocks follow the input's order, so copies of one vector or key fill many blocks rather than one."""
    for batch in batches:
        for part in (
            batch[first : first + block_rows]
            for first in range(0, len(batch), block_rows)
        ):
            vectors = _to_matrix(part["point"], dimensions)
            ids = pa.ListArray.from_arrays([0, len(part)], part["id"])
            packed = vectors.astype("<i4").tobytes()
            yield pa.record_batch(
                {"block": part["row_no"][:1], "ids": ids, "vectors": [packed]}
            )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[tuple[pa.StructScalar, GapHeaps]]:
    for batch in batches:
        for block in batch.to_struct_array():
            vectors = np.frombuffer(block["vectors"].as_buffer(), "<i4").reshape(
                -1, centroids.points.shape[1]
            )
            heaps = {
                entry[0].as_py(): entry[1].values.to_numpy().tolist()
                for entry in block["heaps"].values
            }
            yield block, GapHeaps(vectors, heaps)


def _update_blocks(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[pa.RecordBatch]:
    """Per block, the new heaps and the ``changes`` to each cluster's count and sums."""
    for block, bounds in _unpack_blocks(batches, centroids):
        rows, before, after = bounds.follow(centroids)
        moved = before != after
        movers = np.insert(bounds.vectors[rows[moved]].astype(np.int64), 0, 1, axis=1)
        before, after = before[moved], after[moved]
        changes = {
            cluster: movers[after == cluster].sum(axis=0)
            - movers[before == cluster].sum(axis=0)
            for cluster in np.union1d(before[before >= 0], after).tolist()
        }
        maps = {
            "heaps": pa.array([bounds.heaps], _CLUSTER_MAP_TYPE),
            "changes": pa.array([changes], _CLUSTER_MAP_TYPE),
        }
        yield pa.record_batch(
            {"block": [block["block"].as_py()], **maps, "rescanned": [len(rows)]}
        )


def _assign_blocks(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[pa.RecordBatch]:
    for block, bounds in _unpack_blocks(batches, centroids):
        yield _build_assignment_batch(block["ids"].values, bounds, centroids)


def _assign_points(
    batches: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["point"], centroids.points.shape[1])
        yield _build_assignment_batch(batch["id"], GapHeaps(vectors, {}), centroids)


def _build_assignment_batch(
    ids: pa.Array, bounds: GapHeaps, centroids: Centroids
) -> pa.RecordBatch:
    bounds.follow(centroids)
    clusters = bounds.clusters()
    distances = ((bounds.vectors - centroids.points[clusters]) ** 2).sum(axis=1)
    return pa.record_batch({"id": ids, "cluster": clusters, "distance": distances})
