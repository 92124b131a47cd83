"""Cached blocks of binned training rows, and the Spark jobs that gradient boosting runs on them.

Each row takes about one byte per feature and is binned only once, regardless of the number of trees.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, closing, nullcontext
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from tabforge.learning import histograms, packing
from tabforge.learning.draws import ROUNDS_PER_WORD, row_sample_bitmask
from tabforge.learning.packed import PackedRows, Rows, as_dataframe, cache_blocks
from tabforge.learning.settings import Boosting
from tabforge.runtime import get_shared_dir
from tabforge.sources.files import remove_directory

# Number of margin updates between checkpoints, which truncate the RDD lineage.
STORE_EVERY = 25

_MIN_BIN_SAMPLE_ROWS = 10_000
# Minimum number of bin codes per task needed to justify the task startup overhead.
_MIN_TASK_CODES = 2_000_000
# Above this total size, per-task histograms are merged in a shuffle instead of on the driver.
_FETCHED_BYTES = 32 << 20


def pack_rows(table: DataFrame, by_fold: bool = False) -> PackedRows:
    """Pack and cache ``features`` and ``label``, sizing partitions to justify the task overhead at each tree level."""
    width = _get_feature_metadata(table).get("num_attrs") or sum(
        len(row.features) for row in table.take(1)
    )
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return PackedRows.of(
        table,
        width,
        max(1, min(parallelism, math.ceil(table.count() * width / _MIN_TASK_CODES))),
        by_fold,
    )


def packed_folds(rows: Rows) -> AbstractContextManager[PackedRows]:
    """Pack rows by ``fold`` for all fits in a ``with`` block. Input that is already packed and cached stays cached on exit."""
    # A resumed search fits its previous best trial lazily, so its rows may have been unpersisted by then.
    if isinstance(rows, PackedRows) and rows.blocks.is_cached:
        return nullcontext(rows)
    return closing(pack_rows(as_dataframe(rows), by_fold=True))


def _get_feature_metadata(table: DataFrame) -> dict:
    return table.schema["features"].metadata.get("ml_attr", {})


@dataclass(frozen=True)
class Bins:
    """Bin ``edges`` for each feature. Features listed in ``categories`` have one bin per category code."""

    edges: list[np.ndarray]
    categories: frozenset[int]

    @classmethod
    def fit(
        cls,
        rows: PackedRows,
        settings: Boosting,
        class_weights: Sequence[float] | None = None,
    ) -> "Bins":
        """Compute bin edges from the quantiles of a sample whose size depends only on the number of bins."""
        num_rows = rows.count()
        bins = min(settings.max_bins, num_rows)
        attributes = _get_feature_metadata(rows.table).get("attrs", {})
        arities = {
            attr["idx"]: attr.get("num_vals") or len(attr["vals"])
            for attr in attributes.get("nominal", [])
        }
        arities |= {attr["idx"]: 2 for attr in attributes.get("binary", [])}
        if (max_arity := max(arities.values(), default=0)) > bins:
            raise ValueError(
                f"a category of {max_arity} values needs as many bins and rows, but has only {bins}"
            )
        fraction = min(max(bins**2, _MIN_BIN_SAMPLE_ROWS) / num_rows, 1.0)
        sample = rows.sample(fraction, settings.seed)
        weights = class_weights or (1.0, 1.0)
        edges_rdd = (
            rows.blocks.mapPartitions(
                partial(
                    packing.sampled,
                    folds=rows.folds,
                    picks=sample,
                    class_weights=weights,
                )
            )
            .filter(lambda entry: entry[0] not in arities)
            .groupByKey(rows.blocks.getNumPartitions(), int)
            .mapValues(partial(packing.edges_of, share=fraction, bins=bins))
        )
        edges = dict(edges_rdd.collect()) | {
            feature: np.arange(arity - 1) + 0.5 for feature, arity in arities.items()
        }
        return cls(
            [edges[feature] for feature in range(rows.width)], frozenset(arities)
        )

    @cached_property
    def bounds(self) -> list[int]:
        """Start offset of each feature's bins in the flattened histogram, followed by the total bin count."""
        return [0, *accumulate(len(feature_edges) + 1 for feature_edges in self.edges)]

    @property
    def node_bytes(self) -> int:
        """Size of one node's histogram in bytes."""
        return 8 * len(histograms.STATISTICS) * self.bounds[-1]


class BinnedRows:
    """Binned rows and their margins under the current trees. With ``class_weights``, labels are encoded as -1 and 1.

    Unless ``is_shared`` indicates that other fits use them, the packed rows are unpersisted once they are binned.
    """

    def __init__(
        self,
        rows: PackedRows,
        bins: Bins,
        is_shared: bool,
        class_weights: Sequence[float] | None = None,
        sampling: Boosting | None = None,
        store_every: int = STORE_EVERY,
    ) -> None:
        self._spark = rows.table.sparkSession
        self._rows = rows
        self._bins = bins
        self._store_every = store_every
        self._sampling = sampling if sampling and sampling.subsample < 1 else None
        self._drawn_rounds = min(sampling.rounds, ROUNDS_PER_WORD) if sampling else 1
        self._tasks = rows.blocks.getNumPartitions()
        self._rounds = self._updates = 0
        bin_block = partial(
            packing.binned,
            folds=rows.folds,
            edges=bins.edges,
            class_weights=class_weights,
        )
        self._blocks = self._changed(rows.blocks, bin_block)
        self._outdated: list[RDD] = [] if is_shared else [rows.blocks]
        self._checkpoint: str | None = None

    def add(self, increments: Sequence[histograms.TreeUpdate]) -> None:
        """Add trees to the margins lazily, as part of the next job. With subsampling, pass one tree at a time."""
        self._rounds, self._updates = self._rounds + len(increments), self._updates + 1
        self._outdated.append(self._blocks)
        self._blocks = self._changed(
            self._blocks, partial(histograms.advanced, increments=increments)
        )
        if self._updates % self._store_every == 0:
            get_shared_dir(self._spark)
            self._blocks.checkpoint()

    def sums(
        self,
        routes: histograms.TreeRouting,
        nodes: list[int],
        target: histograms.TargetFunction,
    ) -> np.ndarray:
        """Aggregate this round's rows in a single job into histograms indexed by statistic, node and bin."""
        bounds = self._bins.bounds
        sample_bit = self._rounds % self._drawn_rounds
        num_tasks = self._tasks
        sum_partition = partial(
            histograms.summed,
            routes=routes,
            nodes=nodes,
            bounds=bounds,
            target=target,
            draw=sample_bit,
        )
        partial_sums = self._blocks.mapPartitions(sum_partition)
        if num_tasks * len(nodes) * self._bins.node_bytes <= _FETCHED_BYTES:
            sums = sum(partial_sums.collect())
        else:
            slices = partial_sums.flatMap(
                lambda histogram: enumerate(
                    np.array_split(histogram, num_tasks, axis=2)
                )
            )
            merged_slices = slices.reduceByKey(np.add, num_tasks).collectAsMap()
            sums = np.concatenate([merged_slices[i] for i in range(num_tasks)], axis=2)
        self._drop_outdated()
        return sums

    def add_and_score(self, increments: Sequence[histograms.TreeUpdate]) -> list[float]:
        """Add trees to the margins and return the RMSE after each tree."""
        count, *errors = self._blocks.map(
            lambda block: histograms.sum_squared_errors(block, increments)
        ).reduce(np.add)
        self._drop_outdated()
        self.add(increments)
        return [math.sqrt(error / count) for error in errors]

    def margin_bins(
        self, increments: Sequence[histograms.TreeUpdate], rounds: int, width: float
    ) -> DataFrame:
        """Return partial margin histograms after each of the last ``rounds`` rounds.

        ``increments`` must contain all of the model's trees so far. Successive calls must request
        later rounds, and each result must be consumed before the next call.
        """
        if pending_increments := increments[self._rounds : -rounds]:
            self._drop_outdated()
            self.add(pending_increments)
        count_margins = partial(
            histograms.margin_bins, increments=increments[-rounds:], width=width
        )
        pickled_df = self._spark.createDataFrame(
            self._blocks.mapPartitions(count_margins), "columns binary"
        )
        return pickled_df.mapInArrow(packing.unpickled, histograms.MARGIN_BIN_SCHEMA)

    def close(self) -> None:
        """Unpersist the blocks and delete their checkpoint. No further jobs can run afterwards."""
        for blocks in (*self._outdated, self._blocks):
            blocks.unpersist()
        self._replace_checkpoint(None)

    def _changed(
        self, blocks: RDD, transform: Callable[[histograms.Block], histograms.Block]
    ) -> RDD:
        """Transform and cache the blocks, regenerating their row-sampling bitmasks when exhausted."""
        if not self._sampling or self._rounds % self._drawn_rounds:
            return cache_blocks(blocks.map(transform))
        bitmask_dtype = np.min_scalar_type(2**self._drawn_rounds - 1)
        bitmasks = self._rows.draws(
            row_sample_bitmask(self._sampling, self._rounds, self._drawn_rounds),
            bitmask_dtype,
        )
        return cache_blocks(
            blocks.zip(bitmasks).map(
                lambda pair: transform(pair[0]) | {"draws": pair[1]}
            )
        )

    def _drop_outdated(self) -> None:
        if self._outdated and self._blocks.isCheckpointed():
            self._replace_checkpoint(self._blocks.getCheckpointFile())
        while self._outdated:
            self._outdated.pop().unpersist()

    def _replace_checkpoint(self, new_path: str | None) -> None:
        """Delete the previous checkpoint and record ``new_path`` as the current one."""
        if self._checkpoint:
            remove_directory(self._spark, self._checkpoint)
        self._checkpoint = new_path
