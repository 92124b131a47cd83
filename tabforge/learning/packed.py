"""Training data cached once as columnar blocks and shared by all folds, trials and ensemble members."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from tabforge.functions.vectors import vector_entries
from tabforge.learning import histograms, packing
from tabforge.learning.draws import sample_for_bin_edges
from tabforge.runtime import register_pickle_by_value

register_pickle_by_value(histograms, packing)

# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_ROW_BITS = 33


@dataclass(frozen=True, eq=False)
class PackedRows:
    """The rows of ``table``, represented as the selected ``folds`` of the cached ``blocks``. None selects all folds.

    ``census`` holds row counts per block, fold and label kind. ``homes`` maps each block ID to its RDD partition
    and its index within that partition.
    """

    table: DataFrame
    width: int
    blocks: RDD
    census: np.ndarray
    homes: dict[int, tuple[int, int]]
    folds: np.ndarray | None = None

    @classmethod
    def of(
        cls, df: DataFrame, width: int, max_partitions: int, by_fold: bool
    ) -> "PackedRows":
        """Cache ``features``, ``label`` and optionally ``fold`` in at most ``max_partitions`` partitions until closed."""
        selected_df = df.select(
            vector_entries("features").alias("vectors"),
            expr("double(label) AS labels"),
            expr("double(fold)" if by_fold else "0D").alias("folds"),
            monotonically_increasing_id().alias("numbers"),
        )
        packed_rdd = selected_df.mapInArrow(
            partial(packing.pack, width=width), "block binary"
        ).rdd.coalesce(max_partitions)
        blocks = cache_blocks(packed_rdd.mapPartitions(histograms.unpack))
        counts = np.array(
            blocks.mapPartitionsWithIndex(packing.census).collect(),
            packing.BLOCK_COUNTS_DTYPE,
        )
        locations = {}
        for partition_id in range(blocks.getNumPartitions()):
            block_ids = dict.fromkeys(
                counts["block"][counts["task"] == partition_id].tolist()
            )
            locations |= {
                block_id: (partition_id, index)
                for index, block_id in enumerate(block_ids)
            }
        return cls(df, width, blocks, counts, locations)

    def count(self, label_kind: int | None = None) -> int:
        """Return the row count, optionally for a single label kind, without running a Spark job."""
        return int(
            (
                self.census
                if label_kind is None
                else self.census[self.census["kind"] == label_kind]
            )["rows"].sum()
        )

    def split_at(self, fold: int) -> tuple["PackedRows", "PackedRows"]:
        """Split into training rows (the other folds) and validation rows (``fold``). Both share the cached blocks."""
        train_mask = abs(self.census["fold"] - fold) > 0
        validation_mask = self.census["fold"] == fold
        return self._where(col("fold") != fold, train_mask), self._where(
            col("fold") == fold, validation_mask
        )

    def sample(self, share: float, seed: int) -> dict[int, list[int]]:
        """Return the row indices per block that MLlib would sample to compute bin edges.

        The sample is collected to the driver, so the fraction ``share`` must keep it small.
        """
        block_ids, starts, positions_df = self._positions
        sampled = np.sort(
            np.array(
                [
                    position
                    for (position,) in sample_for_bin_edges(
                        positions_df, share, seed
                    ).collect()
                ],
                np.int64,
            )
        )
        block_samples = np.split(sampled, sampled.searchsorted(starts[1:]))
        return {
            block_id: (positions - start).tolist()
            for block_id, start, positions in zip(block_ids, starts, block_samples)
        }

    def draws(self, random_col: Column, word: np.dtype) -> RDD:
        """Evaluate a seeded random column and return one array per block, as an RDD that can be zipped with the blocks."""
        (block_ids, starts, positions_df), num_partitions = (
            self._positions,
            self.blocks.getNumPartitions(),
        )
        split_by_block = partial(
            packing.draw_pieces,
            starts=starts,
            homes=[self.homes[block_id] for block_id in block_ids],
            word=word,
        )
        chunks_df = (
            positions_df.withColumn("draws", random_col)
            .coalesce(num_partitions)
            .mapInArrow(split_by_block, packing.SAMPLE_MASK_SCHEMA)
        )
        sorted_df = (
            chunks_df.repartitionById(num_partitions, "task")
            .sortWithinPartitions("place", "first")
            .select("place", "words")
        )
        blocks_per_partition = np.bincount(
            [partition_id for partition_id, _ in self.homes.values()],
            minlength=num_partitions,
        ).tolist()
        return _disable_batching(
            sorted_df.rdd.mapPartitionsWithIndex(
                partial(packing.joined_draws, blocks=blocks_per_partition, word=word)
            )
        )

    def close(self) -> None:
        """Unpersist the blocks. This also affects every instance that shares them."""
        self.blocks.unpersist()

    def _where(self, condition: Column, counts_mask: np.ndarray) -> "PackedRows":
        counts = self.census[counts_mask]
        return replace(
            self,
            table=self.table.filter(condition),
            census=counts,
            folds=np.unique(counts["fold"]),
        )

    @cached_property
    def _positions(self) -> tuple[list[int], np.ndarray, DataFrame]:
        """The non-empty block IDs, their start offsets, and a ``position`` per row, partitioned like the table.

        Spark's samplers depend only on partition and row position, so they can run without rescanning the table.
        """
        block_ids, block_indices = np.unique(self.census["block"], return_inverse=True)
        block_sizes = np.bincount(block_indices, self.census["rows"]).astype(np.int64)
        partition_ids = block_ids >> _ROW_BITS
        partition_sizes = np.bincount(partition_ids, block_sizes).astype(np.int64)
        stride = int(partition_sizes.max())
        starts = (
            partition_ids * stride
            + (block_sizes.cumsum() - block_sizes)
            - (partition_sizes.cumsum() - partition_sizes)[partition_ids]
        )
        positions_df = self.table.sparkSession.range(
            0, stride * len(partition_sizes), 1, len(partition_sizes)
        ).selectExpr("id AS position")
        sizes_sql = f"array({', '.join(f'{size}L' for size in partition_sizes)})"
        return (
            block_ids.tolist(),
            starts,
            positions_df.filter(
                f"position % {stride} < {sizes_sql}[int(position DIV {stride})]"
            ),
        )


type Rows = DataFrame | PackedRows


def as_dataframe(rows: Rows) -> DataFrame:
    """Return the rows as a DataFrame, whether or not they are packed."""
    return rows.table if isinstance(rows, PackedRows) else rows


def cache_blocks(blocks: RDD) -> RDD:
    """Lazily persist the blocks in memory, spilling to disk if needed."""
    return _disable_batching(blocks).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _disable_batching(blocks: RDD) -> RDD:
    """Pickle each block individually. Unless both RDDs do so, ``zip`` first copies them into batches of 100 blocks."""
    return blocks._reserialize(CPickleSerializer())
