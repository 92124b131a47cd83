"""Size thresholds at which operators split their work or switch strategy.

These limits never affect exact results. Each can be overridden per session, for example with
``spark.conf.set("spark.tabforge.broadcastBytes", 8 << 20)``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """An integer Spark session config with a default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective value for the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum measured size of a lookup table that can be broadcast.
BROADCAST_BYTES = Limit("spark.tabforge.broadcastBytes", 32 << 20)

# Approximate rows per slice when splitting a sorted table to compute running totals.
SLICE_ROWS = Limit("spark.tabforge.sliceRows", 32_768)

# A group or join key with more rows than this is treated as skewed and split across tasks.
GROUP_ROWS = Limit("spark.tabforge.groupRows", 50_000)

# Training rows per block in a nearest-neighbour search.
BLOCK_ROWS = Limit("spark.tabforge.blockRows", 8_192)

# Maximum blocks per node of the nearest-neighbour index. Additional blocks are grouped into further levels.
BLOCK_FAN_OUT = Limit("spark.tabforge.blockFanOut", 256)

# A column with at most this many known values is encoded with an inline expression instead of a join.
INLINE_VALUES = Limit("spark.tabforge.inlineValues", 64)

# Number of boosting rounds whose validation AUC is computed in a single job.
ROUNDS_PER_BATCH = Limit("spark.tabforge.roundsAtOnce", 25)

SHUFFLE_PARTITIONS = Limit("spark.sql.shuffle.partitions", 200)
