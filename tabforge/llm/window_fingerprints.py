"""SimHash fingerprints of sliding word windows and their Hamming blocks, in built-in functions only.

A fingerprint bit is set if it is set in the hashes of most of the window's words. The 64 tallies
are kept as the bytes of eight longs, so adding a word takes eight additions. Windows that start
at the same word share their tallies: each size extends the one before it.
"""

from collections.abc import Collection
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

from tabforge.functions.columns import constant
from tabforge.llm.columns import with_columns_evaluated_once

# These sizes are odd, so that no bit is ever tied. In a window of another size, a tied bit is set.
WINDOW_SIZES = (5, 7, 11, 15, 19, 23, 29, 35, 41, 47, 53, 59, 63)

_BLOCKS, _BLOCK_BITS = 4, 16
_BYTE_LSB_MASK = 0x0101010101010101
_BIT_COUNT_COLUMNS = [f"tally_{bit}" for bit in range(8)]


def window_fingerprints(
    rows: DataFrame, sizes: Collection[int], stride: int
) -> DataFrame:
    """Repeat each row for every window of its ``words``, adding ``start``, ``size`` and ``fingerprint``.

    Windows start at multiples of ``stride``. Generated code hands the arrays on by reference, so
    reduce the windows before anything that stores rows, such as a shuffle.
    """
    sizes = sorted(sizes)
    hashes = concat(
        transform("words", lambda word: xxhash64(word)), array_repeat(lit(0), sizes[-1])
    )
    starts = sequence(lit(0), greatest(F.size("words") - sizes[0], lit(0)), lit(stride))
    windows = with_columns_evaluated_once(rows, hashes=hashes).withColumn(
        "start", explode(starts)
    )
    windows = windows.withColumns(
        dict.fromkeys(_BIT_COUNT_COLUMNS, lit(0).cast("bigint"))
    )
    for counted, size in pairwise(
        sorted({0, *sizes, *(size for size in WINDOW_SIZES if size <= sizes[-1])})
    ):
        windows = _extend(windows, counted, size)
    by_size = posexplode(array(*(f"fingerprint_{size}" for size in sizes))).alias(
        "rung", "fingerprint"
    )
    sized = windows.select(*rows.columns, "start", by_size).withColumn(
        "size", lit(sizes)[col("rung")]
    )
    return sized.filter(col("start") + col("size") <= F.size("words")).drop("rung")


def _extend(windows: DataFrame, counted: int, size: int) -> DataFrame:
    """Tally the words from ``counted`` up to ``size``, and add the fingerprint of that size."""
    carried = [name for name in windows.columns if name not in _BIT_COUNT_COLUMNS]
    places = range(counted, size)
    loaded = windows.selectExpr(
        "*",
        *(f"coalesce(hashes[start + {place}], 0) AS hash_{place}" for place in places),
    )
    sums = [
        " + ".join(
            [
                tally,
                *(
                    f"(shiftright(hash_{place}, {bit}) & {_BYTE_LSB_MASK})"
                    for place in places
                ),
            ]
        )
        + f" AS {tally}"
        for bit, tally in enumerate(_BIT_COUNT_COLUMNS)
    ]
    # Adding 64 less the majority to a byte sets its bit 6 exactly if the tally reaches the majority.
    bias = (64 - (size + 1) // 2) * _BYTE_LSB_MASK
    majority = " | ".join(
        f"shiftleft(shiftright({tally} + {bias}, 6) & {_BYTE_LSB_MASK}, {bit})"
        for bit, tally in enumerate(_BIT_COUNT_COLUMNS)
    )
    # A generator starts a new method in the generated code, which keeps each small enough to be compiled.
    return loaded.selectExpr(*carried, *sums).selectExpr(
        "*", f"explode(array({majority})) AS fingerprint_{size}"
    )


def with_block_keys(
    windows: DataFrame, radius: int = 0, own_radius: str | None = None
) -> DataFrame:
    """Repeat each window under a ``block_key`` for each 16-bit block of its fingerprint and the block's near variants.

    Two fingerprints that differ in at most ``radius`` bits differ in at most ``radius // 4`` bits
    of some block. So if one side is keyed with that radius and the other with none, all windows of
    one size within the radius share a key. A column ``own_radius`` may lower the radius row by row.
    """
    variants = (
        explode(constant(_bit_flip_masks(radius), "array<bigint>"))
        if radius >= _BLOCKS
        else lit(0)
    )
    blocks = windows.withColumn("block", explode(lit(list(range(_BLOCKS))))).withColumn(
        "flips", variants
    )
    if own_radius is not None:
        blocks = blocks.filter(bit_count("flips") * _BLOCKS <= col(own_radius))
    return blocks.withColumn("block_key", _block_key()).drop("block", "flips")


def _bit_flip_masks(radius: int) -> list[int]:
    bits = [1 << place for place in range(_BLOCK_BITS)]
    return [
        sum(chosen)
        for count in range(radius // _BLOCKS + 1)
        for chosen in combinations(bits, count)
    ]


def _block_key() -> Column:
    value = f"(shiftright(fingerprint, block * {_BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1}) ^ flips"
    return expr(f"shiftleft(size * {_BLOCKS} + block, {_BLOCK_BITS}) | ({value})")
