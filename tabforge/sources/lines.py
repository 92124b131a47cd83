"""Read text files in parallel with line numbers, one task per file split.

A task knows its split's byte offset but not its line offset. Lines are therefore counted per split,
and a cumulative sum over those counts gives each split's first line number.
"""

from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    split,
    url_decode,
)

from tabforge.operators.joins import lookup_join
from tabforge.operators.ranking import running_totals
from tabforge.runtime import materialize
from tabforge.sources.files import qualify_path

SPLIT_KEYS = ["file_path", "split_start"]

_WILDCARDS = frozenset("*?[{")


def scan_splits(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Return each ``raw_line`` with its split keys and ``place``, an ID that is consecutive within the split.

    Split boundaries depend on the available executors, so materialize the result before reusing it.
    """
    return spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("raw_line"),
    )


def relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return ``file_path`` relative to the directory ``path``, or to the last directory before its first wildcard."""
    depth = len(
        list(
            takewhile(
                _WILDCARDS.isdisjoint,
                filter(None, qualify_path(spark, path).split("/")),
            )
        )
    )
    segments = array_remove(split("file_path", "/"), "")
    relative_segments = F.slice(
        segments, least(lit(depth + 1), size(segments)), size(segments)
    )
    # Paths are percent-encoded except for "+", which url_decode would turn into a space.
    return url_decode(replace(array_join(relative_segments, "/"), lit("+"), lit("%2B")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as ``line_id``, ``file_name``, ``raw_line`` and ``line_no``, including empty lines.

    LF, CRLF and CR are all line terminators. ``line_no`` starts at 1 in each file, while ``line_id``
    continues across files in path order. Neither depends on split boundaries. Files are scanned once,
    and lines are not shuffled as long as the split offsets are small enough to broadcast.

    Subdirectories are read recursively, giving names such as ``2024/march.csv``. As usual in Spark,
    names starting with a dot or an underscore are ignored.
    """
    lines = materialize(scan_splits(spark, path))
    splits = materialize(
        lines.groupBy(*SPLIT_KEYS).agg(
            F.min("place").alias("first_place"), count("*").alias("lines")
        )
    )
    offsets = running_totals(splits, SPLIT_KEYS, {"lines": col("lines")}).select(
        *SPLIT_KEYS,
        relative_file_path(spark, path).alias("file_name"),
        expr("lines_before + 1 - first_place AS shift"),
        F.min("lines_before")
        .over(Window.partitionBy("file_path"))
        .alias("in_earlier_files"),
    )
    numbered = lookup_join(lines, offsets, SPLIT_KEYS).withColumn(
        "line_id", col("place") + col("shift")
    )
    return numbered.selectExpr(
        "line_id", "file_name", "raw_line", "line_id - in_earlier_files AS line_no"
    )
