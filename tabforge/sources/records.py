"""Read multiline CSV records in parallel, one task per file split.

Whether a line break ends a record depends on all preceding quotes. Each line either preserves the
in-quotes state, toggles it, or resets it to a fixed value. The state is therefore the parity of the
toggles since the last reset, which is a prefix sum. Each task computes it over its split for both
possible initial states, and the same prefix sum across splits selects the correct one. Only lines
that belong to multiline records are shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    nullif,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabforge.functions.parsing import has_unclosed_quote
from tabforge.operators.joins import lookup_join
from tabforge.runtime import materialize
from tabforge.sources.lines import SPLIT_KEYS, relative_file_path, scan_splits

# The start position of a line's record, and whether the line ends inside quotes.
_PARSER_STATE_SCHEMA = "struct<start: bigint, is_open: boolean>"
_IN_EARLIER_SPLIT = -1


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV record as ``raw_line``, flagging the first record of each file with ``is_header``.

    ``file_name`` and ``line_no`` locate the start of the record; lines are LF-delimited and 1-based.
    A record ends at an unquoted LF or CRLF; quoted line breaks are preserved. A quote opens a quoted
    field only as its first character. Empty records are skipped. Raises ``ValueError`` if a file ends
    inside quotes, before any of its records are assembled.
    """
    lines = materialize(
        scan_splits(spark, path, "\n").withColumn("states", _states_within_splits())
    )
    splits = materialize(
        _states_between_splits(lines).withColumn(
            "file_name", relative_file_path(spark, path)
        )
    )
    if unclosed := splits.filter("is_unclosed").first():
        raise ValueError(f"{unclosed.file_path} has an unclosed quote")

    resolved = lookup_join(lines, splits, SPLIT_KEYS).withColumns(
        {"state": _resolve_state("states"), "line_no": expr("place + shift")}
    )
    record_start = coalesce(
        nullif("state.start", lit(_IN_EARLIER_SPLIT)), "earlier_start"
    )
    annotated = resolved.withColumns(
        {"start": record_start, "is_header": record_start.eqNullSafe(col("header"))}
    )
    is_single_line = (col("start") == col("place")) & ~col("state.is_open")
    sorted_lines = sort_array(collect_list(struct("split_start", "place", "raw_line")))[
        "raw_line"
    ]
    multiline_records = (
        annotated.filter(~is_single_line)
        .groupBy("start", "is_header")
        .agg(
            array_join(sorted_lines, "\n").alias("raw_line"),
            any_value("file_name").alias("file_name"),
            F.min("line_no").alias("line_no"),
        )
    )
    records = (
        annotated.filter(is_single_line)
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    # Trim by bytes: an invalid UTF-8 byte followed by CR would be counted as a single character.
    trim_expr = "string(left(binary(raw_line), octet_length(raw_line) - 1))"
    raw_line_expr = f"IF(endswith(raw_line, '\\r'), {trim_expr}, raw_line) AS raw_line"
    return records.filter(~_is_empty_line()).selectExpr(
        raw_line_expr, "is_header", "file_name", "line_no"
    )


def _is_empty_line() -> Column:
    return col("raw_line").isin("", "\r")


def _resolve_state(states_col: str) -> Column:
    return when(col("begins_open"), col(f"{states_col}.if_open")).otherwise(
        col(f"{states_col}.if_closed")
    )


def _states_within_splits() -> Column:
    """Compute each line's parser state for both initial states of its split, without sending text to Python."""

    def scan_states(
        initial: pa.StructScalar,
        positions: np.ndarray,
        opens: np.ndarray,
        stays_open: np.ndarray,
    ) -> pa.Array:
        start = initial["start"].as_py()
        was_open = initial["is_open"].as_py()
        toggles = np.append(was_open, opens).cumsum()
        is_open = (
            toggles[1:]
            - np.maximum.accumulate(np.where(opens == stays_open, toggles[:-1], 0))
        ) % 2 == 1
        starts = np.maximum.accumulate(
            np.where(np.append(was_open, is_open[:-1]), start, positions)
        )
        return pa.StructArray.from_arrays([starts, is_open], ["start", "is_open"])

    @arrow_udf(
        f"struct<if_closed: {_PARSER_STATE_SCHEMA}, if_open: {_PARSER_STATE_SCHEMA}>"
    )
    def compute_states(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_split, last_states = None, []
        for batch in batches:
            split_ids, *line_columns = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            for begin, end in pairwise(
                [
                    0,
                    *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
                    len(split_ids),
                ]
            ):
                if split_ids[begin] != current_split:
                    last_states = [
                        pa.scalar({"start": _IN_EARLIER_SPLIT, "is_open": is_open})
                        for is_open in (False, True)
                    ]
                candidates = [
                    scan_states(state, *(column[begin:end] for column in line_columns))
                    for state in last_states
                ]
                current_split, last_states = split_ids[begin], [
                    states[-1] for states in candidates
                ]
                yield pa.StructArray.from_arrays(candidates, ["if_closed", "if_open"])

    line = col("raw_line")
    stays_open = ~line.contains('"') | has_unclosed_quote(concat(lit('"'), line))
    return compute_states(
        xxhash64(*SPLIT_KEYS),
        "place",
        line.contains('"') & has_unclosed_quote(line),
        stays_open,
    )


def _last_state(state_field: str) -> Column:
    """Aggregate a split's final parser state one field at a time.

    Aggregating the struct would make Spark sort all lines. ``start`` is non-decreasing, so its max is its last value.
    """
    state = col("states")[state_field]
    return struct(
        F.max(state.start).alias("start"),
        max_by(state.is_open, "place").alias("is_open"),
    ).alias(state_field)


def _states_between_splits(lines: DataFrame) -> DataFrame:
    """Propagate parser state across split boundaries, returning one row per split.

    ``begins_open`` flags a split that starts inside quotes, ``earlier_start`` is the start of the record
    it continues, and ``header`` is the position of its file's header. A line's ``place`` plus the
    split's ``shift`` gives its line number within the file.
    """
    splits = lines.groupBy(*SPLIT_KEYS).agg(
        struct(_last_state("if_closed"), _last_state("if_open")).alias("last"),
        F.min(when(~_is_empty_line(), col("place"))).alias("first_filled"),
        F.max("place").alias("last_place"),
        count("*").alias("lines"),
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle = col("last.if_closed.is_open").cast("int")
    is_reset = expr("last.if_closed.is_open = last.if_open.is_open")
    with_toggles = splits.withColumn("turns", F.sum(toggle).over(file_window))
    toggles_at_reset = coalesce(
        F.max(when(is_reset, col("turns") - toggle)).over(file_window), lit(0)
    )
    with_end_state = with_toggles.withColumn(
        "ends_open", (col("turns") - toggles_at_reset) % 2 == 1
    )
    local_start = nullif(_resolve_state("last")["start"], lit(_IN_EARLIER_SPLIT))
    return with_end_state.withColumn(
        "begins_open", lag("ends_open", default=False).over(file_window)
    ).select(
        *SPLIT_KEYS,
        "begins_open",
        (F.sum("lines").over(file_window) - col("last_place")).alias("shift"),
        last(local_start, ignorenulls=True)
        .over(preceding_window)
        .alias("earlier_start"),
        first("first_filled", ignorenulls=True).over(file_window).alias("header"),
        (col("ends_open") & lead("split_start").over(file_window).isNull()).alias(
            "is_unclosed"
        ),
    )
