"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabforge.runtime import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "É ß İ K 😀 \u00a0\u2028\x85\x1c\x00 漢字",
    "\n\nsame\nsame\n \n \n",
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = [
    "id",
    "version",
    "row",
    "words",
    "measures",
    "fingerprint",
    "blob",
    "findings",
    "_salt",
    "_key_0",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "té", "vor", "zu", "ß", "pa", "ri", "wy"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, plus columns with conflicting names."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))
    )


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs starting at 0, and append edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (0, texts[0]),
        (0, generate_text(987, 30)),
        (None, texts[-1]),
    ]


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))
