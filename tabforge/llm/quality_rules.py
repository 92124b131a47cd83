"""Heuristic quality filters that reject short, repetitive and symbol-heavy documents.

Each task computes metrics for its own texts using rolling hashes, and the rules are column
expressions over those metrics. No shuffle is required.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, size, when

from tabforge.functions.columns import col
from tabforge.llm.arrays import byte_counts
from tabforge.llm.columns import map_texts, packed
from tabforge.llm.repetition import TokenizedBatch, count_duplicate_lines, share

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maximum allowed fraction of a text's characters, keyed by n-gram length, based on Rae et al. (2021), table A1.
_TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
_DUPLICATE_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on document quality metrics. A value equal to its threshold passes.

    ====================  ========================================================================
    ``n_words``           number of words, split on ASCII whitespace
    ``word_chars``        number of code points in those words
    ``n_symbols``         number of characters from ``#*$%&|<>``
    ``n_dup_lines``       number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``    number of words in repeated 5-grams, including first occurrences
    ``dup_line_share``    fraction of line characters in duplicate lines
    ``top_<n>_share``     largest fraction of ``word_chars`` taken up by a single repeated n-gram
    ``dup_<n>_share``     fraction of ``word_chars`` in n-grams that duplicate an earlier one
    ====================  ========================================================================

    The ``dup`` fractions exclude first occurrences, so a short text can repeat a sentence once and pass.

    A null or empty text has all metrics equal to 0 and fails the minimum word count. Rows are
    evaluated independently, so duplicate rows, null keys and other columns do not affect the result.
    Texts are never truncated, and empty input produces empty output.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.2
    max_top_shares: Mapping[int, float] = field(default_factory=_TOP_NGRAM_LIMITS.copy)
    max_dup_shares: Mapping[int, float] = field(
        default_factory=_DUPLICATE_NGRAM_LIMITS.copy
    )

    def report(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the key, all metrics, the ``failed_rules`` names and the ``kept`` flag for each input row."""
        metrics_df = documents.select(col(key).alias("id"), self._measures(text))
        report_df = metrics_df.select(
            F.col("id").alias(key),
            "measures.*",
            self._failed_rules().alias("failed_rules"),
        )
        return report_df.withColumn("kept", size("failed_rules") == 0)

    def keep(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Filter to the rows that pass all rules, preserving all input columns."""
        return (
            packed(documents, self._measures(text))
            .filter(size(self._failed_rules()) == 0)
            .select("row.*")
        )

    def _share_limits(self) -> dict[str, float]:
        top_limits = {
            f"top_{n}_share": limit for n, limit in self.max_top_shares.items()
        }
        dup_limits = {
            f"dup_{n}_share": limit for n, limit in self.max_dup_shares.items()
        }
        return {"dup_line_share": self.max_dup_line_share} | top_limits | dup_limits

    def _measures(self, text: str) -> Column:
        metric_types = dict.fromkeys(_COUNT_METRICS, "bigint") | dict.fromkeys(
            self._share_limits(), "double"
        )
        max_ngram_length = max(
            [REPEAT_WINDOW, *self.max_top_shares, *self.max_dup_shares]
        )
        kernel = partial(
            _compute_metrics, names=list(metric_types), longest=max_ngram_length
        )
        fields_ddl = ", ".join(
            f"{name}: {data_type}" for name, data_type in metric_types.items()
        )
        return map_texts(text, lambda: kernel, f"struct<{fields_ddl}>").alias(
            "measures"
        )

    def _failed_rules(self) -> Column:
        metrics = F.col("measures")
        failure_conditions = {
            "few_words": metrics["n_words"] < self.min_words,
            "repeat_words": 100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * metrics["n_words"],
            "symbols": metrics["n_symbols"]
            > self.max_symbols_per_word * metrics["n_words"],
        } | {
            name: metrics[name] > limit for name, limit in self._share_limits().items()
        }
        return array_compact(
            array(
                *(
                    when(condition, name)
                    for name, condition in failure_conditions.items()
                )
            )
        )


def _compute_metrics(
    texts: pa.StringArray, names: list[str], longest: int
) -> pa.StructArray:
    words = TokenizedBatch(texts)
    metrics = {"n_words": words.counts, "word_chars": words.chars}
    metrics["n_symbols"] = byte_counts(texts)[:, list(SYMBOLS)].sum(axis=1)
    _, metrics["n_dup_lines"], metrics["dup_line_share"] = count_duplicate_lines(texts)
    for n, starts, occurrences, is_duplicate in words.repeats(longest):
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = words.covered(starts, n)[0]
        if f"dup_{n}_share" in names:
            metrics[f"dup_{n}_share"] = share(
                words.covered(starts[is_duplicate], n)[1], words.chars
            )
        if f"top_{n}_share" in names:
            metrics[f"top_{n}_share"] = share(
                words.heaviest(starts, n, occurrences), words.chars
            )
    return pa.StructArray.from_arrays([metrics[name] for name in names], names)
