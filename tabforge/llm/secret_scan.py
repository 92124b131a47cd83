"""Incremental secret scanning backed by a content-addressed cache.

A blob is a text identified by its SHA-256 hash. The cache records the rule versions each blob has
been scanned with and their findings. A run scans only the uncached (blob, rule) pairs, deduplicated
across paths and revisions, and joins the findings back to every row that contains the blob.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    arrow_udf,
    coalesce,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tabforge.functions.columns import col, quoted
from tabforge.llm.columns import packed, sanitize_text
from tabforge.llm.secret_rules import RULES, SecretRule
from tabforge.llm.verdicts import join_verdicts
from tabforge.operators.joins import lookup_join
from tabforge.runtime import materialize
from tabforge.sources.files import exists

_FINDINGS_SCHEMA = "array<struct<rule: string, start: bigint, end: bigint>>"
_ENTRY_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class SecretScanCache:
    """A cache of scan results in a Parquet directory. It stores offsets only, never the secrets.

    Entries are self-contained and append-only, so failed or concurrent runs leave the cache valid.
    Null text is treated as the empty blob, and texts are never truncated. Duplicate rows and null
    paths are preserved. Empty input produces empty output.
    """

    folder: str
    rules: Sequence[SecretRule] = RULES

    def scan(
        self,
        documents: DataFrame,
        path: Sequence[str] = ("doc_id",),
        text: str = "text",
    ) -> DataFrame:
        """Return the ``path`` columns (such as file and revision) and the ``findings`` for each input row.

        Each finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings
        are sorted by start offset, then by rule order. Other input columns are ignored.
        """
        joined = lookup_join(
            self._update(documents, path, text),
            self._findings(documents.sparkSession),
            ["blob"],
        )
        return joined.select("path.*", coalesce("findings", array()).alias("findings"))

    def redact(
        self,
        documents: DataFrame,
        path: Sequence[str] = ("doc_id",),
        text: str = "text",
        mark: str = "[REDACTED]",
        spared_kinds: Collection[str] = (),
    ) -> DataFrame:
        """Replace each group of overlapping findings with ``mark``, preserving all rows, columns and null texts.

        Findings whose kind is in ``spared_kinds`` are recorded in the cache but not redacted.
        """
        self._update(documents, path, text)

        @arrow_udf("string")
        def redact_udf(texts: pa.Array, findings: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), findings.to_pylist())
            return pa.array(
                [
                    None if spans is None else _redact(body, spans, mark)
                    for body, spans in pairs
                ],
                pa.string(),
            )

        findings_to_redact = self._findings(documents.sparkSession, spared_kinds)
        joined = join_verdicts(
            packed(documents, _content_hash(text)), findings_to_redact, ["blob"]
        )
        original_text = F.col("row")[text]
        text_to_redact = when(
            F.col("findings").isNotNull(), sanitize_text(original_text)
        )
        redacted = joined.select(
            "row",
            coalesce(redact_udf(text_to_redact, "findings"), original_text).alias(
                "redacted"
            ),
        )
        return redacted.select(
            F.col("row").withField(quoted(text), F.col("redacted")).alias("row")
        ).select("row.*")

    def entries(self, spark: SparkSession) -> DataFrame:
        """Read one row per blob and run: the ``blob``, the versions of the ``rules`` applied and their ``findings``."""
        return spark.read.schema(_ENTRY_SCHEMA).parquet(
            *([self.folder] if exists(spark, self.folder) else [])
        )

    def _update(
        self, documents: DataFrame, path: Sequence[str], text: str
    ) -> DataFrame:
        """Scan uncached (blob, rule) pairs, append the results, and return each row's ``path`` and ``blob``."""
        path_struct = struct(*map(col, path)).alias("path")
        manifest = materialize(documents.select(path_struct, _content_hash(text)))
        cached_rules = (
            self.entries(documents.sparkSession)
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("done"))
        )
        # Pick one representative path per blob so that duplicates are filtered in place instead of shuffled.
        blobs = manifest.groupBy("blob").agg(
            F.min(xxhash64("path")).alias("holder"), count("*").alias("paths")
        )
        applied_versions = coalesce(array_intersect(self._versions(), "done"), array())
        blob_states = materialize(
            blobs.join(cached_rules, "blob", "left").withColumn(
                "done", applied_versions
            )
        )

        # Most blobs are new on the first run and fully cached on later runs. Only the exceptions need a lookup.
        is_new = expr("size(done) = 0 AND paths = 1")
        is_cached = size("done") == size(self._versions())
        mostly_new = blob_states.agg(count_if(is_new) > count_if(is_cached)).first()[0]
        texts = documents.select(
            _content_hash(text),
            xxhash64(path_struct).alias("own"),
            sanitize_text(text).alias("text"),
        )
        lookup_states = blob_states.filter(~is_new if mostly_new else ~is_cached)
        key_counts = blob_states.selectExpr("blob", "paths count")
        joined = lookup_join(texts, lookup_states, ["blob"], key_counts=key_counts)
        needs_scan = when(F.col("done").isNull(), mostly_new).otherwise(
            ~is_cached & (F.col("own") == F.col("holder"))
        )
        pending = joined.filter(needs_scan).withColumn(
            "done", coalesce("done", array())
        )
        missing_versions = array_except(self._versions(), "done")
        scanned = pending.select(
            "blob", missing_versions.alias("rules"), self._matches().alias("findings")
        )
        scanned.distinct().write.mode("append").parquet(self.folder)
        return manifest

    def _matches(self) -> Column:
        """Return a column of findings in ``text``, skipping the rule versions listed in ``done``."""
        rules_by_version = {rule.version: rule for rule in self.rules}
        finding_type = pa.struct(
            {"rule": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )

        @arrow_udf(_FINDINGS_SCHEMA)
        def scan_udf(texts: pa.Array, applied_versions: pa.Array) -> pa.Array:
            findings = [[] for _ in range(len(texts))]
            for version, rule in rules_by_version.items():
                cached_rows = pc.list_parent_indices(applied_versions).filter(
                    pc.equal(applied_versions.flatten(), version)
                )
                pending_rows = np.delete(np.arange(len(texts)), cached_rows.to_numpy())
                is_candidate = pc.match_substring_regex(
                    texts.take(pending_rows) if len(cached_rows) else texts,
                    rule.pattern,
                )
                for row in pending_rows[is_candidate.to_numpy(zero_copy_only=False)]:
                    findings[row] += [
                        (version, *span) for span in rule.spans(texts[row].as_py())
                    ]
            return pa.array(findings, pa.list_(finding_type))

        return scan_udf("text", "done")

    def _findings(
        self, spark: SparkSession, spared_kinds: Collection[str] = ()
    ) -> DataFrame:
        """Return each blob's sorted findings for the current rules, omitting blobs without findings."""
        excluded_versions = [
            rule.version for rule in self.rules if rule.kind in spared_kinds
        ]
        cached_findings = (
            self.entries(spark)
            .select("blob", inline("findings"))
            .filter(~F.col("rule").isin(excluded_versions))
        )
        current_findings = cached_findings.withColumn(
            "rank", array_position(self._versions(), F.col("rule"))
        ).filter("rank > 0")
        kinds = lit([rule.kind for rule in dict.fromkeys(self.rules)]).cast(
            "array<string>"
        )
        findings = transform(
            sort_array(collect_set(struct("start", "rank", "end"))),
            lambda span: struct(
                kinds[span["rank"] - 1].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        return current_findings.groupBy("blob").agg(findings.alias("findings"))

    def _versions(self) -> Column:
        return lit([rule.version for rule in dict.fromkeys(self.rules)]).cast(
            "array<string>"
        )


def _content_hash(text: str) -> Column:
    return unhex(sha2(sanitize_text(text), 256)).alias("blob")


def _redact(text: str, findings: list[dict], mark: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], mark]
        cursor = max(cursor, finding["end"])
    return "".join(parts) + text[cursor:]
