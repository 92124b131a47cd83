"""Queries that run each text operator on the full tables in a data directory and return a flat report."""

import hashlib
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha1,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tabforge.functions.columns import constant
from tabforge.llm.bpe import BytePairVocabulary, round_trip
from tabforge.llm.centroids import CentroidClustering, quantize
from tabforge.llm.columns import sanitize_text
from tabforge.llm.decontamination import Decontaminator
from tabforge.llm.jaccard_join import JaccardJoin
from tabforge.llm.license_templates import FAMILY_TEMPLATES, TEMPLATES
from tabforge.llm.licenses import scan_licenses
from tabforge.llm.periodic_runs import collapse_runs
from tabforge.llm.quality_classifier import score_quality
from tabforge.llm.quality_rules import QualityRules
from tabforge.llm.secret_rules import GENERIC_RULES
from tabforge.llm.secret_scan import SecretScanCache
from tabforge.llm.simhash import SimHashGrouper
from tabforge.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tabforge.llm.token_counts import count_tokens
from tabforge.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tabforge.llm.warc.captures import assemble_captures
from tabforge.llm.warc.reader import read_records
from tabforge.llm.warc.writer import KEY_FIELD, write_archives
from tabforge.runtime import new_scratch_dir

# Allowlist and blocklist rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``labels`` of all licenses detected in each document and the best match ``score`` (0 if none).

    The base columns describe phrases that name a license family: the match count, the starting word
    positions of the first and last match, and their labels.
    """
    family_indices = [TEMPLATES.index(template) for template in FAMILY_TEMPLATES]
    scanned_df = scan_licenses(DOCUMENTS.read(spark, data_dir))
    return scanned_df.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(family_indices)),
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_sorted_distinct("base.label").alias("base_labels"),
        _join_sorted_distinct("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, which ones, and how closely they match."""
    return Decontaminator(BENCHMARK.read(spark, data_dir)).report(
        DOCUMENTS.read(spark, data_dir)
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results. ``base_failed`` covers the two word-count rules."""
    report_df = QualityRules().report(DOCUMENTS.read(spark, data_dir))
    report_df = report_df.withColumn(
        "base_failed",
        arrays_overlap("failed_rules", lit(["few_words", "repeat_words"])),
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    share_cols = [name for name in report_df.columns if name.endswith("_share")]
    return report_df.select(
        *leading_cols,
        *share_cols,
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality. One third of the ids are held out from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scored_df = score_quality(
        DOCUMENTS.read(spark, data_dir),
        LABELS.read(spark, data_dir).filter(~is_held_out),
    )
    prediction = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest crawl rule that matches each page's URL, and whether the page is allowed."""
    rules_array = lit([list(rule) for rule in URL_RULES])
    rules_df = spark.tvf.explode(rules_array).selectExpr(
        "col[0] AS verdict", "col[1] AS host", "col[2] AS path"
    )
    return apply_url_rules(PAGES.read(spark, data_dir), rules_df)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among the document and its near-duplicates."""
    grouped_df = SimHashGrouper().report(DOCUMENTS.read(spark, data_dir))
    return grouped_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return one row per capture read.

    A revisit record reports the payload size, SHA-1 and page id of the response it refers to.
    """
    archive_dir = archive_dir or new_scratch_dir(spark, "archives")
    write_archives(PAGES.read(spark, data_dir), archive_dir)
    metadata_fields = when(
        col("record_type") == "metadata", col("payload").cast("string")
    )
    records_df = read_records(spark, archive_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        regexp_extract(metadata_fields, rf"(?m)^{KEY_FIELD}: (\S+)", 1)
        .try_cast("bigint")
        .alias("page_id"),
    )
    resolved_response = coalesce("original.response", "response")
    return assemble_captures(records_df).select(
        get("metadata", 0)["page_id"].alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        get("original.metadata", 0)["page_id"].alias("refers_to"),
    )


def secret_report(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secret ``spans`` as kind:start:end, plus counts and a digest for the generic kinds.

    If ``ledger_dir`` persists between runs, the scan is incremental and covers only new texts and changed rules.
    """
    scanned_df = SecretScanCache(ledger_dir or new_scratch_dir(spark, "ledger")).scan(
        DOCUMENTS.read(spark, data_dir)
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_findings(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def token_count_report(
    spark: SparkSession, data_dir: str, limit: int = 1024
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    n_bytes = octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes")
    counts_df = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", n_bytes, count_tokens("text").alias("n_tokens")
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = BytePairVocabulary.from_file()
    round_trip_df = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", round_trip("text", vocabulary).alias("coded")
    )
    return round_trip_df.select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding to one of eight clusters and return its squared distance to the centroid.

    ``cluster_inertia`` sums these distances within the cluster, and ``inertia`` sums them over all clusters.
    """
    points = quantize(EMBEDDINGS.read(spark, data_dir), dimensions=64, scale=1024)
    clustering = CentroidClustering(clusters=8, iterations=10, seed=3).fit(points)
    inertia_by_cluster = dict(
        clustering.assignments.groupBy("cluster").sum("distance").collect()
    )
    inertias = [
        inertia_by_cluster.get(cluster, 0)
        for cluster in range(len(clustering.centroids))
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.assignments.select(
        "*",
        get(constant(inertias, "array<bigint>"), "cluster").alias("cluster_inertia"),
        lit(sum(inertias)).cast("bigint").alias("inertia"),
        get(constant(digests, "array<string>"), "cluster").alias("centroid_sha256"),
    )


def periodic_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with every run collapsed to its first period."""
    return collapse_runs(DOCUMENTS.read(spark, data_dir))


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Return each document's run count, its most repeated run, and digests of the runs and collapsed text.

    Ties go to the first run. ``exponent_milli`` is that run's repeat count (length / period) in thousandths.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        has_higher_exponent = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_higher_exponent, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    runs_df = collapse_runs(documents).withColumn(
        "best", aggregate("runs", get("runs", 0), max_by_exponent)
    )
    return runs_df.select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period AS exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def shingle_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 4-word shingle count and the smallest id in its 85% Jaccard similarity group."""
    return JaccardJoin(shingle_words=4, percent=85).report(
        DOCUMENTS.read(spark, data_dir)
    )


def get_reference_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL that produces the same result as the named query."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")


def _join_sorted_distinct(array_col: str) -> Column:
    return array_join(sort_array(array_distinct(array_col)), ",")
