"""Assemble WARC records into one nested row per capture.

Records from the same fetch reference each other through ``WARC-Concurrent-To``, in either direction
depending on the crawler, and may span archives. They are joined by record ID, never by position.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    min_by,
    sort_array,
    struct,
    when,
)

from tabforge.llm.columns import packed
from tabforge.operators.joins import lookup_join
from tabforge.runtime import materialize

CAPTURE_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource record, together with its related records.

    ``records`` must have the columns ``record_id``, ``record_type``, ``concurrent_to`` and ``refers_to``.
    All input columns are materialized and shuffled, so reduce payloads to the data you need first.

    ============  ===================================================================================
    ``response``  the capture's own record, as a struct
    ``request``   the request linked in either direction (lowest ID if there are several), or null
    ``metadata``  metadata records linked to the capture or its request, sorted by ID; may be empty
    ``original``  for a revisit, the referenced ``response`` and ``metadata``, if present
    ============  ===================================================================================

    Records are deduplicated by ID. Records without an ID, and orphaned request and metadata
    records, are dropped.
    """
    columns = [col(name) for name in ("record_id", "record_type", "concurrent_to")]
    unique_records = materialize(
        packed(records, *columns)
        .dropna(subset="record_id")
        .dropDuplicates(["record_id"])
    )
    responses = unique_records.filter(col("record_type").isin(*CAPTURE_TYPES))

    members = _get_capture_memberships(unique_records).join(
        unique_records.filter(col("record_type").isin("request", "metadata")),
        "record_id",
    )
    is_request = col("record_type") == "request"
    related_records = members.groupBy("capture").agg(
        min_by("row", when(is_request, col("record_id"))).alias("request"),
        sort_array(collect_list(when(~is_request, struct("record_id", "row"))))[
            "row"
        ].alias("metadata"),
    )
    captures = responses.select(
        col("record_id").alias("capture"), col("row").alias("response")
    )
    captures = captures.join(related_records, "capture", "left").withColumn(
        "metadata", coalesce("metadata", array())
    )
    return _join_original_responses(materialize(captures))


def _get_capture_memberships(records: DataFrame) -> DataFrame:
    """Return distinct ``(capture, record_id)`` pairs linking candidate captures to their related records."""
    links = records.select(
        "record_id", "record_type", explode("concurrent_to").alias("named")
    )
    is_capture = col("record_type").isin(*CAPTURE_TYPES)
    direct_links = links.select(
        when(is_capture, col("record_id")).otherwise(col("named")).alias("capture"),
        when(is_capture, col("named")).otherwise(col("record_id")).alias("record_id"),
        "record_type",
    )
    is_metadata = col("record_type") == "metadata"
    requests = direct_links.filter(~is_metadata).select(
        "capture", col("record_id").alias("named")
    )
    indirect_links = (
        links.filter(is_metadata).join(requests, "named").select("capture", "record_id")
    )
    return direct_links.drop("record_type").union(indirect_links).distinct()


def _join_original_responses(captures: DataFrame) -> DataFrame:
    """Add the ``original`` column. The join key may be skewed, since many captures can revisit one response."""
    original_id = when(
        col("response.record_type") == "revisit", col("response.refers_to")
    )
    keyed_captures = captures.withColumn("revisited", original_id)
    originals = captures.select(
        col("capture").alias("revisited"),
        struct("response", "metadata").alias("original"),
    )
    referenced = originals.join(
        keyed_captures.select("revisited").distinct(), "revisited", "left_semi"
    )
    return lookup_join(keyed_captures, referenced, ["revisited"]).select(
        "response", "request", "metadata", "original"
    )
