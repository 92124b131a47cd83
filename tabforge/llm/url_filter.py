"""URL allowlist and blocklist filtering as a sort-merge range join, using only built-in functions.

With host labels reversed, a domain and its subdomains share a key prefix and form a contiguous
interval in sort order, as do the paths under a directory. These intervals are either nested or
disjoint. URLs and interval endpoints are sorted together, with one sweep-line pass for hosts and
one for paths. Neither side is broadcast, so a list can contain many millions of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    bit_get,
    bool_or,
    coalesce,
    concat,
    explode_outer,
    expr,
    floor,
    left,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    split,
    stack,
    struct,
    transform,
    try_element_at,
    when,
)

from tabforge.functions.columns import col, constant
from tabforge.llm.columns import lower_ascii, sanitize_text
from tabforge.operators.frames import union_all, with_row_id
from tabforge.operators.joins import lookup_join
from tabforge.operators.ranking import running_totals
from tabforge.runtime import collect_bounded, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SLOTS_PER_WORD = 62
_MAX_PREFIX_LENGTHS = 10_000


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Return the key, ``host``, ``path``, best-matching ``rule`` and its ``verdict`` for each input row.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains when the URL path starts with the rule's path. The longest match takes precedence, with
    ties broken by the longer host. A rule listed with both verdicts blocks. Rules without a host are
    ignored, rules without a path match all paths, and an unknown verdict raises an error.

    The host is the ASCII-lowercased text from the first ``://`` to the next ``/``, ``?`` or ``#``.
    URLs that are null or lack ``://`` have an empty host and path, and any URL without a host is
    blocked. Other unmatched URLs get a null ``rule`` and the ``default`` verdict. Duplicate rows and
    null keys are preserved, and other columns are ignored. URLs are never truncated. Empty input
    produces empty output.
    """
    rules = materialize(_normalize_rules(rules))
    host, path = (
        regexp_extract(sanitize_text(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    page = struct(
        col(key).alias("id"), lower_ascii(host).alias("host"), path.alias("path")
    )
    urls = with_row_id(pages.select(page.alias("page")), "row")

    host_matches = with_active_prefixes(
        urls.withColumn("key", _host_key(F.col("page.host"))), rules.select("domain")
    )
    url_domains = host_matches.select(
        "row", "page", explode_outer("stack").alias("domain")
    )
    keyed_urls = materialize(
        url_domains.withColumn("key", _rule_key(F.col("domain"), F.col("page.path")))
    )
    path_matches = with_active_prefixes(keyed_urls, rules.select("rule_key"))

    longest_prefix = try_element_at("stack", lit(-1))
    precedence = struct(
        F.length(longest_prefix).alias("length"),
        F.length("domain").alias("depth"),
        longest_prefix.alias("key"),
    )
    best_matches = path_matches.groupBy("row", "page").agg(
        F.max(precedence)["key"].alias("rule_key")
    )
    fallback_verdict = when(F.col("page.host") == "", BLOCK).otherwise(default)
    return lookup_join(best_matches, rules.drop("domain"), ["rule_key"]).select(
        F.col("page.id").alias(key),
        "page.host",
        "page.path",
        "rule",
        coalesce("verdict", fallback_verdict).alias("verdict"),
    )


def with_active_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column listing the ``prefixes`` that each point's ``key`` starts with, shortest first.

    ``prefixes`` must have a single column. Each prefix is pushed at the start of its interval and popped
    at the end. Prefixes that are active together have different lengths, so the stack is stored as a
    bitset with one slot per length and updated with a running sum. Points must have a ``row`` ID, which
    spreads a skewed key across multiple partitions of the sweep.
    """
    prefixes = prefixes.toDF("prefix").distinct()
    length_rows = collect_bounded(
        prefixes.select(F.length("prefix")).distinct(),
        _MAX_PREFIX_LENGTHS,
        "prefix lengths",
    )
    lengths = constant(sorted(length for (length,) in length_rows), "array<int>")
    bitset_columns = [
        f"slots_{word}" for word in range(len(length_rows) // _SLOTS_PER_WORD + 1)
    ]

    # The byte 0xFF never occurs in UTF-8, so appending it gives an upper bound for all keys with that prefix.
    lower_bound = F.col("prefix").cast("binary")
    endpoints = stack(
        lit(2), lower_bound, lit(1), concat(lower_bound, lit(b"\xff")), lit(-1)
    ).alias("place", "change")
    bounds = prefixes.select(
        (array_position(lengths, F.length("prefix")) - 1).cast("int").alias("slot"),
        endpoints,
    )
    events = union_all(
        [points.withColumn("place", F.col("key").cast("binary")), materialize(bounds)]
    )
    deltas = {
        name: expr(
            f"IF(slot DIV {_SLOTS_PER_WORD} = {word}, change * shiftleft(1L, slot % {_SLOTS_PER_WORD}), 0)"
        )
        for word, name in enumerate(bitset_columns)
    }
    # Interval bounds have a null row ID, so they sort before points at the same position.
    points_with_bitsets = running_totals(events, ["place", "row"], deltas).filter(
        F.col("change").isNull()
    )

    def prefix_if_active(length: Column, slot: Column) -> Column:
        word = array(*(f"{name}_before" for name in bitset_columns))[
            floor(slot / _SLOTS_PER_WORD)
        ]
        return when(bit_get(word, slot % _SLOTS_PER_WORD) == 1, left("key", length))

    return points_with_bitsets.select(
        *points.columns,
        array_compact(transform(lengths, prefix_if_active)).alias("stack"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate the rules, adding the prefix keys for host and path matching."""
    host = lower_ascii(sanitize_text("host"))
    path = sanitize_text("path")
    verdict = when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        raise_error(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    )
    keyed_rules = rules.filter(host != "").select(
        _host_key(host).alias("domain"),
        _rule_key(_host_key(host), path).alias("rule_key"),
        concat(host, path).alias("rule"),
        verdict.alias("verdict"),
    )
    is_blocked = bool_or(F.col("verdict") == BLOCK)
    return keyed_rules.groupBy("domain", "rule_key", "rule").agg(
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _host_key(host: Column) -> Column:
    """Reverse the host labels, so that ``www.example.org`` becomes ``org.example.www.``.

    The trailing dot prevents ``examples.org`` from matching ``example.org``.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _rule_key(domain: Column, path: Column) -> Column:
    """Concatenate a host key and a path with a delimiter that neither can contain."""
    return concat(domain, lit("?"), path)
