"""Test SimHash grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tabforge.llm.components import connected_components
from tabforge.llm.queries import near_duplicate_report
from tabforge.llm.simhash import SimHashGrouper, find_near_duplicate_pairs
from tabforge.runtime import create_small_df
from tests.llm.support import row_counts, documents, generate_text, with_edge_case_rows
from tests.support import read_pandas


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = Counter(
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    )
    hashes = [
        (xxhash.xxh64_intdigest(shingle, 42), count)
        for shingle, count in shingles.items()
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes if h >> bit & 1) > shingles.total()
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def expected_rows(rows):
    fingerprints = [simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if (pair[0] ^ pair[1]).bit_count() <= 2
        ),
    )
    keys_by_component = {}
    for (key, _), fingerprint in zip(rows, fingerprints):
        keys_by_component.setdefault(components[fingerprint], set()).add(key)
    return [
        (
            key,
            fingerprint,
            min(keys_by_component[components[fingerprint]] - {None}, default=None),
        )
        for (key, _), fingerprint in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_finds_all_near_duplicate_pairs_when_oversized_buckets_are_split(
    spark, distance
):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 15)]
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(5)))
        for _ in range(600)
    }
    signed_fingerprints = sorted(
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints
    )
    pairs_df = find_near_duplicate_pairs(
        create_small_df(spark, zip(signed_fingerprints), "fingerprint bigint"),
        distance,
        bucket_rows=4,
    )
    expected = {
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert set(row_counts(pairs_df, "low", "high")) == expected


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(-5, leaf) for leaf in range(1000, 1200)]
        + [(2000, 2000), (3001, 3000)]
    )
    edges_df = create_small_df(spark, edges, "a bigint, b bigint").repartition(4, "b")
    nodes_by_component = {}
    for node, component in connected_components(edges_df, links_per_task=40).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = set(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).values()
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_groups_match_brute_force_and_deduplicate_keeps_one_row_per_group(any_spark):
    original = generate_text(1, 900)
    near_duplicates = [
        original.replace(word, "edit", 1) for word in original.split()[100:140]
    ]
    rows = with_edge_case_rows(
        [
            original,
            original.encode().upper().decode(),
            *near_duplicates,
            "a b",
            "b a",
            "la di " * 90_000,
        ]
    )
    rows += [
        (None, generate_text(2, 40)),
        (None, generate_text(2, 40)),
        (None, generate_text(3, 40)),
    ]
    docs_df = documents(any_spark, rows)
    expected = expected_rows(rows)

    report_rows = SimHashGrouper().report(docs_df).collect()
    assert Counter(
        (key, fingerprint % 2**64, component)
        for key, fingerprint, component in report_rows
    ) == Counter(expected)
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 0})
        > 5
    )

    deduplicated_df = SimHashGrouper().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_counts(deduplicated_df, "doc_id", "text") == Counter(
        {row for row, (key, _, component) in zip(rows, expected) if key == component}
    )


def test_empty_input_returns_no_rows(spark):
    assert SimHashGrouper().deduplicate(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, tiny_data):
    docs_pdf = read_pandas(tiny_data, "documents")
    rows = expected_rows(list(zip(docs_pdf.doc_id, docs_pdf.text)))
    expected = [
        (key, f"{fingerprint:016x}", component) for key, fingerprint, component in rows
    ]
    assert sorted(
        map(tuple, near_duplicate_report(spark, tiny_data).collect())
    ) == sorted(expected)
