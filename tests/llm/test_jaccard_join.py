"""Test the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic, with deliberate edits."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabforge.llm.jaccard_join import JaccardJoin
from tabforge.llm.queries import shingle_overlap_groups
from tabforge.llm.shingle_sets import shingle_sets
from tabforge.llm.signature_trees import SimilarityTraversal, build_tree, build_leaves
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import read_pandas


def reference_shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    overlaps = (
        (i, j, len(left & right), len(left) + len(right))
        for (i, left), (j, right) in pairs
    )
    return [
        (i, j)
        for i, j, overlap, total in overlaps
        if overlap and 100 * overlap >= percent * (total - overlap)
    ]


def reference_connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            for node in (merged := components[src] | components[dst]):
                components[node] = merged
    return components


def reference_report(rows, size, percent):
    sets = [reference_shingles(text, size) for _, text in rows]
    edges = reference_similar_pairs(sets, percent)
    degrees = Counter(node for edge in edges for node in edge)
    for index, component in enumerate(reference_connected_components(len(rows), edges)):
        min_doc_id = min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        yield rows[index][0], len(sets[index]), min_doc_id, degrees[index]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def corpus(seed):
    """Generate groups near the similarity threshold, a chain with disjoint endpoints, and texts with shared boilerplate."""
    rng = random.Random(seed)
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randint(0, 6), rng)
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(n, n), rng.randint(0, 1 + n // 40), rng)
        for n in [*range(8, 200, 7)] * 3
    ]
    texts += [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 7)
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(1000 + n, n)}" for n in range(40)
    ]
    return [
        *texts,
        texts[0].upper(),
        "one two",
        "ONE\ttwo",
        "one two three",
        "É",
        "é",
        "ha " * 9,
        "ha " * 90,
    ]


def test_hashed_shingle_sets_preserve_sizes_and_overlaps():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b c",
        "a b c d",
        "A b C d e",
        "b c d e a b c d",
        "x",
        *corpus(0)[:9],
    ]
    actual = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(["left out", *texts])[1:], 4)
    ]
    expected = [reference_shingles(text, 4) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=25),
    st.sampled_from([1, 50, 85, 100]),
)
def test_traversal_matches_reference_components_and_degrees(sets, percent):
    edges = reference_similar_pairs(sets, percent)
    num_nodes = len(sets)
    for copy_counts in (None, [1] * num_nodes):
        leaves = build_leaves([np.array(sorted(tokens)) for tokens in sets])
        traversal, trees = SimilarityTraversal(num_nodes, percent, copy_counts), [
            build_tree(leaves[offset::2]) for offset in (0, 1)
        ]
        traversal.between(*trees)
        for tree in trees:
            traversal.within(tree)
        roots = [traversal.root_of(node) for node in range(num_nodes)]
        assert [
            {j for j in range(num_nodes) if roots[j] == root} for root in roots
        ] == reference_connected_components(num_nodes, edges)
    assert traversal.links == [
        sum(node in edge for edge in edges) for node in range(num_nodes)
    ]


@pytest.mark.parametrize(("own_tokens", "groups"), [(2, 1), (20, 2_000)])
def test_traversal_avoids_all_pairs_comparison_above_and_below_threshold(
    own_tokens, groups
):
    sets = [
        np.append(np.arange(100), 100 * i + np.arange(own_tokens))
        for i in range(1, 2_001)
    ]
    traversal = SimilarityTraversal(len(sets), 85)
    traversal.within(build_tree(build_leaves(sets)))
    assert len(set(map(traversal.root_of, range(len(sets))))) == groups
    assert traversal.comparisons < 4 * len(sets)


def test_components_are_exact_when_groups_span_multiple_trees(cramped_spark):
    long_text = generate_text(4, 30_000)
    rows = with_edge_case_rows(
        [
            *corpus(1),
            long_text,
            f"{long_text} {generate_text(5, 5_000)}",
            f"{generate_text(6, 6_000)} {long_text}",
        ]
    )
    report_df = JaccardJoin(4, 85, tree_shingles=3_000, common_shingles=50).report(
        documents(cramped_spark, rows)
    )
    assert row_counts(report_df, "*") == Counter(
        row[:3] for row in reference_report(rows, 4, 85)
    )


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 40)])
def test_counts_each_similar_pair_once(spark, size, percent):
    rows = with_edge_case_rows(corpus(2))
    report_df = JaccardJoin(size, percent, tree_shingles=5_000).report(
        documents(spark, rows), count_links=True
    )
    assert row_counts(report_df, "*") == Counter(reference_report(rows, size, percent))


def test_deduplicate_keeps_one_row_per_component(spark):
    rows = [
        *with_edge_case_rows(corpus(3)[::3]),
        (900, None),
        (900, None),
        (None, generate_text(7, 40)),
        (None, generate_text(7, 40)),
    ]
    components = reference_connected_components(
        len(rows),
        reference_similar_pairs([reference_shingles(text, 5) for _, text in rows], 80),
    )
    representatives = {
        min(component, key=lambda i: (rows[i][0] is None, rows[i][0] or 0, i))
        for component in components
    }
    deduplicated_df = JaccardJoin().deduplicate(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, rows).columns
    assert row_counts(deduplicated_df, "doc_id", "text") == Counter(
        rows[i] for i in representatives
    )
    assert JaccardJoin().deduplicate(documents(spark, [])).collect() == []


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    rows = list(
        enumerate(map(" ".join, [words[:20], words[:17], words[20:], words[20:36]]))
    )
    assert sorted(JaccardJoin(1, 85).report(documents(spark, rows)).collect()) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 20, 2),
        (3, 16, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().report(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_data):
    rows = list(
        read_pandas(small_data, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    assert row_counts(shingle_overlap_groups(spark, small_data), "*") == Counter(
        row[:3] for row in reference_report(rows, 4, 85)
    )
