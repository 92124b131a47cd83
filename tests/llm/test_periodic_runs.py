"""Test periodic run detection against a brute-force search of all periods and positions. All texts are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabforge.llm.block_matches import TransformedBlocks
from tabforge.llm.number_transform import PRIME, transform
from tabforge.llm.periodic_runs import PeriodicRunFinder, trim_runs
from tabforge.llm.queries import periodic_run_report, summarise_runs
from tests.llm.support import row_counts, documents, generate_text, with_edge_case_rows
from tests.support import plan_of, read_pandas


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_words=24, min_repeats=3):
    codes = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[:-period] == codes[period:], prepend=False, append=False)
        )
        starts = boundaries[0::2]
        lengths = boundaries[1::2] - boundaries[0::2] + period
        for run in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            periods.setdefault((int(starts[run]), int(lengths[run])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def plain_trim(text):
    segments = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]*", text)
    for start, length, period in reference_runs(words_of(text)):
        segments[start + period : start + length] = [""] * (length - period)
    return "".join(segments)


def reference_summary(words):
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    texts = "".join(",".join(map(str, run)) + "\n" for run in runs), reference_collapse(
        words, runs
    )
    return (
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def assert_batch_matches_reference(finder, word_lists):
    results = finder.find_in_batch(
        pa.array(map(" ".join, word_lists), pa.string())
    ).to_pylist()
    for words, result in zip(word_lists, results, strict=True):
        runs = reference_runs(words, finder.min_words, finder.min_repeats)
        assert [tuple(run.values()) for run in result["runs"]] == runs
        assert result["collapsed"] == reference_collapse(words, runs)


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abc", k=rng.randint(0, 5))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(0, 5 * len(unit))] + generate_nested_repeats(rng, 0)


def fibonacci_words(length):
    previous, current = ["b"], ["a"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@pytest.mark.parametrize("size", [2, 16, 1 << 17])
def test_inverse_transform_restores_largest_residues_up_to_scale(size):
    columns = np.column_stack(
        [np.full(size, PRIME - 1), np.random.default_rng(0).integers(PRIME, size=size)]
    )
    np.testing.assert_array_equal(
        transform(transform(columns), inverse=True), columns * size % PRIME
    )


@pytest.mark.parametrize(("size", "ahead"), [(1, 1), (4, 0), (4, 3), (8, 5)])
def test_block_occurrences_match_direct_comparison(size, ahead):
    codes = np.random.default_rng(1).choice([7, 2**40], 501, p=[0.2, 0.8])
    blocks = TransformedBlocks(codes, size)
    matches = blocks.occurrences(np.arange(blocks.count), ahead)
    for offset, block in np.ndindex(matches.shape):
        pattern, window = (
            codes[start : start + size]
            for start in (block * size, (block + ahead) * size + offset)
        )
        assert matches[offset, block] == np.array_equal(pattern, window)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 2**32),
    limits=st.sampled_from([(24, 3), (2, 2), (7, 2), (100, 3), (300, 2), (9, 5)]),
)
def test_finds_all_nested_and_overlapping_runs(seed, limits):
    rng = random.Random(seed)
    assert_batch_matches_reference(
        PeriodicRunFinder(*limits),
        [generate_nested_repeats(rng, rng.randint(0, 4)) for _ in range(6)],
    )


def test_minimum_run_length_boundary_for_each_period():
    word_lists = []
    for period in [*range(1, 140), 255, 256, 511, 512, 513]:
        shortest_run = [f"w{i % period}" for i in range(max(24, 3 * period))]
        word_lists += [
            shortest_run,
            shortest_run[:-1],
            [*generate_text(period, period % 19).split(), *shortest_run, "end"],
        ]
    assert_batch_matches_reference(
        PeriodicRunFinder(),
        [*word_lists, fibonacci_words(3_000), ["same"] * 12, ["same"] * 12],
    )


def test_code_collisions_modulo_prime_produce_no_false_runs():
    codes = np.arange(60) * PRIME
    assert TransformedBlocks(codes, 8).occurrences(np.arange(3), 1)[:, :3].all()
    assert len(PeriodicRunFinder()._runs(codes, np.full(60, 20))) == 0


def test_large_repetitive_texts_avoid_quadratic_runtime():
    start_time = time.process_time()
    unit = ["x"] * 49_999 + ["y"]
    results = (
        PeriodicRunFinder()
        .find_in_batch(pa.array(["x " * 200_000, " ".join(unit * 4)]))
        .to_pylist()
    )
    assert results[0] == {
        "runs": [{"start": 0, "length": 200_000, "period": 1}],
        "collapsed": "x",
    }
    assert [run["period"] for run in results[1]["runs"]] == [
        1,
        50_000,
        1,
        1,
        1,
    ] and results[1]["collapsed"] == "x y"
    assert time.process_time() - start_time < 60


def test_summary_handles_edge_case_rows_and_ties(spark):
    tied_text = f"{'a b ' * 15}{generate_text(1, 9)} {'c d e ' * 15}"
    rows = with_edge_case_rows(
        [
            tied_text,
            "Ha\tha\n" * 40,
            f"{generate_text(2, 9_000)} " * 3,
            generate_text(3, 500),
            "é è " * 24,
        ]
    )
    summary_df = summarise_runs(documents(spark, rows))
    assert row_counts(summary_df, "*") == Counter(
        (key, *reference_summary(words_of(text))) for key, text in rows
    )
    assert summarise_runs(documents(spark, [])).collect() == []


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 2**32))
def test_trim_removes_repeats_and_preserves_remaining_whitespace(seed):
    rng = random.Random(seed)
    separators = [" ", "\n\n", "\t ", "\r\n", "\x0b\x0c"]
    word_lists = [generate_nested_repeats(rng, rng.randint(0, 3)) for _ in range(6)]
    joined_texts = [
        "".join(
            rng.choice(separators) + word.replace("c", "é\x1c\xa0") for word in words
        )
        for words in word_lists
    ]
    texts = [rng.choice([text, text.lstrip(), f"{text}\n"]) for text in joined_texts]
    assert PeriodicRunFinder().trim_batch(
        pa.array(["left out", *texts])[1:]
    ).to_pylist() == list(map(plain_trim, texts))


def test_trim_preserves_all_rows_and_columns(spark):
    rows = with_edge_case_rows(
        [
            f"Title\n\n  {'and on ' * 20}\n\nEnd.\n",
            f"{generate_text(2, 9_000)}\n" * 3,
            generate_text(3, 50),
        ]
    )
    trimmed_df = trim_runs(documents(spark, rows))
    assert trimmed_df.columns == documents(spark, rows).columns
    assert row_counts(trimmed_df, "doc_id", "text") == Counter(
        (key, text and plain_trim(text)) for key, text in rows
    )
    assert plain_trim(rows[0][1]) == "Title\n\n  and on \n\nEnd.\n"
    assert trim_runs(documents(spark, [])).collect() == []


def test_report_covers_all_documents_without_shuffle(spark, tiny_data):
    report_df = periodic_run_report(spark, tiny_data)
    texts = read_pandas(tiny_data, "documents").set_index("doc_id").text
    assert "Exchange" not in plan_of(report_df)
    expected = {
        key: reference_collapse(words, reference_runs(words))
        for key, words in texts.map(words_of).items()
    }
    assert dict(report_df.select("doc_id", "collapsed").collect()) == expected
