"""Tests for executor-side binning and histogram aggregation against reference implementations."""

import gc
import pickle
import platform
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tabforge.functions.vectors import vector_entries
from tabforge.learning import histograms

BIN_COUNTS = [3, 64, 2, 1, 5, 7, 4, 6]
BIN_OFFSETS = np.cumsum([0, *BIN_COUNTS]).tolist()
# The root routes bin 1 of the first feature to node 2 and its other bins to node 1.
STUMP_ROUTES = (
    1,
    np.array([0, 3, 3]),
    np.array([0, 3, 4]),
    np.array([1, 2, 1, 1, 2], np.uint8),
)


@pytest.fixture(autouse=True)
def thawed():
    """Undo ``gc.freeze()`` after each test, since the task code that calls it runs in the test process."""
    yield
    gc.unfreeze()


def random_block(seed, num_rows):
    rng = np.random.default_rng(seed)
    codes = np.array(
        [rng.integers(0, num_bins, num_rows) for num_bins in BIN_COUNTS], np.uint8
    )
    return {
        "codes": codes,
        "labels": rng.normal(size=num_rows),
        "margins": rng.normal(size=num_rows),
    }


def unpack_blocks(blocks):
    return histograms.unpack((pickle.dumps(block),) for block in blocks)


@pytest.mark.parametrize("count", [0, 1, 16, 17, 63, 300])
@pytest.mark.parametrize("scale", [1e-320, 1.0, 1.7e308])
def test_assign_bins_matches_searchsorted(count, scale):
    rng = np.random.default_rng(count)
    edges = np.sort(rng.uniform(-1, 1, count) ** 3 * scale)
    adjacent_values = (
        np.nextafter(edges, direction) for direction in (-np.inf, np.inf)
    )
    values = np.concatenate(
        [
            rng.uniform(-1, 1, 5_000) * scale,
            edges,
            *adjacent_values,
            [-1.7e308, -0.0, 1.7e308],
        ]
    )
    np.testing.assert_array_equal(
        histograms.assign_bins(values, edges), edges.searchsorted(values)
    )


def test_assign_bins_rarely_falls_back_to_binary_search():
    searched_values = []

    class EdgesSpy(np.ndarray):
        def searchsorted(self, values):
            searched_values.extend(values)
            return super().searchsorted(values)

    histograms.assign_bins(
        np.linspace(0, 64, 10_000), np.arange(1.0, 64).view(EdgesSpy)
    )
    assert 0 < len(searched_values) < 600


def test_vector_entries_converts_dense_and_sparse_vectors_to_arrays(spark):
    df = spark.createDataFrame(
        [(Vectors.dense(1, 0, 2),), (Vectors.sparse(3, {1: 5}),)], ["features"]
    )
    assert [
        entries for (entries,) in df.select(vector_entries("features")).collect()
    ] == [[1, 0, 2], [0, 5, 0]]


def test_task_does_not_traverse_gc_frozen_objects(monkeypatch):
    monkeypatch.setattr(
        gc, "get_freeze_count", lambda: pytest.fail("the frozen objects were counted")
    )
    list(
        histograms.summed(
            unpack_blocks([random_block(0, 50)]),
            STUMP_ROUTES,
            [1],
            BIN_OFFSETS,
            histograms.own_label,
            0,
        )
    )
    assert len(gc.get_objects()) < 20_000


def test_task_yields_result_without_exhausting_input_iterator():
    def generate_blocks():
        yield from unpack_blocks(random_block(seed, 50) for seed in range(3))
        pytest.fail("the task read past its last block")

    sums = next(
        histograms.summed(
            generate_blocks(),
            STUMP_ROUTES,
            [1, 2],
            BIN_OFFSETS,
            histograms.own_label,
            0,
        )
    )
    assert sums[histograms.ROWS].sum() == 150 * len(BIN_COUNTS)


@pytest.mark.parametrize("count", [0, 300, 40_000])
@pytest.mark.parametrize("nodes", [[1], [2, 1]])
def test_histograms_aggregate_sampled_rows_by_node_and_bin(count, nodes):
    extra_fields = {
        "weights": np.arange(count) % 3 + 0.5,
        "draws": np.arange(count, dtype=np.uint32),
    }
    blocks = [random_block(seed, count) | extra_fields for seed in range(7)]
    (actual,) = histograms.summed(
        unpack_blocks(blocks),
        STUMP_ROUTES,
        nodes,
        BIN_OFFSETS,
        histograms.squared_error_slope,
        2,
    )
    columns = {name: np.hstack([block[name] for block in blocks]) for name in blocks[0]}
    weights = columns["weights"]
    residuals = 2 * (columns["labels"] - columns["margins"])
    expected = np.zeros_like(actual)
    for node_index, node in enumerate(nodes):
        mask = (1 + (columns["codes"][0] == 1) == node) & (columns["draws"] & 4 > 0)
        for stat_index, terms in enumerate(
            [
                weights,
                weights * residuals,
                weights * residuals**2,
                np.ones_like(residuals),
            ]
        ):
            for offset, codes in zip(BIN_OFFSETS, columns["codes"]):
                np.add.at(
                    expected[stat_index, node_index, offset:], codes[mask], terms[mask]
                )
    np.testing.assert_allclose(actual, expected, rtol=1e-10, atol=1e-9)


def test_features_with_few_bins_share_an_aggregation_pass(monkeypatch):
    bincount, passes = np.bincount, []
    monkeypatch.setattr(
        np, "bincount", lambda *args: passes.append(args[1] is None) or bincount(*args)
    )
    list(
        histograms.summed(
            unpack_blocks([random_block(0, 40_000)]),
            STUMP_ROUTES,
            [1, 2],
            BIN_OFFSETS,
            histograms.own_label,
            0,
        )
    )
    assert sum(passes) == 2


REPEATED_LEVEL_SCRIPT = """
import pickle, resource, runpy, sys
code, (block, routes, bounds) = runpy.run_path(sys.argv[1]), pickle.load(sys.stdin.buffer)
for _ in range(3):
    faults = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    list(code["summed"](code["unpack"]([(block,)] * 25), routes, [1], bounds, code["squared_error_slope"], 0))
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults)
"""


def test_new_worker_reuses_memory_across_tree_levels():
    payload = pickle.dumps(
        (pickle.dumps(random_block(0, 40_000)), STUMP_ROUTES, BIN_OFFSETS)
    )
    page_faults = int(
        subprocess.check_output(
            [sys.executable, "-c", REPEATED_LEVEL_SCRIPT, histograms.__file__],
            input=payload,
        )
    )
    assert page_faults < 1_000 or platform.libc_ver()[0] != "glibc"
