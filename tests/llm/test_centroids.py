"""Test heap-accelerated k-means against a reference implementation of Lloyd's algorithm."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tabforge.llm.centroids import CentroidClustering, assign_clusters, quantize
from tabforge.llm.gap_heaps import Centroids, GapHeaps
from tabforge.llm.queries import embedding_clusters
from tabforge.runtime import create_small_df
from tests.llm.support import row_counts, with_conflicting_columns
from tests.support import plan_of, read_pandas


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_lloyd(keys, points, clusters=8, iterations=10):
    candidates = sorted(
        (key is None, sha256(f"3:{key}"), point)
        for key, point in zip(keys, points.tolist())
    )
    centroids = np.array([point for *_, point in candidates[:clusters]])
    for _ in range(iterations):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(nearest):
            centroids[cluster] = (
                points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    distances = squared_distances(points, centroids)
    return (
        centroids.tolist(),
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )


def create_points_df(spark, keys, points):
    return with_conflicting_columns(
        create_small_df(
            spark, zip(keys, points.tolist()), "vec_id bigint, point array<bigint>"
        )
    )


def assert_matches_reference_lloyd(spark, keys, points, estimator):
    centroids, clusters, distances = reference_lloyd(
        keys, points, estimator.clusters, estimator.iterations
    )
    result = estimator.fit(create_points_df(spark, keys, points))
    assert result.centroids == centroids
    assert row_counts(result.assignments, "vec_id", "cluster", "distance") == Counter(
        zip(keys, clusters, distances)
    )
    return result


@pytest.mark.parametrize(
    ("spread", "clusters"), [(3, 5), (1_000, 1), (1_000, 9), (10**8, 4)]
)
def test_heap_assignments_stay_exact_as_centroids_move(spread, clusters):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (400, 3))
    heaps = GapHeaps(points, {})
    centroids = Centroids(points[:clusters], np.zeros(clusters, np.int64))
    for _ in range(40):
        heaps.follow(centroids)
        np.testing.assert_array_equal(
            heaps.clusters(), squared_distances(points, centroids.points).argmin(axis=1)
        )
        steps = rng.integers(-1, 2, (clusters, 3)) * rng.integers(0, 2, (clusters, 1))
        centroids = centroids.moved_to(
            centroids.points + steps * math.ceil(spread / 50)
        )


def test_rescans_few_vectors_as_centroids_converge(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(3_000, 4)) * 300 + rng.integers(0, 2, (3_000, 4)) * 2_000
    ).astype(int)
    result = assert_matches_reference_lloyd(
        spark, range(3_000), points, CentroidClustering(clusters=12, block_rows=256)
    )
    assert result.rescanned[0] == 3_000 and result.rescanned[-1] < 600


def test_fit_handles_ties_duplicates_null_keys_and_empty_clusters(spark):
    points = np.random.default_rng(2).integers(-2, 2, (300, 2))
    points[:150] = [1, -1]
    keys = [None if i % 7 == 0 else i % 90 for i in range(300)]
    result = assert_matches_reference_lloyd(
        spark, keys, points, CentroidClustering(iterations=2, block_rows=32)
    )
    assert result.assignments.select("cluster").distinct().count() < 8


def test_fit_handles_fewer_rows_than_clusters_and_empty_input(spark):
    assert_matches_reference_lloyd(
        spark, [5, None], np.array([[-3, 1], [4, 4]]), CentroidClustering()
    )
    empty_result = CentroidClustering().fit(
        create_points_df(spark, [], np.empty((0, 2)))
    )
    assert (empty_result.centroids, empty_result.assignments.collect()) == ([], [])


def test_fit_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(Exception, match="choose a smaller scale"):
        CentroidClustering().fit(
            create_points_df(spark, [1], np.array([[0, -(2**31)]]))
        )


def test_fit_skips_points_that_are_null_empty_or_contain_nulls(spark):
    points = [[1, 2], None, [], [5, None], [9, 9], [8, 9]]
    points_df = create_small_df(
        spark, enumerate(points), "vec_id bigint, point array<bigint>"
    )
    centroids, clusters, distances = reference_lloyd(
        [0, 4, 5], np.array([[1, 2], [9, 9], [8, 9]]), clusters=2
    )
    result = CentroidClustering(clusters=2).fit(points_df)
    assert result.centroids == centroids
    assert sorted(result.assignments.collect()) == list(
        zip([0, 4, 5], clusters, distances)
    )


def test_fit_rejects_mismatched_dimensions(spark):
    points_df = create_small_df(
        spark,
        enumerate([[1, 2], [3], [4, 5, 6], *[[7, 8]] * 20]),
        "vec_id bigint, point array<bigint>",
    )
    with pytest.raises(Exception, match="must all have 2 components"):
        CentroidClustering(clusters=1).fit(points_df.coalesce(1))


def test_assigns_new_points_to_nearest_centroid_without_shuffle(spark):
    points = np.random.default_rng(3).integers(-3, 4, (200, 2))
    centroids = [[1, 1], [-1, 1], [1, 1], [0, -2]]
    keys = [None if i % 7 == 0 else i % 90 for i in range(200)]
    rows = [*zip(keys, points.tolist()), (1, None), (2, []), (3, [1, None])]
    assignments_df = assign_clusters(
        create_small_df(spark, rows, "vec_id bigint, point array<bigint>"), centroids
    )
    distances = squared_distances(points, np.array(centroids))
    assert row_counts(assignments_df, "*") == Counter(
        zip(keys, distances.argmin(axis=1), distances.min(axis=1))
    )
    assert "Exchange" not in plan_of(assignments_df)
    assert (
        assign_clusters(
            create_points_df(spark, [], np.empty((0, 2))), centroids
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings", [{"clusters": 0}, {"iterations": -1}, {"block_rows": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must be positive"):
        CentroidClustering(**settings)


def test_quantize_skips_malformed_and_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.0001],
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    embeddings_df = with_conflicting_columns(
        create_small_df(
            spark, enumerate(vectors), "vec_id bigint, embedding array<float>"
        )
    )
    assert quantize(embeddings_df, dimensions=2, scale=1024).collect() == [
        (0, [512, -1])
    ]


def test_report_matches_reference_lloyd(spark, small_data):
    embeddings_pdf = read_pandas(small_data, "embeddings")
    points = np.floor(np.stack(embeddings_pdf.embedding).astype(float) * 1024).astype(
        np.int64
    )
    centroids, clusters, distances = reference_lloyd(embeddings_pdf.vec_id, points)
    inertias = np.bincount(clusters, distances)
    digests = [sha256(",".join(map(str, point))) for point in centroids]
    assert row_counts(embedding_clusters(spark, small_data), "*") == Counter(
        (key, cluster, distance, inertias[cluster], sum(distances), digests[cluster])
        for key, cluster, distance in zip(embeddings_pdf.vec_id, clusters, distances)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_small_df(spark, [], "vec_id bigint, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings")
    )
    assert embedding_clusters(spark, str(tmp_path)).collect() == []
