from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import avg, lit

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm.clustering import Clustering, ClusteringConfig
from locusflow.llm.pivots import nearest_centroids, pivot_distances
from tests.support import assert_same_rows, sorted_tuples


def table(spark, rows):
    clashing_columns = ("cluster", "distance", "point", "to_pivots", "meta.url")
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    )
    return vectors_df.withColumns(
        dict.fromkeys(clashing_columns, lit("own"))
    ).repartition(3)


def reference_nearest(point, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_clustering(rows, config):
    """Return centroids and assignments from brute-force k-means using exact integer arithmetic."""

    def is_valid(vector):
        is_complete = len(vector or []) == config.dimensions and None not in vector
        return is_complete and all(map(isfinite, vector))

    def hash_sort_key(row):
        return (
            row[0] is None,
            sha256(f"{config.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    valid_rows = sorted((row for row in rows if is_valid(row[1])), key=hash_sort_key)
    points = [[floor(config.scale * x) for x in vector] for _, vector in valid_rows]
    centroids = points[: config.clusters]
    for _ in range(config.rounds):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[reference_nearest(point, centroids)[0]].append(point)
        centroids = [
            [sum(column) // len(members) for column in zip(*members)] or centroid
            for centroid, members in zip(centroids, clusters)
        ]
    return centroids, [
        (row[0], *reference_nearest(p, centroids)) for row, p in zip(valid_rows, points)
    ]


def assert_equals_brute_force(spark, rows, config):
    clustering = Clustering.fit(table(spark, rows), config)
    centroids, assignments = reference_clustering(rows, config)
    assert clustering.centroids.tolist() == centroids
    assert_same_rows(clustering.assignments.drop("n_measured"), assignments)
    return clustering


def grid_points(max_points):
    shapes = st.tuples(st.integers(1, max_points), st.just(2))
    return arrays(np.int64, shapes, elements=st.integers(-3, 3))


@settings(deadline=None, max_examples=300)
@given(
    grid_points(20),
    grid_points(6),
    grid_points(3),
    st.sampled_from([1, 7, 350_000_001]),
)
def test_pivot_pruning_preserves_nearest_centroid_and_ties(
    points, centroids, pivots, scale
):
    points, centroids, pivots = points * scale, centroids * scale, pivots * scale
    actual = nearest_centroids(
        points,
        pivot_distances(points, pivots),
        centroids,
        pivot_distances(centroids, pivots),
    )
    expected = [
        reference_nearest(point, centroids.tolist()) for point in points.tolist()
    ]
    assert list(zip(actual.cluster.tolist(), actual.distance.tolist())) == expected


def test_clusters_separated_blobs_exactly_with_few_distance_computations(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    blob_centers = rng.normal(size=(12, 16))
    rows = [
        (n, (blob_centers[n % 12] + rng.normal(size=16) / 20).tolist())
        for n in range(600)
    ]
    clustering = assert_equals_brute_force(
        spark, rows, ClusteringConfig(12, rounds=4, dimensions=16)
    )
    assert clustering.assignments.agg(avg("n_measured")).first()[0] < 12 / 3

    clustering.save(f"{tmp_path}/clusters")
    reassigned_df = Clustering.load(spark, f"{tmp_path}/clusters").assign(
        table(spark, rows)
    )
    assert sorted_tuples(reassigned_df) == sorted_tuples(clustering.assignments)


def test_handles_invalid_vectors_ties_and_many_duplicates(spark):
    rows = [(n, [n % 5 - 2.0, n % 3 / -1024]) for n in range(40)]
    rows += [(40, [0.5, 0.5])] * 30 + [
        (41, [9.0, 9.0]),
        (41, [-9.0, 9.0]),
        (None, [1e5, -1e-9]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [nan, 1.0],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows += list(enumerate(invalid_vectors, 50))
    assert_equals_brute_force(
        spark, rows, ClusteringConfig(rounds=3, dimensions=2, pivot_sample=4)
    )


def test_handles_mostly_null_vectors_and_keeps_empty_cluster_centroid(spark):
    rows = [
        (1, [1.0]),
        (2, [1.0]),
        (None, [-0.0001]),
        *((n, None) for n in range(3, 900)),
    ]
    clustering = assert_equals_brute_force(
        spark, rows, ClusteringConfig(dimensions=1, pivot_sample=1)
    )
    expected = [(0, [1024], 2, 0), (1, [1024], 0, 0), (2, [-1], 1, 0)]
    assert_same_rows(clustering.cluster_table(), expected)


def test_empty_input_returns_no_clusters(spark):
    clustering = Clustering.fit(table(spark, []))
    assert clustering.assignments.isEmpty() and clustering.cluster_table().isEmpty()
    assert clustering.assign(table(spark, [(1, [0.0] * 64)])).isEmpty()


def test_raises_if_distances_would_overflow(spark):
    with pytest.raises(ValueError, match="too long"):
        Clustering.fit(table(spark, [(1, [1e30])]), ClusteringConfig(dimensions=1))
