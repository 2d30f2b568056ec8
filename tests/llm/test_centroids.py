"""Test lookup-table k-means against a pure-Python reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns
from tests.llm.plain import k_means
from wardgrid.llm.centroids import CodedBlock, assign_clusters, fit_centroids

SCHEMA = "vec_id bigint, vector array<bigint>"


def assert_matches_reference(spark, rows, k, rounds, unusable=()):
    vectors = with_conflicting_columns(
        spark.createDataFrame([*rows, *unusable], SCHEMA)
    )
    model = fit_centroids(vectors, len(rows[0][1]), k, rounds)
    actual = assign_clusters(vectors, model.centroids).collect()
    centroids, assignments = k_means(rows, k, rounds)
    assert model.centroids.tolist() == centroids
    assert [(row.distance, row.cluster) for row in actual] == assignments
    cluster_distances = [
        [distance for distance, cluster in assignments if cluster == n]
        for n in range(len(centroids))
    ]
    assert (model.sizes, model.inertias) == (
        list(map(len, cluster_distances)),
        list(map(sum, cluster_distances)),
    )
    assert_columns_preserved(actual)
    return model


def test_duplicate_vectors_cause_tied_centroids_and_empty_clusters(spark):
    matrix = np.random.default_rng(0).integers(-9, 9, (600, 5))
    matrix[::3] = 30
    assert (
        0
        in assert_matches_reference(
            spark, list(enumerate(matrix.tolist())), k=12, rounds=3
        ).sizes
    )


def test_handles_edge_case_rows_and_fewer_vectors_than_centroids(spark):
    rows = [(1, [3, -1]), (None, [7, 7]), (2, [-4, 0]), (2, [-4, 0]), (2, [-5, 1])]
    unusable = [(3, None), (4, []), (5, [1, None]), (6, [1, 2, 3])]
    assert_matches_reference(spark, rows, k=16, rounds=1, unusable=unusable)


def test_intermediate_sums_and_distances_may_exceed_64_bits(spark):
    rows = [(n, [(-1) ** n * 2**62 + n * n, n]) for n in range(40)]
    assert_matches_reference(spark, rows, k=6, rounds=2)


def test_raises_when_output_distance_overflows_64_bits(spark):
    vectors = spark.createDataFrame([(1, [2**40])], SCHEMA)
    with pytest.raises(PythonException, match="OverflowError"):
        assign_clusters(vectors, np.array([[0]])).collect()


def test_empty_input_yields_no_centroids(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    model = fit_centroids(vectors, 3, k=4, rounds=2)
    assert (
        model.sizes == [] and assign_clusters(vectors, model.centroids).collect() == []
    )


def test_lookup_table_contains_only_observed_values():
    block = CodedBlock.of(pa.array([[-(10**9), 5], [10**9, 5], [10**9, 6]]))
    block = CodedBlock.unpacked(block.packed())
    assert block.values.tolist() == [-(10**9), 10**9, 5, 6]
    assert block.codes.tolist() == [[0, 1, 1], [2, 2, 3]] and block.codes.itemsize == 1
