"""Test the pruned top-k vector search against brute-force inner products."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted
from wardgrid.llm.vector_search import (
    TopKAccumulator,
    Vectors,
    quantise,
    top_inner_products,
)

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


def generate_vectors(kind):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(600, 6))
    if kind == "unequal lengths":
        return noise * rng.lognormal(3, 1.5, (600, 1))
    if kind == "tight clusters":
        axes = np.eye(6)[rng.integers(6, size=600)]
        return axes * rng.choice([-1000, 1000], (600, 1)) + 9 * noise
    if kind == "beyond doubles":
        return 2**28 + 3 * noise
    return np.where(np.arange(600)[:, None] % 3 == 0, 2, noise)


@pytest.mark.parametrize(
    "kind", ["unequal lengths", "tight clusters", "beyond doubles", "ties"]
)
def test_search_matches_brute_force(spark, kind):
    rows = list(enumerate(generate_vectors(kind).astype(int).tolist()))
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    actual_df = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5, 32, 128, 30
    )
    assert collect_sorted(actual_df) == brute_force_knn(rows[::7], rows, 5)


def test_high_threshold_prunes_by_coordinate_and_unreachable_threshold_skips_query(
    monkeypatch,
):
    verified = []
    monkeypatch.setattr(
        TopKAccumulator, "_admit", lambda _, *args: verified.extend(zip(*args))
    )
    axes = Vectors(np.arange(6), np.full(6, 100.0), 100 * np.eye(6, dtype=int))
    queries = Vectors(np.arange(2), axes.lengths[:2], axes.matrix[[3, 4]])
    TopKAccumulator(queries, np.array([9_900.0, 10_100.0]), 1).visit(axes)
    assert verified == [(0, 3, 10_000)]


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (1, [3, -1]),
        (2, [0, 0]),
        (3, []),
        (4, [-2, -2, 9]),
        (5, [1]),
        (5, [1]),
    ]
    valid_rows += [(8, [2**40, 0]), (9, [0, 256 * 10**7])]
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9])]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA)
    )
    assert collect_sorted(
        top_inner_products(vectors_df, vectors_df, 7)
    ) == brute_force_knn(valid_rows, valid_rows, 7)
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_raises_only_when_a_returned_score_overflows_int64(spark):
    rows = [(1, [2**40, 2**40, 1]), (2, [2**40, -(2**40), 7])]
    rows += [(3, [-(2**40), 0, 0]), (4, [0, 0, 8])]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    query_df = vectors_df.filter("vec_id = 1")
    assert collect_sorted(top_inner_products(query_df, vectors_df, 2)) == [
        (1, 1, 4, 8),
        (1, 2, 2, 7),
    ]
    with pytest.raises(SparkRuntimeException, match="exceeds 64 bits"):
        top_inner_products(query_df, vectors_df, 3).collect()


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.001, None, float("nan"), float("inf"), -1e7]
    actual = (
        spark.createDataFrame([(values,)], "x array<float>")
        .select(quantise("x"))
        .first()[0]
    )
    assert actual == [128, -1, None, None, None, -2_560_000_000]
    with pytest.raises(SparkRuntimeException, match="too large"):
        spark.createDataFrame([([3e38],)], "x array<float>").select(
            quantise("x")
        ).collect()
