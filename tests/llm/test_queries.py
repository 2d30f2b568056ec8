"""Test the end-to-end queries against pure-Python references on synthetic edge-case data."""

import math
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import test_repeats, test_vector_search
from tests.llm.corpora import make_duplicate_corpus
from tests.llm.plain import k_means, sha256
from tests.llm.test_duplicates import brute_force_components
from tests.support import collect_sorted
from wardgrid.llm import queries

DOCUMENTS = make_duplicate_corpus(11)
_rng = random.Random(11)
VECTORS = [[_rng.randrange(-500, 500) / 512 for _ in range(64)] for _ in range(120)]
VECTORS += [VECTORS[0]] * 3 + [
    [0.0] * 64,
    None,
    [None] * 64,
    [math.nan] * 64,
    [math.inf] * 64,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = pa.table(list(zip(*DOCUMENTS)), ["doc_id", "text"])
    vectors = [
        pa.array(range(0, 10 * len(VECTORS), 10)),
        pa.array(VECTORS, pa.list_(pa.float32())),
    ]
    pq.write_table(documents, corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table(vectors, ["vec_id", "embedding"]), corpus_dir / "embeddings.parquet"
    )
    return corpus_dir


def quantise_vectors(scale: int) -> list[tuple[int, list[int]]]:
    return [
        (10 * i, [math.floor(scale * x) for x in vector])
        for i, vector in enumerate(VECTORS)
        if vector and all(x is not None and math.isfinite(x) for x in vector)
    ]


def test_exact_duplicates(spark, folder):
    ids_by_text = defaultdict(list)
    for doc_id, text in DOCUMENTS:
        ids_by_text[text or ""].append(doc_id)
    assert collect_sorted(queries.exact_copies(spark, folder)) == sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text))
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_near_duplicates(spark, folder):
    assert collect_sorted(queries.near_copies(spark, folder)) == brute_force_components(
        DOCUMENTS, 3, 0.9
    )


def test_repeated_words(spark, folder):
    expected = test_repeats.brute_force(DOCUMENTS, 13, True)
    assert collect_sorted(queries.repeated_words(spark, folder)) == sorted(
        (doc_id, size, sum(end - start for start, end in spans), sha256(retained))
        for (doc_id, _), (size, spans, retained) in expected.items()
    )


def test_repeated_bytes(spark, folder):
    expected = test_repeats.brute_force(DOCUMENTS, 100, False)
    assert collect_sorted(queries.repeated_bytes(spark, folder)) == sorted(
        (
            doc_id,
            size,
            sum(end - start for start, end in spans),
            len(spans),
            sha256(retained),
        )
        for (doc_id, _), (size, spans, retained) in expected.items()
    )


def test_nearest_vectors(spark, folder):
    rows = quantise_vectors(256)
    expected = test_vector_search.brute_force_knn(
        [row for row in rows if row[0] % 50 == 0], rows, 5
    )
    assert collect_sorted(queries.nearest_vectors(spark, folder)) == expected


def test_vector_clusters(spark, folder):
    rows = quantise_vectors(64)
    centroids, assignments = k_means(rows, k=16, rounds=3)
    inertias = [
        sum(d for d, assigned in assignments if assigned == cluster)
        for cluster in range(16)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    assert collect_sorted(queries.vector_clusters(spark, folder)) == [
        (vec_id, cluster, distance, inertias[cluster], sum(inertias), digests[cluster])
        for (vec_id, _), (distance, cluster) in zip(rows, assignments)
    ]
