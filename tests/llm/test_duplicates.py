"""Test exact and near-duplicate detection against brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_duplicate_corpus,
    shingle_set,
    with_conflicting_columns,
    words,
)
from tests.support import TINY_LIMITS_CONF, collect_sorted, settings
from wardgrid.llm import near_duplicates, prefix_filters
from wardgrid.llm.census import BLOCK_BYTES
from wardgrid.llm.components import connected_components
from wardgrid.llm.exact_duplicates import (
    drop_exact_duplicates,
    hash_128,
    mark_exact_duplicates,
)
from wardgrid.llm.near_duplicates import (
    INITIAL_PROBES,
    drop_near_duplicates,
    find_near_duplicate_components,
)

LONG_TEXT = "long " * 400_000
DUPLICATE_ROWS = [
    (3, "ab"),
    (1, "ab"),
    (1, "ab"),
    (None, "ab"),
    (2, "aB"),
    (4, None),
    (5, ""),
    (6, "ab "),
]
DUPLICATE_ROWS += [
    (None, "cd"),
    (None, "cd"),
    (7, LONG_TEXT),
    (8, LONG_TEXT),
    (9, LONG_TEXT[:-1] + "!"),
]


@pytest.mark.parametrize("digest", [hash_128, F.length], ids=["128 bits", "colliding"])
def test_groups_contain_only_byte_identical_texts(spark, either_path, digest):
    marked_df = mark_exact_duplicates(
        make_documents_df(spark, DUPLICATE_ROWS), "largest", digest
    )
    assert collect_sorted(marked_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 2, True),
        (None, None, 2, True),
        (None, 3, 4, False),
        (1, 3, 4, False),
        (1, 3, 4, False),
        (2, 2, 1, True),
        (3, 3, 4, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 8, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
    ]


@pytest.mark.parametrize("digest", [hash_128, F.length], ids=["128 bits", "colliding"])
def test_keeps_one_row_per_text_without_python_udfs(spark, either_path, digest):
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, DUPLICATE_ROWS)),
        digest=digest,
    )
    actual = deduped_df.collect()
    assert sorted(row.doc_id or 0 for row in actual) == [0, 1, 2, 4, 6, 7, 9]
    assert_columns_preserved(actual)
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_full_rows_are_shuffled_once_when_groups_cannot_be_broadcast(spark):
    with settings(spark, TINY_LIMITS_CONF):
        deduped_df = drop_exact_duplicates(
            make_documents_df(spark, DUPLICATE_ROWS[:10])
        )
        assert len(deduped_df.collect()) == 5
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[[^]]*\brow#", plan)


def brute_force_components(rows, size, threshold):
    shingles = {doc_id: shingle_set(text, size) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingles}
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        if set_a and len(set_a & set_b) >= Fraction(str(threshold)) * len(
            set_a | set_b
        ):
            low, high = sorted([labels[id_a], labels[id_b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    )


@pytest.mark.parametrize("size, threshold", [(3, 0.9), (5, 0.8)])
def test_components_match_brute_force(spark, size, threshold):
    rng = random.Random("borderline")
    # Texts with 100 shingles, and prefixes whose similarity is at or just below the threshold.
    at_threshold = words(rng, 99 + size)
    below_threshold = words(rng, 99 + size)
    min_words = round(100 * threshold) + size - 1
    borderline = [
        at_threshold,
        at_threshold[:min_words],
        below_threshold,
        below_threshold[: min_words - 1],
    ]
    rows = make_duplicate_corpus(size) + list(
        enumerate(map(" ".join, borderline), 1000)
    )
    actual = collect_sorted(
        find_near_duplicate_components(make_documents_df(spark, rows), size, threshold)
    )
    assert actual == brute_force_components(rows, size, threshold)
    assert [row[2] for row in actual[-4:]] == [1000, 1000, 1002, 1003]


def test_components_do_not_depend_on_initial_candidates_or_probes(spark, monkeypatch):
    empty_edges = spark.createDataFrame([], "node bigint, other bigint")
    monkeypatch.setattr(near_duplicates, "_link_likeliest", lambda *_: empty_edges)
    rows = make_duplicate_corpus(7)
    limits = {
        INITIAL_PROBES.key: 3,
        BLOCK_BYTES.key: 4000,
        prefix_filters.TILE_SIDE.key: 4,
    }
    with settings(spark, limits):
        actual = collect_sorted(
            find_near_duplicate_components(make_documents_df(spark, rows), 2, 0.85)
        )
    assert actual == brute_force_components(rows, 2, 0.85)


@pytest.mark.parametrize("size, threshold", [(3, 0.9), (5, 0.8)])
def test_candidate_pairs_of_templated_texts_are_balanced_across_partitions(
    spark, monkeypatch, size, threshold
):
    # A 200-word template in which every tenth word has three variants.
    choices = np.random.default_rng(size).integers(3, size=(4000, 20))
    rows = [
        (
            n,
            " ".join(
                f"w{i}" + f"x{variants[i // 10]}" * (i % 10 == 5) for i in range(200)
            ),
        )
        for n, variants in enumerate(choices)
    ]
    tiled_join, joins = prefix_filters._tiled_join, []
    monkeypatch.setattr(
        prefix_filters,
        "_tiled_join",
        lambda *args: joins.append(tiled_join(*args)) or joins[-1],
    )
    actual = collect_sorted(
        find_near_duplicate_components(make_documents_df(spark, rows), size, threshold),
        "component_id",
    )

    shingle_sets = [shingle_set(text, size) for _, text in rows]
    incidence = np.array(
        [
            [shingle in shingles for shingles in shingle_sets]
            for shingle in set().union(*shingle_sets)
        ],
        float,
    )
    overlaps = incidence.T @ incidence
    edges = np.argwhere(
        10 * overlaps >= round(10 * threshold) * (2 * len(shingle_sets[0]) - overlaps)
    )
    labels = np.arange(len(rows))
    for a, b in edges:
        labels[np.isin(labels, labels[[a, b]])] = labels[[a, b]].min()
    assert len(edges) > len(rows) and actual == [(label,) for label in sorted(labels)]
    partition_sizes = [
        count for _, count in joins[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 8 and max(partition_sizes) < 2 * np.mean(
        partition_sizes
    )


def test_keeps_one_row_per_component(spark):
    rng = random.Random(1)
    long_text, short_text, unique_text = (
        " ".join(words(rng, count)) for count in (60_000, 50, 50)
    )
    rows = [
        (5, long_text),
        (2, long_text + " more"),
        (None, long_text),
        (3, short_text),
        (3, short_text),
    ]
    rows += [
        (4, short_text.upper()),
        (5, unique_text),
        (8, None),
        (9, ""),
        (None, "no id"),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert len(actual) == 6
    assert {(row.doc_id, row.text) for row in actual} == {rows[1], rows[3], *rows[6:]}
    assert_columns_preserved(actual)


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_handles_empty_input(spark, drop):
    assert drop(make_documents_df(spark, [])).collect() == []


def test_long_chain_and_star_form_two_components(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 150))]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert collect_sorted(components_df) == [
        (n, 100 * (n > 99)) for n in [*range(1, 40), *range(101, 150), 200]
    ]
