"""Test the chunk/n-gram similarity join against brute-force enumeration of word edits."""

import random
from itertools import product

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.plain import extract_words, group_spelling_variants
from tests.support import collect_sorted, settings
from wardgrid.llm import spellings
from wardgrid.llm.spellings import (
    MAX_CHUNK_PAIRS,
    BLOCKING_KEYS,
    group_spellings,
    word_occurrences,
)


def make_words_df(spark, words):
    return with_conflicting_columns(
        spark.createDataFrame([(word,) for word in words], "word string")
    )


@pytest.mark.parametrize("chunk_pairs", [MAX_CHUNK_PAIRS.default, 3])
def test_matches_brute_force_on_similar_words_of_varying_length(spark, chunk_pairs):
    rng = random.Random(0)
    words = ["".join(rng.choices("aaé🦀", k=rng.randrange(1, 9))) for _ in range(3000)]
    with settings(spark, {MAX_CHUNK_PAIRS.key: chunk_pairs}):
        actual = collect_sorted(
            group_spellings(make_words_df(spark, [*words, None]), 1, 1)
        )
    assert actual == group_spelling_variants(words, 1, 1)


def test_handles_ties_chains_and_dominance_threshold(spark):
    counts = {
        "color": 24,
        "colour": 12,
        "colours": 6,
        "colourz": 3,
        "dolor": 13,
        "colr": 9,
    }
    counts |= {"grays": 3, "greys": 6, "grbys": 6, "grais": 2, "gryas": 50}
    words = [word for word, n in counts.items() for _ in range(n)]
    assert collect_sorted(group_spellings(make_words_df(spark, words))) == [
        ("color", None, "color", 24, 2, None),
        ("colour", "color", "color", 12, 3, 24),
        ("colours", "colour", "color", 6, 2, 12),
        ("colourz", "colour", "color", 3, 2, 12),
        ("dolor", None, "dolor", 13, 1, None),
        ("grays", "grbys", "grbys", 3, 2, 6),
        ("grbys", None, "grbys", 6, 2, None),
        ("greys", None, "greys", 6, 2, None),
        ("gryas", None, "gryas", 50, 0, None),
    ]


def test_limits_candidate_pairs_when_all_words_share_a_chunk(spark, monkeypatch):
    max_block_sizes = []
    original_verify = spellings._verified

    def verify_spy(candidates_df):
        max_block_sizes.append(
            candidates_df.groupBy(*BLOCKING_KEYS)
            .count()
            .groupBy()
            .max("count")
            .first()[0]
            or 0
        )
        return original_verify(candidates_df)

    monkeypatch.setattr(spellings, "_verified", verify_spy)
    words = ["under" + "".join(suffix) for suffix in product("abcdefg", repeat=4)]
    actual = collect_sorted(group_spellings(make_words_df(spark, words), min_count=1))
    assert actual == group_spelling_variants(words, min_count=1)
    assert max(max_block_sizes) ** 2 <= MAX_CHUNK_PAIRS.default


def test_extracts_words_from_edge_case_long_and_duplicate_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLE École éCOLE straße×2 naïveĀword",
        "Long " * 50_000 + "x" * 70_000,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts * 2])
    )
    expected = sorted(
        (None, word) for text in texts * 2 for word in extract_words(text)
    )
    assert collect_sorted(word_occurrences(docs_df)) == expected
    assert collect_sorted(word_occurrences(docs_df, 5)) == [
        row for row in expected if len(row[1]) >= 5
    ]


def test_handles_very_long_words_and_empty_input(spark):
    words = ["ab" * 1000] * 6 + ["ab" * 500 + "b" + "ab" * 499] * 3
    assert collect_sorted(
        group_spellings(make_words_df(spark, words))
    ) == group_spelling_variants(words)
    assert (
        group_spellings(word_occurrences(make_documents_df(spark, []))).collect() == []
    )
