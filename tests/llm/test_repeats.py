"""Test suffix tree and suffix array deduplication against a brute-force sliding window."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_duplicate_corpus,
    with_conflicting_columns,
    words,
)
from tests.support import TINY_LIMITS_CONF, settings
from wardgrid.llm.census import BLOCK_BYTES
from wardgrid.llm.passages import MAX_PASSAGES_PER_ANCHOR
from wardgrid.llm.suffix_arrays import (
    SUFFIX_ARRAY_BYTES,
    LEFT_DIVERSE,
    find_maximal_intervals,
    remove_repeated_bytes,
    repeated_byte_strings,
)
from wardgrid.llm.suffix_trees import (
    SUBTREE_BYTES,
    remove_repeated_words,
    repeated_word_sequences,
    add_partition_prefixes,
)

LARGE_INPUT_CONF = TINY_LIMITS_CONF | {
    BLOCK_BYTES.key: 4000,
    MAX_PASSAGES_PER_ANCHOR.key: 4,
    SUBTREE_BYTES.key: 12_000,
    SUFFIX_ARRAY_BYTES.key: 200_000,
}


def brute_force(rows, window, by_word):
    """Return the expected size, removed spans and retained text, keyed by (doc_id, text)."""
    first_seen, results = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        raw = (text or "").encode()
        symbols = tuple(raw.split()) if by_word else raw
        duplicate_mask = np.zeros(len(symbols), bool)
        for offset in range(len(symbols) - window + 1):
            location = doc_id if by_word else (doc_id, offset)
            if (
                first_seen.setdefault(symbols[offset : offset + window], location)
                != location
            ):
                duplicate_mask[offset : offset + window] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(symbols)), duplicate_mask.item)
            if is_duplicate
        ]
        retained = [
            symbol
            for symbol, is_duplicate in zip(symbols, duplicate_mask)
            if not is_duplicate
        ]
        retained = b" ".join(retained).decode() if by_word else bytes(retained)
        results[doc_id, text] = (
            len(symbols),
            [(run[0], run[-1] + 1) for run in runs],
            retained,
        )
    return results


def assert_matches_brute_force(docs_df, rows, window, by_word):
    actual = (remove_repeated_words if by_word else remove_repeated_bytes)(
        docs_df, window
    ).collect()
    expected = brute_force(rows, window, by_word)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.size, list(map(tuple, row.removed)), row.kept) == expected[
            row.doc_id, row.text
        ]
    return actual


@pytest.mark.parametrize(
    "window, by_word", [(13, True), (1, True), (100, False), (7, False)]
)
def test_removal_matches_brute_force(spark, window, by_word):
    rows = make_duplicate_corpus(window)
    assert_matches_brute_force(make_documents_df(spark, rows), rows, window, by_word)


@pytest.mark.parametrize("window, by_word", [(13, True), (100, False)])
def test_handles_many_blocks_skewed_anchors_and_long_prefixes(spark, window, by_word):
    rows = make_duplicate_corpus(1)
    with settings(spark, LARGE_INPUT_CONF):
        assert_matches_brute_force(
            make_documents_df(spark, rows), rows, window, by_word
        )


@pytest.mark.parametrize("window, by_word", [(13, True), (100, False)])
def test_handles_long_texts_null_ids_duplicate_rows_and_conflicting_columns(
    spark, window, by_word
):
    rng = random.Random(2)
    long_text = " ".join(words(rng, 40_000))
    short_text = " ".join(words(rng, 60))
    rows = [
        (None, long_text),
        (4, f"head {long_text[600:]} tail"),
        (7, short_text),
        (7, short_text),
        (None, None),
    ]
    actual = assert_matches_brute_force(
        with_conflicting_columns(make_documents_df(spark, rows)), rows, window, by_word
    )
    assert_columns_preserved(actual, "size", "kept")


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, []), 13).collect() == []


@pytest.mark.parametrize("window, by_word", [(13, True), (100, False)])
def test_lists_all_occurrences_of_each_repeat(spark, window, by_word):
    rng = random.Random(3)
    passage = words(rng, 60)
    duplicate_text = " ".join(words(rng, 200))
    texts = [
        " ".join(words(rng, 20) + passage[3 * n :] + words(rng, 20)) for n in range(6)
    ]
    texts += [duplicate_text] * 3
    symbols = [tuple(text.split()) if by_word else text.encode() for text in texts]
    find_repeats = repeated_word_sequences if by_word else repeated_byte_strings
    groups = defaultdict(list)
    for row in find_repeats(
        make_documents_df(spark, enumerate(texts)), window
    ).collect():
        groups[row.first_doc_id, row.first_start, row.length].append(
            (row.doc_id, row.start)
        )
    for (doc_id, start, length), occurrences in groups.items():
        repeat = symbols[doc_id][start : start + length]
        assert len(repeat) == length >= window and len(occurrences) > 1
        assert sorted(occurrences) == [
            (doc, offset)
            for doc, text in enumerate(symbols)
            for offset in range(len(text))
            if text[offset : offset + length] == repeat
        ]
    assert [key for key in groups if key[0] >= 6] == [(6, 0, len(symbols[6]))]
    assert {len(occurrences) for occurrences in groups.values()} == {2, 3, 4, 5, 6}


def test_find_maximal_intervals_returns_exactly_the_maximal_repeats():
    text = "mississippi"
    suffix_array = sorted(range(len(text)), key=lambda offset: text[offset:])
    lcp = np.array([0, 1, 1, 4, 0, 0, 1, 0, 2, 1, 3])
    left_symbols = np.array(
        [ord(text[offset - 1]) if offset else LEFT_DIVERSE for offset in suffix_array]
    )
    intervals = find_maximal_intervals(
        np.array(suffix_array), lcp, left_symbols, np.zeros(len(text), int)
    )
    offsets_by_repeat = {
        text[offsets[0] :][:length]: sorted(offsets) for offsets, length in intervals
    }
    assert offsets_by_repeat == {
        "i": [1, 4, 7, 10],
        "issi": [1, 4],
        "p": [8, 9],
        "s": [2, 3, 5, 6],
    }


def test_extends_prefixes_only_for_oversized_partitions(spark):
    texts = ["a b c", "a b d", "a b e", "a x y", "q r s"]
    suffixes_df = spark.createDataFrame([(text,) for text in texts], "suffix string")
    prefix_by_suffix = dict(
        add_partition_prefixes(suffixes_df, 3, capacity=10)
        .select("suffix", "prefix")
        .collect()
    )
    assert [prefix_by_suffix[text] for text in texts] == [
        "a b c",
        "a b d",
        "a b e",
        "a x",
        "q",
    ]
