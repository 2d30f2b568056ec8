"""Test the agenda-based encoder and the decoder against the sentencepiece library."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from wardgrid.llm import sentence_pieces
from wardgrid.llm.queries import PIECE_MODEL_FILE, piece_round_trips
from wardgrid.llm.sentence_pieces import Decoder, Encoder, decode, encode, round_trip


@pytest.fixture(scope="module")
def model(tokenizers):
    return tokenizers / PIECE_MODEL_FILE


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


def test_encoder_matches_library_on_arbitrary_texts(library):
    encoder = Encoder(library)
    texts_with_ties = st.text(" ▁a-=\n", max_size=90)
    long_words = st.text("etaoinshr", min_size=60, max_size=200)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(st.lists(st.text() | texts_with_ties | long_words, max_size=5))
    def check(texts):
        assert encoder.encode(texts).to_pylist() == [
            library.encode(text) for text in texts
        ]

    check()


def test_reencodes_words_only_after_cache_eviction(library, monkeypatch):
    encoder, cache_misses = Encoder(library), []
    encode_words = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda uncached: cache_misses.append(len(uncached)) or encode_words(uncached),
    )
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_IDS", 3)
    for text in ("the cat the", "cat sat", "the", "the end", "the end"):
        assert encoder.encode([text]).to_pylist() == [library.encode(text)]
    assert cache_misses == [2, 1, 0, 1, 2]


def test_decoder_matches_library_on_arbitrary_ids(library):
    decoder = Decoder(library)

    @settings(deadline=None, database=None, derandomize=True, max_examples=500)
    @given(
        st.lists(
            st.integers(0, 3) | st.integers(0, 270) | st.integers(0, 31_999), min_size=1
        )
    )
    def check(ids):
        assert decoder.decode(np.array(ids)) == library.decode(ids)

    check()


def test_round_trips_edge_case_and_long_texts(spark, model, library):
    long_texts = [" ".join(words(random.Random(0), 100_000)), "ab" * 30_000, " " * 1000]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(None, text) for text in EDGE_CASE_TEXTS * 2 + long_texts]
        )
    )
    decoded_rows = decode(
        encode(docs_df, model, check=False), model, check=False
    ).collect()
    assert len(decoded_rows) == 2 * len(EDGE_CASE_TEXTS) + 3
    for row in decoded_rows:
        assert row.token_ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert_columns_preserved(decoded_rows, "token_ids")
    round_trip_rows = round_trip(docs_df, model).collect()
    assert [row.asDict() for row in round_trip_rows] == [
        row.asDict() for row in decoded_rows
    ]


def test_handles_null_ids_and_empty_input(spark, model, library):
    ids = [(None,), ([],), ([1, None, *library.encode("so it is"), 2],)]
    actual = decode(spark.createDataFrame(ids, "token_ids array<int>"), model).collect()
    assert [row.decoded for row in actual] == ["", "", "so it is"]
    assert decode(encode(make_documents_df(spark, []), model), model).collect() == []
    assert round_trip(make_documents_df(spark, []), model).collect() == []


def test_encode_raises_on_library_mismatch(spark, model, monkeypatch):
    monkeypatch.setattr(Encoder, "_merge_side_by_side", lambda *_: None)
    with pytest.raises(PythonException, match="LibraryMismatch"):
        encode(make_documents_df(spark, [(1, "the thing")]), model).collect()


def test_digests_match_library_on_sample_documents(spark, data_dir, library):
    actual = {
        row[0]: row[1:]
        for row in piece_round_trips(spark, data_dir / "sf0.001").collect()
    }
    for doc in pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        assert actual[doc["doc_id"]] == (len(ids), *digests)
