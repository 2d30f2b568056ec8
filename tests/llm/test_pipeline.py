"""Test the pipeline end to end on a corpus seeded with one test case per stage."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from wardgrid.llm.frames import get_tokenizer_path
from wardgrid.llm.queries import PIECE_MODEL_FILE

pytestmark = pytest.mark.usefixtures("tokenizers")

LONG_TEXT = " ".join(f"w{n}" for n in range(100_000))
# "grobnik" is a made-up placeholder for a toxic word.
EDGE_CASE_ROWS = [
    (1, LONG_TEXT, "a"),
    (2, LONG_TEXT + " more", "a"),
    (6, "you grobnik " * 5, "b"),
]
EDGE_CASE_ROWS += [(3, "this row comes twice in the table", None)] * 2
EDGE_CASE_ROWS += [
    (None, "this row has lost its id", "b"),
    (4, None, "b"),
    (5, "", None),
]
# Expected output ids per stage for these rows. The two small sources are upsampled 3x.
EDGE_CASE_RESULTS = {
    "toxicity": [1, 2, 3, 3, None, 4, 5],
    "exact_dedup": [1, 2, 6, 3, None, 4],
    "ngram_jaccard_join": [1, 6, 3, None, 4, 5],
    "source_mixing": [1, 2] + [6, 3, 3, None, 4, 5] * 3,
    "sentencepiece": [1, 2, 6, 3, 3, None, 4, 5],
}


def table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    return with_conflicting_columns(docs).coalesce(2)


def write_tables(spark, sf_dir, rows, labels):
    table(spark, rows).write.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels.coalesce(1).write.parquet(f"{sf_dir}/labels.parquet")


def run_pipeline(spark, sf_dir, rows, labels):
    write_tables(spark, sf_dir, rows, labels)
    return corpus_pipeline.run(spark, str(sf_dir)).collect()


def test_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [words(rng, 200) for _ in range(90)]
    rows = [
        (n, " ".join(text), ["a", "b", None][n % 3])
        for n, text in enumerate(clean_texts)
    ]
    # "grobnik" is a made-up placeholder for a toxic word.
    rows += [(n, " grobnik ".join(words(rng, 9)), "a") for n in range(100, 140)]
    rows += [
        rows[0],
        (200, rows[3][1], "a"),
        (201, " ".join(apply_random_edits(rng, clean_texts[6], 1)), "a"),
    ]
    rows += [(300, None, "a"), (301, "", "a"), (None, rows[9][1], "a")]
    actual = run_pipeline(
        spark, tmp_path, rows, [(n, int(n >= 100)) for n in range(30, 130)]
    )

    id_counts = Counter(row.doc_id for row in actual)
    assert set(range(0, 90, 3)) | {300} <= set(id_counts) <= set(range(90)) | {300}
    # For 90 equal-sized documents, weights 5/8, 2/8 and 1/8 give targets of 56.25, 22.5 and 11.25.
    source_counts = Counter(row.source for row in actual if row.n_tokens)
    assert (source_counts["a"], source_counts[None]) == (56, 11) and source_counts[
        "b"
    ] in (22, 23)
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_MODEL_FILE))
    )
    texts = {doc_id: text or "" for doc_id, text, _ in rows}
    assert all(
        row.token_ids == reference_tokenizer.encode(texts[row.doc_id]) for row in actual
    )
    assert_columns_preserved(actual, "token_ids")


@pytest.fixture(scope="module")
def labelled_folder(spark, tmp_path_factory):
    rng = random.Random(1)
    sf_dir = tmp_path_factory.mktemp("labelled")
    rows = [
        (n, (" grobnik " if n % 3 == 0 else " ").join(words(rng, 30)), "a")
        for n in range(90)
    ]
    write_tables(spark, sf_dir, rows, [(n, int(n % 3 == 0)) for n in range(90)])
    return str(sf_dir)


@pytest.mark.parametrize("name", EDGE_CASE_RESULTS)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, labelled_folder, name):
    docs = table(spark, EDGE_CASE_ROWS)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, labelled_folder)
    actual = result_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(EDGE_CASE_RESULTS[name])
    if name == "sentencepiece":
        assert {row.doc_id for row in actual if not row.token_ids} == {4, 5}
        assert_columns_preserved(actual, "token_ids")
    else:
        assert result_df.dtypes == docs.dtypes and {row[:3] for row in actual} <= set(
            EDGE_CASE_ROWS
        )
        assert_columns_preserved(actual)


def test_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []
