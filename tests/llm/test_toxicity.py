"""Test the toxicity models against reference Kneser-Ney models and on held-out texts."""

import math
import random
import re
from collections import Counter
from statistics import fmean

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.llm.plain import KneserNey
from tests.support import collect_sorted, settings
from wardgrid.llm.kneser_ney import MAX_MODEL_BYTES
from wardgrid.llm.queries import read_table, toxicity_scores
from wardgrid.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from wardgrid.session import MAX_BROADCAST_BYTES

# Nonsense words used as placeholders for insults in these tests.
INSULTS = ["grobnik", "snarf", "zlúb"]
FOOTER = " all texts end with this same footer of quite unremarkable words"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_text(rng, toxic):
    tokens = words(rng, rng.randrange(30, 200), kinds=300)
    for _ in range(toxic * (1 + len(tokens) // 40)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens) + FOOTER


def tokenize_pieces(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return [
        (offset > 0, token[offset : offset + 4])
        for token in tokens
        for offset in range(0, len(token), 4)
    ]


def reference_contrast_score(examples, text, discount=2.0, weight=0.01):
    class_sequences = (
        [tokenize_pieces(example) for toxic, example in set(examples) if toxic == label]
        for label in (0, 1)
    )
    non_toxic_model, toxic_model = (
        KneserNey(sequences, 2, discount) for sequences in class_sequences
    )
    discount_mass = Counter()
    for model in (non_toxic_model, toxic_model):
        discount_mass.update(
            {piece: min(count, discount) for piece, count in model.after[()].items()}
        )

    def base_probability(piece):
        return max(discount_mass[piece], 1) / (discount_mass.total() + 1)

    def likelihood_ratio(ngram):
        ratio = toxic_model.probability(
            ngram, base_probability
        ) / non_toxic_model.probability(ngram, base_probability)
        return ratio if toxic_model.after[()][ngram[-1]] > discount else min(ratio, 1)

    ratios = map(likelihood_ratio, toxic_model.grams(tokenize_pieces(text)))
    return math.asinh(
        fmean(math.log(1 - weight + weight * ratio) for ratio in ratios) / weight
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    distinct_examples = [
        (int(n % 6 == 0), generate_text(rng, n % 6 == 0)) for n in range(600)
    ]
    # Add a heavily duplicated toxic text. Its benign words must not be learned as toxic.
    return (
        distinct_examples
        + [(1, "grobnik " + " ".join(f"calm{i}" for i in range(30)))] * 300
    )


def train_model(spark, examples, **options):
    rows = [(n, text) for n, (_, text) in enumerate(examples)] + [
        (901, None),
        (None, "no id"),
    ]
    labels = [(n, toxic) for n, (toxic, _) in enumerate(examples)]
    labels += [(0, 0), (1, None), (None, 1), (901, 0), (999, 1)]
    docs_df = make_documents_df(spark, rows)
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    return train_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels), **options
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_model(spark, examples)


def test_contrast_score_matches_reference_bigram_models(spark, examples, model):
    docs_df = make_documents_df(
        spark, enumerate([generate_text(random.Random(1), 1), "calm3 calm4 unheard-of"])
    )
    unweighted_model = train_model(spark, examples, discount=0.75, toxic_weight=1)
    for fitted_model, options in ((model, ()), (unweighted_model, (0.75, 1))):
        for scored in fitted_model.models.score(
            docs_df, fitted_model.contrast
        ).collect():
            expected = reference_contrast_score(examples, scored.row.text, *options)
            assert scored.scores == [pytest.approx(expected)]


def test_leave_one_out_score_matches_models_trained_without_the_example(
    spark, examples, model
):
    sample_df = spark.createDataFrame(
        [*examples[:2], examples[-1]], "label int, text string"
    )
    for scored in model.models.score(
        sample_df, model.contrast, left_out=True
    ).collect():
        other_examples = [
            example for example in examples if example != tuple(scored.row)
        ]
        assert scored.scores == [
            pytest.approx(reference_contrast_score(other_examples, scored.row.text))
        ]


def test_join_fallback_matches_broadcast_scores(spark, examples, model):
    docs_df = make_documents_df(
        spark, enumerate([text for _, text in examples[570:]] + EDGE_CASE_TEXTS)
    )
    with settings(spark, {MAX_MODEL_BYTES.key: 0, MAX_BROADCAST_BYTES.key: -1}):
        join_model = train_model(spark, examples)
        actual = collect_sorted(score_toxicity(docs_df, join_model))
    assert join_model.models.arrays is None and actual == collect_sorted(
        score_toxicity(docs_df, model)
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    docs_df = make_documents_df(
        spark, [(n, generate_text(rng, n % 2)) for n in range(200)]
    )
    assert [row.doc_id for row in drop_toxic(docs_df, model).collect()] == list(
        range(0, 200, 2)
    )


def test_scores_edge_case_long_and_duplicate_texts(spark, model):
    benign_text = " ".join(words(random.Random(2), 200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        benign_text,
        benign_text + " w1 snarf" * 10_000,
        *["w1 w2,ZLÚB! w3"] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    actual = score_toxicity(docs_df, model).collect()
    scores = [row.toxicity for row in actual]
    assert scores[:3] == [0, 0, 0] and scores[-1] == scores[-2]
    assert (
        0 <= min(scores)
        and max(scores[:-3]) < 0.5 < min(scores[-3:])
        and max(scores) <= 1
    )
    assert_columns_preserved(actual, "toxicity")
    assert drop_toxic(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_toxicity_is_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_documents_df(spark, [(1, "grobnik")])
    degenerate_model = train_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert score_toxicity(docs_df, degenerate_model).first().toxicity == 0


def test_accuracy_on_held_out_documents(spark, data_dir):
    scores_df = toxicity_scores(spark, data_dir / "sf0.1").where("held_out")
    labelled_pdf = scores_df.join(
        read_table(spark, data_dir / "sf0.1", "labels"), "doc_id"
    ).toPandas()
    positive_rate = labelled_pdf.groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.01
