"""Test language identification against reference Kneser-Ney models and on unseen texts."""

import math
import random
import re
from statistics import fmean

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.plain import KneserNey
from tests.support import collect_sorted, settings
from wardgrid.llm.kneser_ney import MAX_MODEL_BYTES
from wardgrid.llm.languages import NUM_CODE_POINTS, identify_languages, train_languages
from wardgrid.llm.queries import document_languages, read_table

# Syllables of synthetic languages. The last language is excluded from training.
SYLLABLES = {
    "ka": "ka to mi ra su ne ko shi".split(),
    "vé": "vé lou ran ti que mi eau on".split(),
    "zz": "brz szc yk wa prz ov".split(),
}
LABELLED_SCHEMA = "lang string, text string"


def generate_text(rng, language, num_words):
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))
        for _ in range(num_words)
    )
    return ", ".join(map("".join, word_syllables)).capitalize()


def tokenize_characters(text):
    return [
        c or None
        for word in re.findall(r"[^\W\d_]+", text.lower())
        for c in [*word, ""]
    ]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    return [
        (lang, generate_text(rng, lang, rng.randrange(2, 80)))
        for lang in ["ka", "vé"] * 200
    ]


def train_model(spark, examples):
    edge_cases = [(None, "brz szc"), ("ka", None), ("digits", "123"), ("empty", "")]
    return train_languages(
        with_conflicting_columns(
            spark.createDataFrame(examples + edge_cases, LABELLED_SCHEMA)
        )
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_model(spark, examples)


def test_cross_entropies_match_reference_models(spark, examples, model):
    reference_models = {
        lang: KneserNey(
            [tokenize_characters(text) for label, text in examples if label == lang],
            4,
            0.75,
        )
        for lang in model.languages
    }

    def cross_entropy(lang, text):
        ngrams = reference_models[lang].grams(tokenize_characters(text))
        probs = (
            reference_models[lang].probability(ngram, lambda _: 1 / NUM_CODE_POINTS)
            for ngram in ngrams
        )
        return -fmean(map(math.log, probs))

    rng = random.Random(1)
    texts = [generate_text(rng, lang, n) for lang in SYLLABLES for n in (1, 5, 60)] + [
        "漢 mi",
        "x",
    ]
    assert model.languages == ["ka", "vé"]
    for row in identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        min_entropy, lang = min(
            (cross_entropy(lang, row.text), lang) for lang in reference_models
        )
        assert (row.cross_entropy, row.language) == (pytest.approx(min_entropy), lang)


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, model):
    rng = random.Random(2)
    rows = [
        (lang, generate_text(rng, lang, rng.randrange(4, 80)))
        for lang in [*SYLLABLES] * 300
    ]
    predictions = identify_languages(
        spark.createDataFrame(rows, LABELLED_SCHEMA), model
    ).toPandas()
    known = predictions[predictions.lang != "zz"]
    unknown = predictions[predictions.lang == "zz"]
    assert (known.language == known.lang).all() and known.rejected.mean() < 0.04
    assert (
        unknown.rejected.all()
        and unknown.confidence.max() < 0.5 < known.confidence.median()
    )


def test_handles_edge_case_and_long_texts(spark, model):
    rng = random.Random(3)
    bilingual_text = generate_text(rng, "ka", 20_000) + generate_text(
        rng, "vé", 200_000
    )
    texts = [*EDGE_CASE_TEXTS, "12 ́ 🦀", bilingual_text, bilingual_text]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    predictions = identify_languages(docs, model).collect()
    for row in predictions:
        assert (row.language == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.confidence <= (row.language != "und")
    assert predictions[-1] == predictions[-2] and predictions[-1].language == "vé"
    assert_columns_preserved(predictions)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_join_fallback_matches_broadcast_model(spark, examples, model):
    docs = make_documents_df(
        spark, enumerate([text for _, text in examples[:30]] * 2 + EDGE_CASE_TEXTS)
    )
    with settings(spark, {MAX_MODEL_BYTES.key: 0}):
        join_model = train_model(spark, examples)
    assert join_model.models.arrays is None
    assert collect_sorted(identify_languages(docs, join_model)) == collect_sorted(
        identify_languages(docs, model)
    )


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    docs = make_documents_df(spark, [(1, "kato")])
    tied_model = train_languages(
        spark.createDataFrame([("b", "kato"), ("a", "kato")], LABELLED_SCHEMA)
    )
    assert identify_languages(docs, tied_model).first().language == "a"
    untrained_model = train_languages(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_languages(docs, untrained_model).first().language == "und"


def test_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = document_languages(spark, data_dir / "sf0.1").where("held_out")
    labels_df = read_table(spark, data_dir / "sf0.1", "documents").select(
        "doc_id", "lang"
    )
    results = predictions_df.join(labels_df, "doc_id").toPandas()
    is_correct = results.lang_pred == results.lang
    assert is_correct.mean() > 0.98 and results.rejected.mean() < 0.03
    assert results.score[is_correct].mean() > 0.9
