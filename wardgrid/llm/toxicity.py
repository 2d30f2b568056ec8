"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and non-toxic texts.

Both models count every unigram and bigram in their training examples. Long words are split into
subword tokens, so that inflections of the same stem share counts. Each model backs off from bigrams
to its own continuation counts, and then to counts shared by both classes. An n-gram that is rare or
unseen in one class therefore still has a nonzero probability in it.

Even a toxic text is mostly non-toxic language, so its likelihood is a per-token mixture of the two
models with a small weight on the toxic one. Otherwise, sampling noise across thousands of harmless
words would outweigh the few informative ones.

The class with fewer examples reserves more probability mass for unseen tokens, which would make any
out-of-vocabulary word look toxic. A token therefore only counts as evidence of toxicity if its
count in the toxic class exceeds the discount.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.arrays import HASH_BASE, ranges
from wardgrid.llm.characters import WORD_SEPARATOR, extract_word_characters
from wardgrid.llm.frames import save, unwrap_row, text_or_empty
from wardgrid.llm.kneser_ney import (
    COUNT,
    FREED,
    NgramConfig,
    NgramBatch,
    Models,
    Scorer,
)


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, their log-likelihood ratio scorer, and the Platt scaling parameters."""

    models: Models
    contrast: Scorer
    slope: float
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    discount: float = 2.0,
    toxic_weight: float = 0.01,
    piece_length: int = 4,
) -> ToxicityModel:
    """Train a toxicity model on the `docs` whose `toxic` value in `labels` is 0 or 1.

    Up to `max_examples` documents per class are sampled by id hash, then deduplicated by text.
    Platt scaling is fitted on the examples' leave-one-out scores. A `toxic_weight` of 1 compares
    the two models directly, without mixing them.

    Null labels and labels without a document are ignored; conflicting labels resolve to toxic.
    If either class has no examples, the model scores every text 0.
    """
    if not 0 < toxic_weight <= 1 or piece_length < 1:
        raise ValueError(
            f"Cannot weigh pieces of {piece_length} characters by {toxic_weight}"
        )
    examples = save(_sample_examples(docs, labels, max_examples))
    config = NgramConfig(
        partial(_hash_tokens, piece_length), order=2, discount=discount
    )
    models = Models.fit(examples, 2, config)
    scorer = partial(_log_likelihood_ratio, toxic_weight)
    scored = models.score(examples, scorer, left_out=True)
    scored = scored.select("row.label", F.get("scores", 0).alias("contrast")).dropna()
    return ToxicityModel(models, scorer, *_fit_platt_scaling(scored.toArrow()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score between 0 and 1, computed from the full `text` column only.

    A text that is null or has no letters or digits scores 0. Duplicate rows are preserved and get
    the same score. Empty input returns an empty DataFrame.
    """
    return unwrap_row(_add_toxicity(docs, model), toxicity=F.col("toxicity"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with toxicity below `threshold`. Duplicates are all kept or all dropped."""
    return unwrap_row(_add_toxicity(docs, model).filter(F.col("toxicity") < threshold))


def _add_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    log_odds = model.slope * F.get("scores", 0) + model.intercept
    toxicity = F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    return model.models.score(docs, model.contrast).withColumn("toxicity", toxicity)


def _hash_tokens(length: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split alphanumeric runs into tokens of up to `length` characters and hash them.

    Returns the hashes and the token count per text. A continuation token hashes differently from
    the same characters at the start of a word.
    """
    code_points, text_offsets = extract_word_characters(texts, "LMN")
    word_starts, word_ends = (
        np.flatnonzero(np.diff(code_points != WORD_SEPARATOR, prepend=False))
        .reshape(-1, 2)
        .T
    )
    token_counts = -((word_starts - word_ends) // length)
    token_idx = ranges(0, token_counts)
    starts = np.repeat(word_starts, token_counts) + token_idx * length
    ends = np.repeat(word_ends, token_counts)
    hashes = (token_idx > 0).astype(np.uint64)
    for offset in range(length):
        hashes = hashes * HASH_BASE + code_points[
            np.minimum(starts + offset, ends)
        ].astype(np.uint64)
    return hashes.view(np.int64), np.diff(np.searchsorted(starts, text_offsets))


def _log_likelihood_ratio(
    weight: float, grams: NgramBatch, classes: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the mean per-token log-likelihood ratio of toxic to non-toxic for each text.

    The result is arcsinh-transformed to compress its long tail. A token's shared backoff count is
    the amount discounted from it across both classes, with a minimum of 1.
    """
    class_stats, (unigrams, empty_context) = list(classes), grams.levels[0]
    discounted_mass = sum(
        stats[unigrams, COUNT].clip(max=grams.discount) for stats in class_stats
    )
    backoff_probs = np.maximum(discounted_mass, 1) / (
        sum(stats[empty_context, FREED] for stats in class_stats) + 1
    )
    non_toxic_probs, toxic_probs = (
        grams.probabilities(stats, backoff_probs) for stats in class_stats
    )
    max_ratio = np.where(class_stats[1][unigrams, COUNT] > grams.discount, np.inf, 1)
    log_ratio = grams.means(
        np.log(
            1 - weight + weight * np.minimum(toxic_probs / non_toxic_probs, max_ratio)
        )
    )
    return np.arcsinh(log_ratio / weight)[:, None]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct (`label`, `text`) examples. At most 2 * `max_examples` ids are broadcast."""
    valid_labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    non_toxic_sample, toxic_sample = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(non_toxic_sample.union(toxic_sample)), "doc_id")
        .select("label", "text")
        .distinct()
    )


def _fit_platt_scaling(scored: pa.Table) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. Platt's label smoothing keeps them finite."""
    scored = scored.sort_by([("contrast", "ascending"), ("label", "ascending")])
    is_toxic = scored["label"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return 0.0, -np.inf
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    inputs = np.column_stack([scored["contrast"].to_numpy(), np.ones(len(is_toxic))])

    def log_loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    params = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(inputs @ params / 2)) / 2
        hessian = inputs.T * (probs * (1 - probs)) @ inputs
        step = np.linalg.lstsq(hessian, inputs.T @ (targets - probs))[0]
        params = min(
            (params + step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(params[0]), float(params[1])
