"""Language identification using a character-level Kneser-Ney model per language.

Each text is assigned the language whose model gives the lowest per-character cross-entropy. Unknown
languages are detected separately, with a threshold calibrated on leave-one-out scores: a text is
rejected if its cross-entropy is higher than that of nearly all training examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardgrid.llm.arrays import offsets
from wardgrid.llm.characters import WORD_SEPARATOR, extract_word_characters
from wardgrid.llm.frames import save, unwrap_row, text_or_empty, wrap_row
from wardgrid.llm.kneser_ney import NgramConfig, NgramBatch, Models
from wardgrid.session import task_count

UNDETERMINED = "und"
# Unseen characters back off to a uniform distribution over all Unicode code points.
NUM_CODE_POINTS = 0x110000
# Well above this length, cross-entropy variance comes from the topic rather than sampling noise.
SATURATION_LENGTH = 1000


class Calibration(NamedTuple):
    """Parameters for converting cross-entropies into predictions.

    A language's rejection threshold is its median cross-entropy (`usual`) plus `tolerance` times
    the spread at the text's length. The log odds that the text is in a known language fall from
    `trust` at the median to 0 at the threshold. When comparing languages, n characters have an
    effective sample size of n ** `power`, since they are not independent observations.
    """

    usual: np.ndarray
    tolerance: float
    trust: float
    power: float

    def judge(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's predicted label, cross-entropy, rejection threshold and confidence."""
        best_labels = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        margins = self.tolerance * _entropy_spread(lengths)
        thresholds = self.usual[best_labels] + margins
        known_probs = (
            1 + np.tanh(self.trust * (thresholds - min_entropies) / margins / 2)
        ) / 2
        max_posteriors = _posteriors(entropies, lengths**self.power).max(axis=1)
        return np.column_stack(
            [best_labels, min_entropies, thresholds, known_probs * max_posteriors]
        )


@dataclass(frozen=True)
class LanguageModel:
    """The trained `languages`, sorted by code point, with their n-gram models and calibration."""

    languages: list[str]
    models: Models
    calibration: Calibration | None


def train_languages(
    docs: DataFrame,
    order: int = 4,
    discount: float = 0.75,
    false_rejections: float = 0.01,
    max_calibration: int = 10_000,
) -> LanguageModel:
    """Train a language identifier on the full `text` of every row with a non-null `lang`.

    `false_rejections` is the target rejection rate for unseen texts in a known language. Thresholds
    are calibrated on a hash-based sample of at most `max_calibration` distinct texts, split evenly
    across languages. Duplicate rows each count in training. Texts without letters are ignored, and
    if no other texts remain, the model has no languages.
    """
    if not 0 < false_rejections < 0.5:
        raise ValueError(
            f"Cannot aim at a share of {false_rejections} false rejections"
        )
    labelled = docs.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    languages = list(lang_counts)
    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    examples = labelled.select(label.cast("int").alias("label"), "text")
    models = Models.fit(
        examples, len(languages), NgramConfig(_characters, order, discount)
    )
    if not languages:
        return LanguageModel([], models, None)
    sample = save(
        _sample_per_label(
            examples,
            list(lang_counts.values()),
            max(max_calibration // len(lang_counts), 1),
        )
    )
    scored = models.score(sample, _entropies_and_lengths, left_out=True)
    scored = scored.select("row.label", "scores").dropna().toArrow()
    return LanguageModel(
        languages, models, _fit_calibration(scored, len(lang_counts), false_rejections)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `language`, `confidence`, `cross_entropy` and `rejected`, based only on the full `text`.

    `language` is the best-scoring known language, with ties going to the first, and `cross_entropy`
    is in nats. `rejected` means the text is probably in an unknown language, in which case
    `confidence` is below 0.5. A text that is null or has no letters is labelled `und` and rejected,
    with confidence 0 and a null cross-entropy. The same applies to every text if the model has no
    languages. Duplicate rows get the same result.
    """
    if model.languages:
        scored = model.models.score(docs, partial(_classify_texts, model.calibration))
    else:
        scored = wrap_row(docs, scores=F.lit(None).cast("array<double>"))
    best_label, entropy, threshold, confidence = (F.get("scores", i) for i in range(4))
    language = F.get(F.lit([*model.languages, UNDETERMINED]), best_label.cast("int"))
    return unwrap_row(
        scored,
        language=F.coalesce(language, F.lit(UNDETERMINED)),
        confidence=F.coalesce(confidence, F.lit(0.0)),
        cross_entropy=entropy,
        rejected=F.coalesce(entropy > threshold, F.lit(True)),
    )


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of letters and marks, and the number of symbols per text.

    Each word is followed by one separator. Texts without letters produce no symbols.
    """
    code_points, text_offsets = extract_word_characters(texts, "LM")
    in_word = code_points != WORD_SEPARATOR
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    keep_mask = (in_word | np.roll(in_word, 1)) & np.repeat(
        has_letter, np.diff(text_offsets)
    )
    return code_points[keep_mask], np.diff(offsets(keep_mask)[text_offsets])


def _entropies_and_lengths(
    grams: NgramBatch, languages: Iterator[np.ndarray]
) -> np.ndarray:
    neg_log_probs = (
        -np.log(grams.probabilities(stats, 1 / NUM_CODE_POINTS)) for stats in languages
    )
    return np.column_stack([*map(grams.means, neg_log_probs), grams.lengths])


def _classify_texts(
    calibration: Calibration, grams: NgramBatch, languages: Iterator[np.ndarray]
) -> np.ndarray:
    scores = _entropies_and_lengths(grams, languages)
    return calibration.judge(scores[:, :-1], scores[:, -1].clip(min=1))


def _sample_per_label(
    examples: DataFrame, label_counts: list[int], max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` distinct texts per label, shuffling only about that many."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 11) / 2.0**53
    candidates = examples.filter(
        hash_fraction * F.get(F.lit(label_counts), "label") < max_per_label
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(hash_fraction, "text")
    )
    sample = (
        candidates.withColumn("nth", row_number)
        .filter(F.col("nth") <= max_per_label)
        .drop("nth")
    )
    return sample.repartition(task_count(examples.sparkSession), "text")


def _fit_calibration(
    scored: pa.Table, languages: int, false_rejections: float
) -> Calibration:
    labels = scored["label"].to_numpy()
    scores = pc.list_flatten(scored["scores"]).to_numpy().reshape(-1, languages + 1)
    sort_idx = np.lexsort([*scores.T, labels])
    labels, entropies, lengths = (
        labels[sort_idx],
        scores[sort_idx, :-1],
        scores[sort_idx, -1],
    )
    true_label_idx = np.arange(len(labels)), labels
    medians = np.full(languages, np.log(NUM_CODE_POINTS))
    for label in np.unique(labels):
        medians[label] = np.median(entropies[true_label_idx][labels == label])
    residuals = (entropies[true_label_idx] - medians[labels]) / _entropy_spread(lengths)
    tolerance = max(
        np.quantile(np.append(residuals, 0), 1 - false_rejections, method="higher"), 0.1
    )

    def log_loss(power: float) -> float:
        """Return the log loss, smoothed to bound the penalty for a mislabelled example."""
        return -np.log(
            _posteriors(entropies, lengths**power)[true_label_idx]
            + 1 / (len(labels) + 1)
        ).sum()

    power = min(np.linspace(0, 1, 21), key=log_loss)
    return Calibration(medians, tolerance, np.log(1 / false_rejections - 1), power)


def _entropy_spread(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 / lengths + 1 / SATURATION_LENGTH)


def _posteriors(entropies: np.ndarray, effective_lengths: np.ndarray) -> np.ndarray:
    likelihoods = np.exp(
        (entropies.min(axis=1, keepdims=True) - entropies) * effective_lengths[:, None]
    )
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)
