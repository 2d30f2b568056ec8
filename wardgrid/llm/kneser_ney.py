"""Per-label interpolated Kneser-Ney models, trained with Spark and stored as sorted hash arrays.

    P(symbol | context) = (max(count - discount, 0) + freed * P(symbol | shorter context)) / total

Highest-order n-grams use raw counts. Lower orders use continuation counts: the number of distinct
preceding symbols. `total` is the sum of a context's counts, and `freed` is its discounted mass.

Models are not pruned. They are broadcast if their measured size is within the limit. Otherwise,
each text is joined to the entries for its own n-grams. Both paths share the same scoring code and
produce the same scores.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.arrays import HASH_BASE, offsets, ranges, mix64
from wardgrid.llm.frames import save, use_small_arrow_batches, text_or_empty, wrap_row
from wardgrid.operators.joins import join_lookup
from wardgrid.operators.staging import observe
from wardgrid.session import ConfigLimit

# Broadcast threshold for the combined measured size of all labels' arrays.
MAX_MODEL_BYTES = ConfigLimit("spark.wardgrid.modelBytes", 128 << 20)
# Padding symbol that marks the start of a text.
START_SYMBOL = 0
# Statistics stored per key: the n-gram's count, and its total and discounted mass as a context.
STAT_COLUMNS = ("count", "total", "freed")
COUNT, TOTAL, FREED = range(len(STAT_COLUMNS))
ENTRY_BYTES = 8 + 4 * len(STAT_COLUMNS)


class NgramConfig(NamedTuple):
    """Model settings. `symbols` maps texts to their concatenated symbols and per-text lengths."""

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    order: int
    discount: float


class NgramTable(NamedTuple):
    """Model for one label: sorted n-gram hashes, each with a row of `STAT_COLUMNS` values."""

    keys: np.ndarray
    figures: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the statistics for `keys`, returning zeros for unseen keys."""
        if not len(self.keys):
            return np.zeros((len(keys), len(STAT_COLUMNS)))
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return self.figures[indices] * (self.keys[indices] == keys)[:, None].astype(
            float
        )


class NgramBatch:
    """The distinct highest-order n-grams in a batch of texts.

    `places` maps each symbol position to the index of the n-gram that ends there.
    """

    def __init__(self, texts: pa.Array, design: NgramConfig) -> None:
        self.discount = design.discount
        padding = design.order - 1
        symbols, self.lengths = design.symbols(texts)
        ends = ranges(offsets(self.lengths + padding)[:-1] + padding, self.lengths)
        padded = np.full(
            len(symbols) + padding * len(texts) + design.order, START_SYMBOL, np.int64
        )
        padded[ends] = symbols
        windows = np.lib.stride_tricks.sliding_window_view
        self.places, unique_hashes = pd.factorize(
            _hash_ngrams(windows(_hash_symbols(padded), design.order))[ends - padding]
        )
        starts = np.empty(len(unique_hashes), np.int64)
        starts[self.places] = ends - padding
        self.symbols = windows(padded, design.order)[starts]

    @property
    def keys(self) -> np.ndarray:
        """Sorted hashes of all n-grams and contexts needed to compute the probabilities."""
        return self._lookup[0]

    @property
    def levels(self) -> np.ndarray:
        """Indices into `keys` of each n-gram's suffix and its context, lowest order first."""
        return self._lookup[1]

    @cached_property
    def _lookup(self) -> tuple[np.ndarray, np.ndarray]:
        symbol_hashes = _hash_symbols(self.symbols)
        order = self.symbols.shape[1]
        suffixes = (symbol_hashes[:, start:] for start in reversed(range(order)))
        hashes = np.array(
            [
                [_hash_ngrams(suffix), _hash_ngrams(suffix[:, :-1])]
                for suffix in suffixes
            ]
        )
        indices, keys = pd.factorize(hashes.ravel(), sort=True)
        return keys, indices.reshape(hashes.shape)

    def probabilities(self, stats: np.ndarray, base: np.ndarray | float) -> np.ndarray:
        """Return P(last symbol | context) per n-gram. The lowest order backs off to `base`."""
        probs = base
        for ngram_idx, context_idx in self.levels:
            discounted = np.maximum(stats[ngram_idx, COUNT] - self.discount, 0)
            total = stats[context_idx, TOTAL]
            backoff_mass = stats[context_idx, FREED]
            probs = np.where(
                total > 0,
                (discounted + backoff_mass * probs) / np.maximum(total, 1),
                probs,
            )
        return probs

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-n-gram `values` over each text, returning 0 for texts with no n-grams."""
        sums = np.zeros(len(self.lengths))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            values[self.places], offsets(self.lengths)[:-1][non_empty]
        )
        return sums / np.maximum(self.lengths, 1)

    def unlearn(self, stats: np.ndarray) -> None:
        """Update `stats` in place as if these texts had been held out of the training data."""
        sum_by_key = partial(np.bincount, minlength=len(stats))
        decrements = np.bincount(self.places)
        for ngram_idx, context_idx in self.levels[::-1]:
            entry_idx, first_idx = np.unique(ngram_idx, return_index=True)
            held_out_counts = sum_by_key(ngram_idx, decrements)[entry_idx]
            old_counts = np.maximum(stats[entry_idx, COUNT], held_out_counts)
            new_counts = stats[entry_idx, COUNT] = old_counts - held_out_counts
            removed_mass = old_counts.clip(max=self.discount) - new_counts.clip(
                max=self.discount
            )
            stats[:, TOTAL] -= sum_by_key(context_idx[first_idx], held_out_counts)
            stats[:, FREED] -= sum_by_key(context_idx[first_idx], removed_mass)
            decrements = np.bincount(
                first_idx[new_counts == 0], minlength=len(ngram_idx)
            )


# Maps an n-gram batch and each label's statistics for its keys to one row of scores per text.
Scorer = Callable[[NgramBatch, Iterator[np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class Models:
    """Materialized n-gram `entries` for all labels, also broadcast as `arrays` if small enough."""

    design: NgramConfig
    labels: int
    entries: DataFrame
    arrays: Broadcast | None

    @classmethod
    def fit(cls, examples: DataFrame, num_labels: int, design: NgramConfig) -> "Models":
        """Fit one model per `label` in [0, num_labels) on the full `text` of its examples."""
        if design.order < 2 or design.discount <= 0:
            raise ValueError(
                f"Cannot discount {design.order}-grams by {design.discount}"
            )
        spark = examples.sparkSession
        use_small_arrow_batches(spark)
        entries, metrics = observe(
            _compute_ngram_stats(examples, design),
            lambda df: save(df.drop("length")),
            entries=F.count("*"),
        )
        arrays = None
        if metrics["entries"] * ENTRY_BYTES <= MAX_MODEL_BYTES.of(spark):
            arrays = spark.sparkContext.broadcast(
                _collect_tables_by_label(entries.toArrow(), num_labels)
            )
        return cls(design, num_labels, entries, arrays)

    def score(
        self, docs: DataFrame, scorer: Scorer, left_out: bool = False
    ) -> DataFrame:
        """Return the wrapped rows with a `scores` column, which is null if `text` has no symbols.

        With `left_out`, the rows must be training examples and are given leave-one-out scores.
        """
        use_small_arrow_batches(docs.sparkSession)
        held_out_label = F.col("label") if left_out else F.lit(-1)
        score_fn = partial(_score_texts, self.design, scorer)
        arrays = self.arrays
        if arrays is None:
            return self._score_by_join(docs, score_fn, held_out_label)

        @F.arrow_udf("array<double>")
        def score_udf(texts: pa.Array, labels: pa.Array) -> pa.Array:
            if not left_out:
                return score_fn(texts, arrays.value)
            indexed_labels = enumerate(labels.to_pylist())
            results = [
                score_fn(texts[i : i + 1], arrays.value, label)
                for i, label in indexed_labels
            ]
            return pa.concat_arrays(results)

        return wrap_row(docs, scores=score_udf(text_or_empty(), held_out_label))

    def _score_by_join(
        self, docs: DataFrame, score_fn: Callable, own: Column
    ) -> DataFrame:
        """Score texts by joining them to the model entries. `own` is the held-out label, or -1.

        Duplicates are scored once. The number of entries collected per text is bounded by its length.
        """
        design, num_labels = self.design, self.labels

        @F.arrow_udf("array<bigint>")
        def keys_udf(texts: pa.Array) -> pa.Array:
            keys_per_text = [
                NgramBatch(texts[i : i + 1], design).keys for i in range(len(texts))
            ]
            return pa.array(keys_per_text, pa.list_(pa.int64()))

        @F.arrow_udf("array<double>")
        def score_udf(texts: pa.Array, labels: pa.Array, entries: pa.Array) -> pa.Array:
            results = []
            for i, label in enumerate(labels.to_pylist()):
                table = pa.Table.from_struct_array(entries[i : i + 1].flatten())
                results.append(
                    score_fn(
                        texts[i : i + 1],
                        _collect_tables_by_label(table, num_labels),
                        label,
                    )
                )
            return pa.concat_arrays(results)

        digest = F.unhex(F.sha2(F.concat_ws(":", own, text_or_empty()), 256))
        texts = (
            docs.select(digest, text_or_empty(), own)
            .toDF("digest", "text", "own")
            .distinct()
        )
        texts = save(texts.withColumn("number", F.monotonically_increasing_id()))
        lookup_keys = save(texts.select("number", keys_udf("text").alias("keys")))
        entries_by_text = (
            join_lookup(
                lookup_keys.select("number", F.explode("keys").alias("key")),
                self.entries,
                ["key"],
            )
            .groupBy("number")
            .agg(F.collect_list(F.struct(*self.entries.columns)).alias("entries"))
        )
        scored = texts.join(entries_by_text.hint("merge"), "number", "left")
        scored = scored.select(
            "digest", score_udf("text", "own", "entries").alias("scores")
        )
        return join_lookup(wrap_row(docs, digest=digest), scored, ["digest"])


def _score_texts(
    design: NgramConfig,
    scorer: Scorer,
    texts: pa.Array,
    arrays: Sequence[NgramTable],
    own: int = -1,
) -> pa.Array:
    ngrams = NgramBatch(texts, design)

    def iter_label_stats() -> Iterator[np.ndarray]:
        for label, model in enumerate(arrays):
            stats = model.get(ngrams.keys)
            if label == own:
                ngrams.unlearn(stats)
            yield stats

    scores = scorer(ngrams, iter_label_stats())
    list_offsets = pa.array(np.arange(len(texts) + 1) * scores.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, scores.ravel(), mask=pa.array(ngrams.lengths == 0)
    )


def _compute_ngram_stats(examples: DataFrame, design: NgramConfig) -> DataFrame:
    """Return `label`, `key`, `length` and `STAT_COLUMNS` for all n-grams.

    N-grams are counted map-side, so the texts are not shuffled.
    """
    symbol_cols = [f"symbol_{i}" for i in range(design.order)]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                ngrams = NgramBatch(batch["text"].filter(labels == label), design)
                counts = np.bincount(ngrams.places)
                columns = [
                    np.full(len(counts), label, np.int32),
                    *ngrams.symbols.T,
                    counts,
                ]
                yield pa.record_batch(columns, ["label", *symbol_cols, "count"])

    @F.arrow_udf("bigint")
    def hash_udf(ngrams: pa.Array) -> pa.Array:
        return pa.array(
            _hash_ngrams(
                _hash_symbols(ngrams.flatten().to_numpy().reshape(len(ngrams), -1))
            )
        )

    def with_hash_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
        key = hash_udf(F.array(*key_cols)) if key_cols else F.lit(0).cast("bigint")
        return df.withColumns({"key": key, "length": F.lit(len(key_cols))}).drop(
            *key_cols
        )

    schema = ", ".join(
        ["label int", *(f"{name} bigint" for name in [*symbol_cols, "count"])]
    )
    partial_counts = examples.select("label", text_or_empty().alias("text")).mapInArrow(
        count_ngrams, schema
    )
    ngram_counts = save(
        partial_counts.groupBy("label", *symbol_cols).agg(F.sum("count").alias("count"))
    )
    # With discount >= 1, singletons are fully discounted. They only affect the context sums, so
    # they need no entry of their own.
    entries = with_hash_key(
        ngram_counts.where("count > 1") if design.discount >= 1 else ngram_counts,
        symbol_cols,
    )
    backoff_mass = F.least("count", F.lit(design.discount))
    context_aggs = F.sum("count").alias("total"), F.sum(backoff_mass).alias("freed")
    for start in range(design.order):
        context_cols = symbol_cols[start:-1]
        suffix_cols = symbol_cols[start + 1 :]
        stats_dfs = [
            with_hash_key(
                ngram_counts.groupBy("label", *context_cols).agg(*context_aggs),
                context_cols,
            )
        ]
        if suffix_cols:
            ngram_counts = ngram_counts.groupBy("label", *suffix_cols).count()
            stats_dfs.append(with_hash_key(ngram_counts, suffix_cols))
        for stats_df in stats_dfs:
            entries = entries.unionByName(stats_df, allowMissingColumns=True)
    stat_aggs = (
        F.zeroifnull(F.sum(name)).cast("float").alias(name) for name in STAT_COLUMNS
    )
    return entries.groupBy("label", "key", "length").agg(*stat_aggs)


def _collect_tables_by_label(entries: pa.Table, num_labels: int) -> list[NgramTable]:
    labels = entries["label"].to_numpy()
    keys = entries["key"].to_numpy()
    sort_idx = np.lexsort([keys, labels])
    stats = np.column_stack(
        [entries[name].to_numpy()[sort_idx] for name in STAT_COLUMNS]
    )
    split_idx = np.searchsorted(labels[sort_idx], np.arange(1, num_labels))
    return list(
        map(NgramTable, np.split(keys[sort_idx], split_idx), np.split(stats, split_idx))
    )[:num_labels]


def _hash_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each symbol, offset so that `START_SYMBOL` does not hash to 0."""
    return mix64(symbols.astype(np.uint64) + 1)


def _hash_ngrams(symbol_hashes: np.ndarray) -> np.ndarray:
    """Combine each row of symbol hashes into one 64-bit hash. The empty n-gram hashes to 0."""
    hashes = np.zeros(len(symbol_hashes), np.uint64)
    for column in symbol_hashes.T:
        hashes *= HASH_BASE
        hashes += column
    return hashes.view(np.int64)
