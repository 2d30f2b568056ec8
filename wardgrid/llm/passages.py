"""Find the passages of a corpus that may be duplicated, so that only those need a suffix index.

Each window of a text is anchored at its minimizer, the k-gram within it that has the smallest hash
(Roberts et al., 2004). Equal windows have equal anchors, so a window whose anchor occurs once in
the corpus cannot repeat and is safe to skip. Consecutive windows with the same anchor form a
slice, and a corpus-wide aggregation by anchor determines how each slice is handled:

- The anchor occurs once: the slice is dropped.
- All its slices are equal, including their neighbouring symbols: no repeat can start or end inside
  them. A run of such slices becomes one passage, which only needs to be indexed as a whole.
- Its slices differ: each becomes a passage, and the suffix at each of its windows is indexed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.arrays import (
    RollingHash,
    byte_lengths,
    binary_to_numpy,
    offsets,
    ranges,
    find_run_starts,
    mix64,
    word_codes,
)
from wardgrid.llm.census import run_key_lookup
from wardgrid.llm.frames import save, text_version, text_or_empty
from wardgrid.operators.joins import join_lookup, measure
from wardgrid.session import ConfigLimit

# Maximum number of distinct passages per anchor. Passages with one anchor are indexed together.
MAX_PASSAGES_PER_ANCHOR = ConfigLimit("spark.wardgrid.anchorPassages", 4096)
ONCE, ALIKE, VARIED = 0, 1, 2
# Slice hashes are even. Merging by anchor sets the low bit if the slice is repeated, and yields
# this sentinel if the anchor's slices differ.
UNIQUE_SENTINEL = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Alphabet:
    """Defines how a text is tokenized into symbols."""

    # Maps texts to a pseudorandom 64-bit code per symbol and the symbol count of each text.
    codes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    # Split UTF-8 into symbols and join them back. `separator` goes between two joined sequences.
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes
    # Extracts a range of symbols from a joined sequence, given a 1-based start and a length.
    cut: Callable[[Column, Column, Column], Column]
    # Bytes of text hashed per batch. Byte symbols produce large arrays, whereas word symbols
    # benefit from repetition within a larger batch.
    portion_bytes: int


def _encode_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_table = mix64(np.arange(1, 257, dtype=np.uint64))
    return code_table[binary_to_numpy(texts.view(pa.binary()))], byte_lengths(texts)


def _slice_words(text: Column, start: Column, length: Column) -> Column:
    words = F.slice(F.split(text.cast("string"), " "), start, length)
    return F.array_join(words, " ").cast("binary")


BYTE_ALPHABET = Alphabet(_encode_bytes, bytes, bytes, b"", F.substring, 128 << 10)
WORD_ALPHABET = Alphabet(
    word_codes, bytes.split, b" ".join, b" ", _slice_words, 4 << 20
)


def document_key() -> dict[str, Column]:
    """Return the `doc` and `version` columns that identify and order documents, null ids last."""
    return {
        "doc": F.coalesce(F.col("doc_id"), F.lit(2**63 - 1)),
        "version": text_version(),
    }


@dataclass(frozen=True)
class Passages:
    """The distinct passages and their occurrences.

    `distinct` has the 128-bit hash `passage`, its `text` and `anchor`, the number of leading
    `suffixes` to index, the occurrence count `copies`, and the `doc`, `version` and `start` of the
    first occurrence. Passages that share a window have the same anchor. `places` has the `passage`,
    `doc`, `version` and `start` of every occurrence.
    """

    distinct: DataFrame
    places: DataFrame


def find_candidate_passages(
    docs: DataFrame, alphabet: Alphabet, window: int
) -> Passages:
    """Return passages covering every run of `window` symbols that occurs more than once in `docs`."""
    if window < 1:
        raise ValueError(f"A repeat needs at least one symbol, not {window}")
    anchor_survey = _AnchorSurvey(alphabet, window)
    keyed_df = docs.withColumns({**document_key(), "text": text_or_empty()})
    occurrences = run_key_lookup(
        keyed_df.select("doc", "version", "text"), anchor_survey
    )
    results, step = [], anchor_survey.choices
    passage_key = F.concat(
        F.concat_ws(" ", "anchor", "suffixes", F.lit("")).cast("binary"), "text"
    )
    max_passages = MAX_PASSAGES_PER_ANCHOR.of(docs.sparkSession)
    while True:
        occurrences = save(
            occurrences.withColumn("passage", F.unhex(F.md5(passage_key)))
        )
        distinct_df = save(_deduplicate_passages(occurrences))
        skewed_anchors = measure(
            distinct_df.groupBy("anchor").count().filter(F.col("count") > max_passages)
        )
        if not skewed_anchors.size or step == 1:
            results.append((distinct_df, occurrences))
            break
        results.append(
            [
                join_lookup(df, skewed_anchors, ["anchor"], "left_anti")
                for df in (distinct_df, occurrences)
            ]
        )
        step = max(step // 4, 1)
        occurrences = _split_passages(
            join_lookup(occurrences, skewed_anchors, ["anchor"], "left_semi"),
            anchor_survey,
            step,
        )
    distinct_df, occurrences = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*results)
    )
    return Passages(
        distinct_df, occurrences.select("passage", "doc", "version", "start")
    )


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct("doc", "version", "start"))
    return (
        occurrences.groupBy("passage", "anchor", "suffixes", "text")
        .agg(F.count("*").alias("copies"), first_occurrence.alias("first"))
        .select("passage", "anchor", "suffixes", "text", "copies", "first.*")
    )


def _split_passages(
    occurrences: DataFrame, anchor_survey: "_AnchorSurvey", step: int
) -> DataFrame:
    """Split passages into chunks of up to `step` windows, each with its own longer anchor.

    A window's `lead` is the offset of the anchor within it, so equal windows have equal leads.
    Windows whose leads fall in the same bucket of width `step` share a substring nearly a window
    long, which becomes their anchor. With a step of 1 the anchor is the window itself, so it cannot
    be skewed.
    """
    lead = F.col("lead")
    slice_symbols = anchor_survey.alphabet.cut
    last_lead = lead - F.col("suffixes") + 1
    buckets = F.sequence(F.floor(last_lead / step), F.floor(lead / step))
    bucket_start = F.col("range") * step
    offset = F.greatest(lead - (bucket_start + step - 1), F.lit(0))
    num_suffixes = lead - F.greatest(bucket_start, last_lead) - offset + 1
    anchor_text = slice_symbols(
        F.col("text"), lead - bucket_start + 1, F.lit(anchor_survey.window - step + 1)
    )
    return occurrences.withColumn("range", F.explode(buckets)).select(
        "doc",
        "version",
        (F.col("start") + offset).alias("start"),
        F.xxhash64("anchor", "range", anchor_text).alias("anchor"),
        (lead - offset).alias("lead"),
        num_suffixes.alias("suffixes"),
        slice_symbols(
            F.col("text"), offset + 1, num_suffixes + anchor_survey.window - 1
        ).alias("text"),
    )


@dataclass(frozen=True)
class _AnchorSurvey:
    alphabet: Alphabet
    window: int

    value_type = np.uint64
    result_schema = """
        doc bigint, version bigint, start bigint, anchor bigint, lead bigint, suffixes bigint,
        text binary
    """

    @property
    def choices(self) -> int:
        """Number of candidate k-grams per window. More give fewer but more frequent anchors."""
        return max(2 * self.window // 3, 1)

    def observe(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, tuple]:
        keys = np.column_stack([block["doc"].to_numpy(), block["version"].to_numpy()])
        docs = block.take(np.unique(keys, axis=0, return_index=True)[1])
        texts = docs["text"].combine_chunks()
        batch_ids = offsets(byte_lengths(texts))[:-1] // self.alphabet.portion_bytes
        batch_bounds = pairwise([*find_run_starts(batch_ids), len(texts)])
        batches = [self._slices(texts[start:end], start) for start, end in batch_bounds]
        slices = {
            name: np.concatenate([batch[name] for batch in batches])
            for name in batches[0]
        }
        return slices["anchor"], slices["hash"], (docs, slices)

    def _slices(self, texts: pa.Array, first_row: int) -> dict[str, np.ndarray]:
        codes, lengths = self.alphabet.codes(texts)
        text_offsets = offsets(lengths)
        rolling_hash = RollingHash(codes)
        kgram_hashes = rolling_hash.sliding(self.window - self.choices + 1)
        window_starts = ranges(
            text_offsets[:-1], np.maximum(lengths - self.window + 1, 0)
        )
        anchor_positions = _sliding_argmin(kgram_hashes, self.choices)[window_starts]
        run_starts = find_run_starts(anchor_positions)
        start = window_starts[run_starts]
        window_counts = np.diff(run_starts, append=len(window_starts))
        end = start + window_counts + self.window - 1
        row = np.searchsorted(text_offsets, start, "right") - 1
        has_prev = start > text_offsets[row]
        has_next = end < text_offsets[row + 1]
        content_hash = rolling_hash.between(start - has_prev, end + has_next)
        content_hash += (has_prev + 2 * has_next).astype(np.uint64)
        return {
            "row": first_row + row,
            "start": start - text_offsets[row],
            "windows": window_counts,
            "lead": anchor_positions[run_starts] - start,
            "anchor": mix64(kgram_hashes[anchor_positions[run_starts]]),
            "hash": mix64(content_hash) << 1,
        }

    def merge(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        min_hash = np.minimum.reduceat(values, starts)
        max_hash = np.maximum.reduceat(values, starts)
        is_repeated = np.diff(starts, append=len(values)) > 1
        return np.where(
            min_hash >> 1 == max_hash >> 1, max_hash | is_repeated, UNIQUE_SENTINEL
        )

    def answer(self, merged: np.ndarray) -> np.ndarray:
        return np.where(merged == UNIQUE_SENTINEL, VARIED, merged & 1).astype(np.uint8)

    def conclude(self, state: tuple, statuses: np.ndarray) -> pa.Table:
        docs, slices = state
        continues_run = (
            (statuses == ALIKE)
            & (np.roll(statuses, 1) == ALIKE)
            & (slices["start"] > 0)
        )
        run_starts = np.flatnonzero(~continues_run)
        is_candidate = statuses[run_starts] != ONCE
        window_counts = np.add.reduceat(slices["windows"], run_starts)[is_candidate]
        run_starts = run_starts[is_candidate]
        row = slices["row"][run_starts]
        start = slices["start"][run_starts]
        end = start + window_counts + self.window - 1
        passage_texts = []
        doc_texts = docs["text"].cast(pa.binary())
        for group_start, group_end in pairwise([*find_run_starts(row), len(row)]):
            symbols = self.alphabet.split(doc_texts[row[group_start]].as_py())
            spans = zip(
                start[group_start:group_end].tolist(),
                end[group_start:group_end].tolist(),
            )
            passage_texts += [
                self.alphabet.join(symbols[low:high]) for low, high in spans
            ]
        return pa.table(
            {
                "doc": docs["doc"].take(row),
                "version": docs["version"].take(row),
                "start": start,
                "anchor": slices["anchor"][run_starts].view(np.int64),
                "lead": slices["lead"][run_starts],
                "suffixes": np.where(statuses[run_starts] == ALIKE, 1, window_counts),
                "text": pa.array(passage_texts, pa.binary()),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes.

    Only the upper 32 bits are compared, and ties resolve to the leftmost index.
    """
    packed_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed_min = np.minimum(packed_min[:-step], packed_min[step:])
        covered += step
    return (packed_min & 0xFFFFFFFF).view(np.int64)
