"""Expand the maximal repeats found by a suffix index into occurrences and remove them from text."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardgrid.llm.arrays import offsets
from wardgrid.llm.frames import (
    unwrap_row,
    use_small_arrow_batches,
    text_or_empty,
    wrap_row,
)
from wardgrid.llm.passages import Alphabet, Passages, document_key
from wardgrid.operators.joins import join_lookup, measure

# A repeat as (suffix indices of its members, length).
Repeat = tuple[Sequence[int], int]
# One row per member: its passage and offset, plus the repeat's length and first occurrence.
MEMBER_SCHEMA = """
    passage binary, offset bigint, length bigint,
    first_doc bigint, first_version bigint, first_start bigint
"""
REPEAT_BATCH_SIZE = 512


@dataclass(frozen=True)
class Suffixes:
    """The suffixes indexed by one task, each identified by a `row` of `passages` and an `offset`."""

    passages: pa.Table
    row: np.ndarray
    offset: np.ndarray

    def column(self, name: str) -> np.ndarray:
        return self.passages[name].to_numpy()[self.row]

    def members(
        self, repeats: Iterable[Repeat], every: bool, by_document: bool
    ) -> pa.Table:
        """Return the members of the repeats as a table with MEMBER_SCHEMA.

        Repeats nest, so one suffix can belong to dozens. Unless `every` is set, members whose span
        is already covered by another member are dropped. With `by_document`, a member does not
        count as covering anything in the document where the repeat first occurs.
        """
        doc = self.column("doc")
        version = self.column("version")
        start = self.column("start") + self.offset
        batches = _batch_with_first_members(repeats, np.lexsort([start, version, doc]))
        if every:
            suffix, length, first = np.hstack([np.zeros((3, 0), np.int64), *batches])
        else:
            origin = doc if by_document else np.arange(len(doc))
            suffix, length, first = self._covering(batches, origin)
        return pa.table(
            {
                "passage": self.passages["passage"].take(self.row[suffix]),
                "offset": self.offset[suffix],
                "length": length,
                "first_doc": doc[first],
                "first_version": version[first],
                "first_start": start[first],
            }
        )

    def _covering(
        self, batches: Iterator[np.ndarray], origin: np.ndarray
    ) -> np.ndarray:
        """Select each suffix's longest repeat from another origin, and the longest for its copies."""
        longest = np.zeros((2, len(origin)), np.int64)
        for suffix, length, first in batches:
            is_first = (origin[suffix] == origin[first]).astype(np.int64)
            np.maximum.at(
                longest.ravel(), is_first * len(origin) + suffix, length << 32 | first
            )
        longest[
            1, (self.column("copies") == 1) | (longest[1] >> 32 <= longest[0] >> 32)
        ] = 0
        kind, suffix = np.nonzero(longest)
        length, first = np.divmod(longest[kind, suffix], 1 << 32)
        # Within a passage, a later suffix adds coverage only if it ends after all earlier ones.
        end_key = (kind * len(origin) + self.row[suffix]) << 32 | self.offset[
            suffix
        ] + length
        adds_coverage = end_key > np.maximum.accumulate(np.append(-1, end_key))[:-1]
        return np.stack([suffix, length, first])[:, adds_coverage]


def _batch_with_first_members(
    repeats: Iterable[Repeat], order: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of members with their repeat's length and its first member by `order`."""
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    for batch in batched(repeats, REPEAT_BATCH_SIZE):
        groups, lengths = zip(*batch)
        sizes = [len(group) for group in groups]
        suffix = np.concatenate(groups)
        first = order[np.minimum.reduceat(rank[suffix], offsets(sizes)[:-1])]
        yield np.stack([suffix, np.repeat(lengths, sizes), np.repeat(first, sizes)])


def expand_occurrences(members: DataFrame, passages: Passages) -> DataFrame:
    """Expand each member to one row per occurrence of its passage.

    Returns `doc`, `version`, `start`, `length` and `first`. Neither side of the join is
    pre-partitioned, so adaptive query execution can split a skewed passage with many occurrences.
    """
    first = F.struct(
        *(F.col(f"first_{name}").alias(name) for name in ("doc", "version", "start"))
    )
    start = (F.col("start") + F.col("offset")).alias("start")
    joined = passages.places.join(members.hint("merge"), "passage")
    return joined.select("doc", "version", start, "length", first.alias("first"))


def format_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return occurrences with their document ids. The last three columns identify the repeat."""

    def doc_id(col_name: str) -> Column:
        return F.nullif(F.col(col_name), F.lit(2**63 - 1))

    return occurrences.select(
        doc_id("doc").alias("doc_id"),
        "start",
        "length",
        doc_id("first.doc").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
    )


def remove_covered_spans(
    docs: DataFrame, occurrences: DataFrame, alphabet: Alphabet
) -> DataFrame:
    """Add `size` in symbols, the merged occurrence spans as `removed`, and the rest as `kept`."""

    @F.arrow_udf("size bigint, kept binary")
    def remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
        sizes, kept = [], []
        for text, doc_spans in zip(texts.to_pylist(), removed.to_pylist()):
            symbols = alphabet.split(text)
            bounds = [{"end": 0}, *doc_spans, {"start": len(symbols)}]
            gaps = (
                symbols[left["end"] : right["start"]]
                for left, right in pairwise(bounds)
            )
            sizes.append(len(symbols))
            kept.append(
                alphabet.separator.join(alphabet.join(gap) for gap in gaps if gap)
            )
        columns = [pa.array(sizes, pa.int64()), pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["size", "kept"])

    use_small_arrow_batches(docs.sparkSession)
    spans = measure(_merge_spans(occurrences))
    rows = join_lookup(
        wrap_row(docs, **document_key()), spans, ["doc", "version"], "left"
    )
    removed = F.coalesce("removed", F.array())
    rows = rows.withColumn(
        "cut", remove_spans(text_or_empty("row.text").cast("binary"), removed)
    )
    return unwrap_row(
        rows, size=F.col("cut.size"), removed=removed, kept=F.col("cut.kept")
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent occurrences into one sorted list of spans per document."""
    window = Window.partitionBy("doc", "version").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_span_start = F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    return (
        occurrences.select(
            "doc", "version", "start", (F.col("start") + F.col("length")).alias("end")
        )
        .withColumn("opening", F.when(is_span_start, F.col("start")))
        .withColumn("opening", F.max("opening").over(window))
        .groupBy("doc", "version", F.col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy("doc", "version")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def removed_size() -> Column:
    """Return the total number of symbols in the `removed` spans."""
    return F.aggregate(
        "removed", F.lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )
