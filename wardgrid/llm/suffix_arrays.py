"""Find repeated byte strings with enhanced suffix arrays (Abouelhoda, Kurtz and Ohlebusch, 2004).

In a suffix array, suffixes with a common prefix form one interval, and these intervals nest like
the nodes of a tree. A single stack-based scan of the longest common prefix (LCP) array visits them
all bottom-up. An interval whose suffixes are not all preceded by the same byte is a maximal repeat
and contains all of its occurrences.

The array is built in independent partitions, since suffixes with a long common prefix have the same
anchor. Suffixes come from candidate passages and stop at the end of their passage. A long repeat is
therefore reported as overlapping segments if its occurrences converge or diverge partway through.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.arrays import to_binary_array, byte_lengths, ranges
from wardgrid.llm.passages import BYTE_ALPHABET, find_candidate_passages
from wardgrid.llm.repeats import (
    MEMBER_SCHEMA,
    Repeat,
    Suffixes,
    format_occurrences,
    expand_occurrences,
    remove_covered_spans,
)
from wardgrid.session import ConfigLimit, task_count

# Approximate size in bytes of the suffixes sorted in one partition of the array.
SUFFIX_ARRAY_BYTES = ConfigLimit("spark.wardgrid.suffixArrayBytes", 8 << 20)
MIN_PARTITION_BYTES = 512 << 10
# Sentinel used when there is no preceding byte, or more than one distinct preceding byte.
LEFT_DIVERSE = -1


def repeated_byte_strings(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return every occurrence of each maximal repeat of at least `min_bytes` UTF-8 bytes.

    The result has `doc_id`, plus a zero-based `start` and a `length` in bytes. Occurrences of the
    same repeat share `length`, `first_doc_id` and `first_start`.
    """
    return format_occurrences(_find_occurrences(docs, min_bytes, every=True))


def remove_repeated_bytes(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller `doc_id`, or at a smaller offset in the same document,
    even if the two overlap. Adds the `size` of each `text` in UTF-8 bytes, the `removed` spans as
    `start` and `end`, and the `kept` bytes, which may end mid-character. Duplicates are detected on
    the original input. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. A null id sorts last.
    """
    occurrences = _find_occurrences(docs, min_bytes, every=False)
    return remove_covered_spans(
        docs, occurrences.filter("struct(doc, version, start) > first"), BYTE_ALPHABET
    )


def _find_occurrences(docs: DataFrame, min_bytes: int, every: bool) -> DataFrame:
    def find_members(partition: pa.Table) -> pa.Table:
        counts = partition["suffixes"].to_numpy()
        row = np.repeat(np.arange(len(partition)), counts)
        offset = ranges(0, counts)
        suffix_array, lcp, prev_bytes, length = _build_enhanced_suffix_array(
            partition["text"], row, offset, min_bytes
        )
        # A suffix of a duplicated passage represents several suffixes that match in full.
        copy_lcp = np.where(
            partition["copies"].to_numpy()[row[suffix_array]] > 1, length, 0
        )
        repeats = find_maximal_intervals(suffix_array, lcp, prev_bytes, copy_lcp)
        return Suffixes(partition, row, offset).members(
            repeats, every, by_document=False
        )

    passages = find_candidate_passages(docs, BYTE_ALPHABET, min_bytes)
    num_tasks = task_count(docs.sparkSession)
    size_expr = F.sum(F.col("suffixes") * 2 * min_bytes + F.octet_length("text"))
    total_bytes = passages.distinct.agg(size_expr).first()[0] or 0
    capacity = min(
        SUFFIX_ARRAY_BYTES.of(docs.sparkSession),
        max(total_bytes // num_tasks, MIN_PARTITION_BYTES),
    )
    num_partitions = total_bytes // capacity + 1
    members = (
        passages.distinct.withColumn(
            "part", F.pmod("anchor", num_partitions).cast("int")
        )
        .repartitionById(min(num_tasks, num_partitions), "part")
        .groupBy("part")
        .applyInArrow(find_members, MEMBER_SCHEMA)
    )
    return expand_occurrences(members, passages)


def _build_enhanced_suffix_array(
    texts: pa.ChunkedArray, row: np.ndarray, offset: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the suffix array and, in its order, the LCP values, preceding bytes and lengths.

    Each LCP value is relative to the previous suffix, or 0 if below `min_bytes`. Different passages
    share fewer than twice `min_bytes` bytes, so suffixes are only compared to that depth.
    """
    depth = 2 * min_bytes
    length = byte_lengths(texts)[row] - offset
    padded = np.array(
        pc.binary_slice(texts, 0, depth).to_pylist(), f"S{min_bytes + depth}"
    )
    byte_matrix = padded.view(np.uint8).reshape(len(padded), -1)
    # Append the length to each key, so a suffix sorts before the same bytes followed by zero bytes.
    length_bytes = length.astype(">u4").view(np.uint8).reshape(-1, 4)
    keys = np.hstack(
        [sliding_window_view(byte_matrix, depth, axis=1)[row, offset], length_bytes]
    )
    sort_keys = to_binary_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
    suffix_array = pc.sort_indices(sort_keys).to_numpy().astype(np.int64)
    keys = keys[suffix_array]
    length = length[suffix_array]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, depth] = True
    lcp = np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(length[1:], length[:-1]))
    )
    prev_bytes = np.where(
        offset > 0, byte_matrix[row, offset - 1].astype(np.int64), LEFT_DIVERSE
    )
    return (
        suffix_array,
        np.where(lcp >= min_bytes, lcp, 0),
        prev_bytes[suffix_array],
        length,
    )


def find_maximal_intervals(
    suffix_array: np.ndarray,
    lcp: np.ndarray,
    prev_bytes: np.ndarray,
    copy_lcp: np.ndarray,
) -> Iterator[Repeat]:
    """Traverse the LCP interval tree bottom-up and yield the left-maximal intervals.

    A range between two zero LCP values is skipped if all its suffixes have the same preceding byte,
    as it contains no such interval. `copy_lcp` is the length a suffix shares with its own copies.
    """
    starts = np.flatnonzero(lcp == 0)
    sizes = np.diff(starts, append=len(suffix_array))
    min_prev = np.minimum.reduceat(prev_bytes, starts)
    max_prev = np.maximum.reduceat(prev_bytes, starts)
    scan_mask = np.repeat((min_prev != max_prev) | (min_prev == LEFT_DIVERSE), sizes)
    suffix_array = suffix_array[scan_mask]
    next_lcp = np.append(lcp[scan_mask][1:], 0)
    # Open intervals, root first, each as [depth, first suffix, preceding byte so far].
    stack = [[0, 0, LEFT_DIVERSE]]
    entries = zip(
        next_lcp.tolist(), prev_bytes[scan_mask].tolist(), copy_lcp[scan_mask].tolist()
    )
    for pos, (depth, prev_byte, copy_depth) in enumerate(entries):
        if prev_byte == LEFT_DIVERSE and copy_depth > max(depth, stack[-1][0]):
            yield suffix_array[pos : pos + 1], copy_depth
        first = pos
        while stack[-1][0] > depth:
            length, first, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else LEFT_DIVERSE
            if prev_byte == LEFT_DIVERSE:
                yield suffix_array[first : pos + 1], length
        if stack[-1][0] < depth:
            stack.append([depth, first, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = LEFT_DIVERSE
