"""Build each document's set of word shingles, ordered by document frequency across the corpus."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.arrays import RollingHash, offsets, ranges, mix64, word_codes
from wardgrid.llm.census import run_key_lookup
from wardgrid.llm.frames import text_version, text_or_empty

# Number of 64-bit words in a shingle set's bitmap.
BITMAP_WORDS = 8


def build_shingle_profiles(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document with its `doc_id`, `version` and shingle set `size`.

    Supports prefix filtering: two sets with a Jaccard similarity of at least `threshold` must share
    a shingle in their prefixes, the rarest few shingles of each. A document whose prefix contains
    only shingles unique to it cannot match any other, so its remaining columns are null. All other
    documents also get:

    - `digest`: a 128-bit hash of the set;
    - `lone`: the number of shingles unique to the document;
    - `prefix`: the non-unique shingles in its prefix, rarest first;
    - `shared`: all non-unique shingles, as ascending 64-bit hashes;
    - `bitmap`: the parity of the shared shingles in each hash bucket. The Hamming distance between
      two bitmaps is a lower bound on the number of shingles in which the sets differ.
    """
    doc_id = F.col("doc_id").cast("bigint")
    keyed = docs.select(
        doc_id, text_version().alias("version"), text_or_empty().alias("text")
    )
    return run_key_lookup(keyed, _ShingleProfiler(shingle_size, threshold))


@dataclass(frozen=True)
class _ShingleProfiler:
    words: int
    threshold: Fraction

    value_type = np.uint32
    result_schema = """
        doc_id bigint, version bigint, size bigint,
        digest binary, lone bigint, prefix array<bigint>, shared binary, bitmap array<bigint>
    """

    def observe(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, tuple]:
        codes, sizes = word_codes(pc.ascii_lower(block["text"].combine_chunks()))
        # A text with at least one word but fewer than the shingle size forms a single shingle.
        counts = np.maximum(sizes - self.words + 1, np.minimum(sizes, 1))
        starts = ranges(offsets(sizes)[:-1], counts)
        ends = starts + np.repeat(np.minimum(sizes, self.words), counts)
        shingles = mix64(RollingHash(codes).between(starts, ends))
        bounds = offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[bounds[:-1][counts > 0]] = True
        shingles = shingles[is_first]
        bounds = offsets(is_first)[bounds]
        return shingles, np.ones(len(shingles), np.uint32), (block, shingles, bounds)

    def merge(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(values, starts, dtype=np.int64)
            .clip(max=2**31)
            .astype(np.uint32)
        )

    def answer(self, doc_counts: np.ndarray) -> np.ndarray:
        """Quantise document frequencies on a log scale where only a frequency of 1 maps to 0."""
        return (8 * np.log2(doc_counts)).astype(np.uint8)

    def conclude(self, state: tuple, frequencies: np.ndarray) -> pa.Table:
        block, shingles, bounds = state
        profiles = [
            self._profile(shingles[start:end], frequencies[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
        int64_list = pa.list_(pa.int64())
        column_types = {"digest": pa.binary(), "lone": pa.int64(), "prefix": int64_list}
        column_types |= {"shared": pa.binary(), "bitmap": int64_list}
        columns = {
            "doc_id": block["doc_id"],
            "version": block["version"],
            "size": np.diff(bounds),
        }
        for name, dtype in column_types.items():
            columns[name] = pa.array([profile.get(name) for profile in profiles], dtype)
        return pa.table(columns)

    def _profile(self, shingles: np.ndarray, frequencies: np.ndarray) -> dict:
        min_overlap = -(
            -len(shingles) * self.threshold.numerator // self.threshold.denominator
        )
        shared_indices = np.flatnonzero(frequencies)
        if len(shared_indices) < max(min_overlap, 1):
            return {}
        shared = shingles[shared_indices]
        frequency_order = np.argsort(frequencies[shared_indices], kind="stable")
        num_bits = 64 * BITMAP_WORDS
        parities = (
            np.bincount((shared % num_bits).astype(np.int64), minlength=num_bits) % 2
        )
        return {
            "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
            "lone": len(shingles) - len(shared),
            "prefix": shared[frequency_order[: len(shared) - min_overlap + 1]].view(
                np.int64
            ),
            "shared": shared.tobytes(),
            "bitmap": np.packbits(parities).view(np.int64),
        }
