"""NumPy and Arrow helpers for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd base of the polynomial hash, and its inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `values` between consecutive `bounds`."""
    byte_offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def binary_to_numpy(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> np.ndarray:
    """Concatenate the values of a binary column and interpret the bytes as `dtype`."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(column).to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects all 64 output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    return drop_empty_strings(pc.ascii_split_whitespace(texts))


def drop_empty_strings(lists: pa.ListArray) -> pa.ListArray:
    """Remove the empty strings from each list."""
    strings = lists.flatten()
    is_non_empty = byte_lengths(strings) > 0
    bounds = offsets(is_non_empty)[offsets(lists.value_lengths().to_numpy())]
    return pa.ListArray.from_arrays(bounds, strings.filter(is_non_empty))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes for all texts, and the word count of each text."""
    words = split_words(texts)
    word_counts = words.value_lengths().to_numpy().astype(np.int64)
    return hash_strings(words.values.dictionary_encode()), word_counts


def hash_strings(strings: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    hashes = map(
        xxhash.xxh3_64_intdigest, strings.dictionary.view(pa.binary()).to_pylist()
    )
    return np.fromiter(hashes, np.uint64)[strings.indices.to_numpy()]


class RollingHash:
    """Polynomial hash of any slice of a sequence of random 64-bit codes, in constant time."""

    def __init__(self, codes: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(codes), HASH_BASE, np.uint64))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers, out=self._sums[1:])
        self._inverses = np.cumprod(
            np.full(len(codes) + 1, INVERSE_HASH_BASE, np.uint64)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of the given length."""
        return self.between(slice(None, -length), slice(length, None))
