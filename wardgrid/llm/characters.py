"""Convert texts to arrays of lowercase code points, with a separator for non-word characters."""

import unicodedata

import numpy as np
import pyarrow as pa

from wardgrid.llm.arrays import offsets

WORD_SEPARATOR = 0


def extract_word_characters(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the offsets that delimit each text.

    `categories` lists the first letters of the Unicode categories that count as word characters.
    Every other character becomes `WORD_SEPARATOR`, and one separator is appended to each text.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.int32)
    counts = np.bincount(code_points)
    lowercase_map = np.full(len(counts), WORD_SEPARATOR, np.int32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lowercase_map[code_point] = ord(chr(code_point).lower()[0])
    return lowercase_map[code_points], offsets([len(string) + 1 for string in strings])
