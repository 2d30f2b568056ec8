"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

A text starts as single characters. The merge candidates are the adjacent pairs that form a piece.
The highest-scoring pair is merged (leftmost on ties), which creates new candidates with its
neighbours. Pieces never cross word boundaries, so each task caches the token ids of each word.

The sentencepiece library loads the model file and normalises text. It is also the reference
implementation that results are validated against.
"""

import heapq
import re
from collections.abc import Iterator
from itertools import groupby, repeat
from os import PathLike
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardgrid.llm.arrays import to_binary_array, offsets, ranges
from wardgrid.llm.frames import (
    unwrap_row,
    use_small_arrow_batches,
    text_or_empty,
    wrap_row,
)

SPACE = "▁"
# Words up to this many characters use the vectorised merge; longer ones use a heap.
SHORT_WORD_LENGTH = 64
# Sentinel for a symbol that was merged into its left neighbour.
MERGED = -1
# Maximum total number of token ids in an encoder's word cache. The cache is cleared when exceeded.
REMEMBERED_IDS = 2 << 20


class LibraryMismatch(ValueError):
    """Raised when a result differs from the sentencepiece library's, e.g. for a non-BPE model."""


def encode(
    docs: DataFrame, model_file: str | PathLike, check: bool = True
) -> DataFrame:
    """Add `token_ids` for each full `text`, without BOS or EOS ids. Does not shuffle.

    Null or empty text yields no ids, and duplicate rows get the same ids. With `check`, every text
    is also encoded by the library and any mismatch fails the job; this triples the work.
    """
    model = _broadcast_model(docs, model_file)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(SentencePieceProcessor(model_proto=model.value))
        for texts in batches:
            yield _encode_batch(encoder, texts, check)

    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(
    rows: DataFrame, model_file: str | PathLike, check: bool = True
) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Null lists count as empty; null ids are skipped.

    As in the library, control ids produce no text and each invalid UTF-8 byte becomes U+FFFD.
    """
    model = _broadcast_model(rows, model_file)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(SentencePieceProcessor(model_proto=model.value))
        for ids in batches:
            yield _decode_batch(decoder, ids, check)

    return rows.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame, model_file: str | PathLike, check: bool = True
) -> DataFrame:
    """Add the columns of `encode` followed by `decode`, using a single Python UDF pass."""
    model = _broadcast_model(docs, model_file)

    @F.arrow_udf("struct<ids array<int>, text string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        encoder = Encoder(processor)
        decoder = Decoder(processor)
        for texts in batches:
            ids = _encode_batch(encoder, texts, check)
            yield pa.StructArray.from_arrays(
                [ids, _decode_batch(decoder, ids, check)], ["ids", "text"]
            )

    wrapped = wrap_row(docs, both=round_trip_udf(text_or_empty()))
    return unwrap_row(wrapped, token_ids=F.col("both.ids"), decoded=F.col("both.text"))


def _broadcast_model(rows: DataFrame, model_file: str | PathLike) -> Broadcast:
    """Broadcast the model to the executors, so only the driver needs the file."""
    use_small_arrow_batches(rows.sparkSession)
    return rows.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


def _encode_batch(encoder: "Encoder", batch: pa.Array, check: bool) -> pa.ListArray:
    texts = batch.to_pylist()
    ids = encoder.encode(texts)
    if check:
        expected = encoder.library.encode(texts, num_threads=1, out_type="numpy")
        _require_equal(ids, pa.array(expected, ids.type))
    return ids


def _decode_batch(decoder: "Decoder", batch: pa.ListArray, check: bool) -> pa.Array:
    id_lists = [
        (row.values or batch.values[:0]).drop_null().to_numpy() for row in batch
    ]
    texts = pa.array(map(decoder.decode, id_lists), pa.string())
    if check:
        expected = [decoder.library.decode(ids) if len(ids) else "" for ids in id_lists]
        _require_equal(texts, pa.array(expected, pa.string()))
    return texts


def _require_equal(found: pa.Array, expected: pa.Array) -> None:
    if not found.equals(expected):
        actual, reference = next(
            pair for pair in zip(found, expected) if pair[0] != pair[1]
        )
        raise LibraryMismatch(
            f"Got {actual!s:.200} where the library gives {reference!s:.200}"
        )


class Encoder:
    """BPE encoder backed by a merge table. The id `none` (the vocabulary size) means no piece."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self.library = processor
        self.none = processor.vocab_size()
        ids = list(range(self.none))
        special_flags = zip(
            processor.is_control(ids), processor.is_unknown(ids), processor.is_byte(ids)
        )
        vocab = zip(processor.id_to_piece(ids), ids, special_flags)
        pieces = {piece: piece_id for piece, piece_id, flags in vocab if not any(flags)}
        merges = {
            pieces[piece[:split]] << 32 | pieces[piece[split:]]: piece_id
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self._merges = merges
        self._pairs = pd.Index(list(merges))
        self._products = np.array([*merges.values(), self.none])
        # Equal scores get equal ranks, so ties are broken by position.
        self._ranks = np.unique(
            -np.append(processor.get_score(ids), -np.inf), return_inverse=True
        )[1]
        self._characters = np.full(0x110000, self.none, np.int32)
        for piece in filter(lambda piece: len(piece) == 1, pieces):
            self._characters[ord(piece)] = pieces[piece]
        self._bytes = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: list[str]) -> pa.ListArray:
        normalised = [self.library.normalize(text).encode() for text in texts]
        text_bounds = offsets([len(text) for text in normalised])
        # SPACE is three bytes in UTF-8. Pad the buffer so every position can look that far ahead.
        buffer = np.frombuffer(b"".join([*normalised, bytes(3)]), np.uint8)
        space = SPACE.encode()
        is_space = (
            (buffer[:-2] == space[0])
            & (buffer[1:-1] == space[1])
            & (buffer[2:] == space[2])
        )
        is_word_start = is_space & ~np.roll(is_space, 3)
        is_word_start[text_bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        ids = self._recall(to_binary_array(buffer, word_bounds).view(pa.string()))
        id_bounds = pc.take(ids.offsets, np.searchsorted(word_bounds, text_bounds))
        return pa.ListArray.from_arrays(id_bounds, ids.values)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only distinct words that are not cached."""
        if len(self._known_ids.values) > REMEMBERED_IDS:
            self._forget()
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._known.get, distinct, repeat(-1)), np.int64, len(distinct)
        )
        uncached = distinct[slots < 0].tolist()
        new_slots = slots[slots < 0] = len(self._known) + np.arange(len(uncached))
        self._known.update(zip(uncached, new_slots.tolist()))
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(uncached)]
        )
        return self._known_ids.take(slots).take(dict_encoded.indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        bounds = offsets(sizes)
        symbols = self._characters[code_points].astype(np.int64)
        is_short = sizes <= SHORT_WORD_LENGTH
        self._merge_side_by_side(symbols, bounds[:-1][is_short], sizes[is_short])
        for word_idx in np.flatnonzero(~is_short):
            span = slice(bounds[word_idx], bounds[word_idx + 1])
            symbols[span] = self._merge_by_heap(symbols[span].tolist())
        # Byte fallback: out-of-vocabulary characters are encoded as their UTF-8 bytes.
        is_unknown = symbols == self.none
        fallback_bytes = [
            chr(code_point).encode() for code_point in code_points[is_unknown].tolist()
        ]
        counts = (symbols != MERGED).astype(np.int64)
        counts[is_unknown] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(symbols, counts).astype(np.int32)
        ids[ids == self.none] = self._bytes[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return pa.ListArray.from_arrays(offsets(counts)[bounds], ids)

    def _product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._products[self._pairs.get_indexer(left << 32 | right)]

    def _merge_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge the best pair of every word in each vectorised pass, until no candidates remain.

        `active` indexes the symbols of unfinished words, and `candidates` holds the piece that each
        symbol forms with the next one.
        """
        active = ranges(starts, sizes)
        candidates = self._product(symbols[active], np.roll(symbols[active], -1))
        candidates[offsets(sizes)[1:] - 1] = self.none
        while len(sizes):
            bounds = offsets(sizes)
            priority = self._ranks[candidates] << 32 | np.arange(len(candidates))
            best = np.minimum.reduceat(priority, bounds[:-1]) & 0xFFFFFFFF
            can_merge = candidates[best] != self.none
            pos = best[can_merge]
            symbols[active[pos]], symbols[active[pos + 1]] = candidates[pos], MERGED
            candidates[pos] = self.none
            with_next = pos[pos + 2 < bounds[1:][can_merge]]
            with_prev = pos[pos > bounds[:-1][can_merge]]
            candidates[with_next] = self._product(
                symbols[active[with_next]], symbols[active[with_next + 2]]
            )
            candidates[with_prev - 1] = self._product(
                symbols[active[with_prev - 1]], symbols[active[with_prev]]
            )
            keep_mask = np.repeat(can_merge, sizes)
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            candidates = candidates[keep_mask]
            sizes = sizes[can_merge] - 1

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one long word using a heap. Stale heap entries are skipped."""
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap: list[tuple[int, int, int]] = []

        def lookup_merge(pos: int) -> int | None:
            if pos >= 0 and symbols[pos] != MERGED and next_pos[pos] < size:
                return self._merges.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            return None

        def push_candidate(pos: int) -> None:
            if (piece_id := lookup_merge(pos)) is not None:
                heapq.heappush(heap, (self._ranks.item(piece_id), pos, piece_id))

        for pos in range(size):
            push_candidate(pos)
        while heap:
            _, pos, piece_id = heapq.heappop(heap)
            if lookup_merge(pos) == piece_id:
                symbols[pos], symbols[next_pos[pos]] = piece_id, MERGED
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols


class Decoder:
    """Decoder backed by a lookup table from token id to bytes."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self.library = processor
        ids = list(range(processor.vocab_size()))
        self._control = np.array(processor.is_control(ids))
        self._surfaces = np.array([self._surface(piece_id) for piece_id in ids], object)
        self._added_space = processor.normalize("a").startswith(SPACE)

    def _surface(self, piece_id: int) -> bytes:
        piece = self.library.id_to_piece(piece_id)
        if self.library.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        text = (
            self.library.decode([piece_id])
            if self.library.is_unknown(piece_id)
            else piece
        )
        return text.replace(SPACE, " ").encode()

    def decode(self, ids: np.ndarray) -> str:
        runs = [ids] if len(ids) else []
        if self._control[ids].any():
            runs = [
                list(run)
                for is_control, run in groupby(ids, self._control.item)
                if not is_control
            ]
        text = "".join(
            _decode_utf8(b"".join(self._surfaces[run].tolist())) for run in runs
        )
        has_leading_space = bool(runs) and self.library.id_to_piece(
            int(runs[0][0])
        ).startswith(SPACE)
        return text[1:] if has_leading_space and self._added_space else text


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))
