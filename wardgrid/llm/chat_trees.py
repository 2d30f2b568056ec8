"""Pack conversations into training sequences that deduplicate shared prefixes.

Conversations with a common prefix form a prefix tree of turns, which is serialized depth-first. A
token may attend to the earlier tokens of its own turn and to the spans of that turn's ancestors,
and its position ID counts along that path. Each token thus has the same context as it would in its
standalone conversation.

The chat template is `<turn>role<text>text</turn>`. Its three control strings are special tokens,
with IDs that follow the vocabulary. Roles and texts are escaped by doubling each backslash and
inserting a backslash after the `<` of any control string.
"""

import base64
import re
from collections.abc import Iterable, Iterator
from itertools import batched, count, pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardgrid.llm.frames import use_small_arrow_batches, text_or_empty
from wardgrid.session import task_count

OPEN, SPEAK, CLOSE = CONTROL_STRINGS = "<turn>", "<text>", "</turn>"
TRAINED_ROLE = "assistant"
# The pre-tokenization regex for byte-level BPE vocabularies in the tiktoken format.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s+"
)
# The regex cannot backtrack through a very long whitespace run, unless the run ends the text.
# A run minus its last character is one pre-token anyway, so splitting there gives the same tokens.
LONG_WHITESPACE_PATTERN = re.compile(r"[^\S\x1c-\x1f]{64,}")
MAX_UNSPLIT_CHARS = 100_000
ROWS_PER_BATCH = 64

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<
        start int, end int, conversations int, ancestors array<struct<start int, end int>>
    >>,
    conversations array<struct<conv_id bigint, last_turn int>>
"""
CONVERSATION_SCHEMA = """
    conv_id bigint, formatted string, turns array<struct<role string, text string>>,
    loss_text string
"""


def build_chat_trees(
    messages: DataFrame,
    ranks_file: str | PathLike,
    max_tokens: int = 8192,
    max_conversations: int = 1024,
) -> DataFrame:
    """Build one row per prefix tree from messages with `conv_id`, `turn`, `role` and `text`.

    Each row has `token_ids`, `position_ids` and a `loss_mask` that selects the assistant's text.
    `turns` holds each turn's token span, its `ancestors` and the number of conversations that share
    it, which can be used as a loss weight. `conversations` holds each conversation's last turn.

    Conversations are range-partitioned and sorted by their turns. This gives depth-first order and
    avoids skew even if they all share one prefix. A tree that would exceed `max_tokens` or
    `max_conversations` continues in a new row, which repeats the shared turns. An oversized
    conversation gets its own row and is never truncated. Split points can differ between runs.

    Messages are ordered by `turn` (nulls last), then by role and text; duplicate rows become
    repeated turns. A null role or text is treated as empty, rows with a null `conv_id` form one
    conversation, and other columns are ignored. `ranks_file` is a byte-level vocabulary in the
    tiktoken format. For any text length, the IDs match tokenizing the whole escaped text at once.
    """
    ranks = _broadcast_vocabulary(messages, ranks_file)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        template = ChatTemplate(ranks.value)
        tree = ChatTree()
        for batch in batches:
            for row in batch.to_pylist():
                turns = [(turn["role"], turn["text"]) for turn in row["turns"]]
                prefix_len = tree.shared_turns(turns)
                encoded = [template.encode(*turn) for turn in turns[prefix_len:]]
                token_count = len(tree.token_ids) + sum(len(ids) for ids, _ in encoded)
                is_full = (
                    len(tree.conversations) >= max_conversations
                    or encoded
                    and token_count > max_tokens
                )
                if tree.conversations and (is_full or not prefix_len):
                    yield tree.row()
                    tree = ChatTree()
                    encoded[:0] = [
                        template.encode(*turn) for turn in turns[:prefix_len]
                    ]
                tree.add(row["conv_id"], turns, encoded)
        if tree.conversations:
            yield tree.row()

    sort_cols = [
        F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.text)),
        "conv_id",
    ]
    sorted_df = (
        messages.groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
        .agg(_collect_sorted_turns().alias("turns"))
        .repartitionByRange(task_count(messages.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    schema = StructType.fromDDL(TREE_SCHEMA)
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(build_trees(batches), schema), schema
    )


def read_conversations(trees: DataFrame, ranks_file: str | PathLike) -> DataFrame:
    """Reconstruct each conversation from its last turn's path, using only tokens, spans and mask.

    Returns `conv_id`, the `formatted` text, its parsed `turns`, and the unescaped `loss_text`.
    """
    ranks = _broadcast_vocabulary(trees, ranks_file)

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        template = ChatTemplate(ranks.value)
        for batch in batches:
            for ids, mask, turns, conversations in zip(*batch.columns):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                for conversation in conversations.as_py():
                    last_turn = turns[conversation["last_turn"]].as_py()
                    spans = [*last_turn["ancestors"], last_turn]
                    indices = np.concatenate(
                        [np.arange(s["start"], s["end"]) for s in spans]
                    )
                    yield conversation | template.decode(ids[indices], mask[indices])

    schema = StructType.fromDDL(CONVERSATION_SCHEMA)
    input_df = trees.select("token_ids", "loss_mask", "turns", "conversations")
    return input_df.mapInArrow(
        lambda batches: _to_record_batches(decode_trees(batches), schema), schema
    )


def _broadcast_vocabulary(df: DataFrame, ranks_file: str | PathLike) -> Broadcast:
    use_small_arrow_batches(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())


def _collect_sorted_turns() -> Column:
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    turn = F.struct(F.isnull("turn").alias("last"), "turn", role, text)
    return F.sort_array(F.collect_list(turn))


def _to_record_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    for batch_rows in batched(rows, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\")
    for control in CONTROL_STRINGS:
        text = text.replace(control, f"<\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


class ChatTemplate:
    """Encodes turns as token IDs and decodes them back."""

    def __init__(self, ranks_bytes: bytes) -> None:
        lines = map(bytes.split, ranks_bytes.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._controls = dict(zip(CONTROL_STRINGS, count(max(ranks.values()) + 1)))
        self._tokenizer = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._controls,
        )

    def _ids(self, text: str) -> list[int]:
        text = escape(text)
        whitespace_runs = (
            LONG_WHITESPACE_PATTERN.finditer(text)
            if len(text) > MAX_UNSPLIT_CHARS
            else ()
        )
        split_points = [
            run.end() - 1 for run in whitespace_runs if run.end() < len(text)
        ]
        ids = []
        for start, end in pairwise([0, *split_points, len(text)]):
            ids += self._tokenizer.encode_ordinary(text[start:end])
        return ids

    def encode(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Return a turn's token IDs and loss mask."""
        header = [self._controls[OPEN], *self._ids(role), self._controls[SPEAK]]
        body = self._ids(text)
        mask = [False] * len(header) + [role == TRAINED_ROLE] * len(body) + [False]
        return [*header, *body, self._controls[CLOSE]], mask

    def decode(self, ids: np.ndarray, mask: np.ndarray) -> dict:
        formatted = self._tokenizer.decode(ids.tolist())
        turns = re.findall(f"{OPEN}(.*?){SPEAK}(.*?){CLOSE}", formatted, re.DOTALL)
        return {
            "formatted": formatted,
            "turns": [
                {"role": unescape(role), "text": unescape(text)} for role, text in turns
            ],
            "loss_text": unescape(self._tokenizer.decode(ids[mask].tolist())),
        }


class ChatTree:
    """A prefix tree built in depth-first order. Only the latest conversation's path can branch."""

    def __init__(self) -> None:
        self.token_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.turns, self.conversations = [], []
        self._path: list[tuple[tuple[str, str], int]] = []

    def shared_turns(self, turns: list[tuple[str, str]]) -> int:
        matches = [turn == path_turn for turn, (path_turn, _) in zip(turns, self._path)]
        return [*matches, False].index(False)

    def add(
        self, conv_id: int, turns: list[tuple[str, str]], encoded: list[tuple]
    ) -> None:
        """Add a conversation. `encoded` holds only its new turns, those after the shared prefix."""
        prefix_len = len(turns) - len(encoded)
        del self._path[prefix_len:]
        for turn, (ids, mask) in zip(turns[prefix_len:], encoded):
            ancestors = self._visible()
            position = sum(s["end"] - s["start"] for s in ancestors)
            start = len(self.token_ids)
            self.token_ids += ids
            self.loss_mask += mask
            self.position_ids += range(position, position + len(ids))
            self._path.append((turn, len(self.turns)))
            span = {"start": start, "end": start + len(ids)}
            self.turns.append(span | {"conversations": 0, "ancestors": ancestors})
        for _, turn_index in self._path:
            self.turns[turn_index]["conversations"] += 1
        self.conversations.append({"conv_id": conv_id, "last_turn": self._path[-1][1]})

    def _visible(self) -> list[dict]:
        """Return the token spans of the current path, with adjacent spans merged."""
        if not self._path:
            return []
        parent = self.turns[self._path[-1][1]]
        spans = list(parent["ancestors"])
        start = parent["start"]
        if spans and spans[-1]["end"] == start:
            start = spans.pop()["start"]
        return [*spans, {"start": start, "end": parent["end"]}]

    def row(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }
