"""Synthetic texts and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  two  spaces\r\nand a wide\x1cgap ",
    "nul\x00byte ▁marker <s> </s> <unk> <0x41> �",
    "Émile ÉMILE 漢字かな交じり文 🦀🦀 𝔘 é",
]
# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """row content digest size label block key group text_ doc version cut kept copies rank
    count blocks keep_id token_ids toxicity length place _salt a.b""".split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(rows: list, *overwritten_cols: str) -> None:
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in {*CONFLICTING_COLUMNS} - {*overwritten_cols}
    )


def words(rng: random.Random, count: int, kinds: int = 5000) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy in which random words are deleted or replaced with one or two random words."""
    edited = list(original)
    for _ in range(num_edits):
        i = rng.randrange(len(edited))
        edited[i : i + 1] = words(rng, rng.randrange(3))
    return edited


def shingle_set(text: str | None, size: int) -> frozenset[tuple[bytes, ...]]:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - size + 1, bool(tokens)))
    return frozenset(tuple(tokens[i : i + size]) for i in starts)


def make_duplicate_corpus(seed: int) -> list[tuple[int, str | None]]:
    """Generate exact, near and chained duplicates, shared passages, periodic texts and edge cases."""
    rng = random.Random(seed)
    base = words(rng, 120)
    passage = words(rng, 40)
    line = words(rng, 9)
    texts = [base] * 5 + [
        apply_random_edits(rng, base, rng.randrange(1, 7)) for _ in range(40)
    ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    for _ in range(25):
        excerpt = passage[rng.randrange(15) : rng.randrange(20, 41)]
        texts.append(
            words(rng, rng.randrange(20))
            + excerpt
            + words(rng, 8)
            + line
            + words(rng, 12)
        )
    repeated_span = words(rng, 30)
    texts += [repeated_span + words(rng, 3) + repeated_span, ["é", "ß"] * 60]
    texts += [["ha"] * count for count in (90, 13, 12)]
    texts += [words(rng, 150, kinds=2) for _ in range(6)]
    texts += [words(rng, 300)] * 2 + [words(rng, 50) for _ in range(10)]
    documents = [" ".join(text) for text in texts]
    documents += [
        "\n\t".join(base),
        " ".join(base).upper(),
        "\x00" * 130,
        "\x00" * 101,
        "a" * 100,
    ]
    documents += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-50, 500), len(documents)), documents))
