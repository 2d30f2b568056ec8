"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is written to shared storage as Parquet and read back by the next stage, so losing an
executor never triggers recomputation of an earlier stage.

Every stage handles texts of any length without truncation, returns empty output for empty input,
and passes extra columns through regardless of name. Deduplication prefers rows with non-null ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.llm import sentence_pieces
from wardgrid.llm.exact_duplicates import drop_exact_duplicates
from wardgrid.llm.frames import save, get_tokenizer_path
from wardgrid.llm.mixing import mix_sources
from wardgrid.llm.near_duplicates import drop_near_duplicates
from wardgrid.llm.queries import (
    PIECE_MODEL_FILE,
    SOURCE_WEIGHTS,
    read_table,
    fit_toxicity_model,
)
from wardgrid.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5, training on the labelled data in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group, and all texts with no words."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so that every source, including null, matches its weight."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, overwriting any columns with those names.

    Null and empty texts produce no token ids. Duplicate rows are preserved.
    """
    encoded = sentence_pieces.encode(docs, get_tokenizer_path(PIECE_MODEL_FILE))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("ngram_jaccard_join", without_near_copies),
    ("source_mixing", mixed),
    ("sentencepiece", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
