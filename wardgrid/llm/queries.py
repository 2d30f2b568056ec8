"""Queries that run each corpus operator on a full table, replacing long outputs with digests.

Each query takes a Spark session and the folder that contains the tables as `<name>.parquet`.
"""

from hashlib import sha256
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.llm import sentence_pieces
from wardgrid.llm.centroids import assign_clusters, fit_centroids
from wardgrid.llm.chat_trees import build_chat_trees, read_conversations
from wardgrid.llm.exact_duplicates import mark_exact_duplicates
from wardgrid.llm.frames import save, get_tokenizer_path, text_or_empty
from wardgrid.llm.languages import identify_languages, train_languages
from wardgrid.llm.main_text import extract_main_text
from wardgrid.llm.mixing import plan_mix
from wardgrid.llm.near_duplicates import find_near_duplicate_components
from wardgrid.llm.repeats import removed_size
from wardgrid.llm.suffix_arrays import remove_repeated_bytes
from wardgrid.llm.suffix_trees import remove_repeated_words
from wardgrid.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from wardgrid.llm.vector_search import quantise, top_inner_products

Folder = str | PathLike
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CHAT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Weights assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
EMBEDDING_DIMENSIONS = 64


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_texts(spark: SparkSession, folder: Folder) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _sha256(value: Column | str, name: str) -> Column:
    return F.sha2(value, 256).alias(f"{name}_sha256")


def piece_round_trips(spark: SparkSession, folder: Folder) -> DataFrame:
    """Encode each document into SentencePiece tokens and decode it again."""
    return sentence_pieces.round_trip(
        _read_texts(spark, folder), get_tokenizer_path(PIECE_MODEL_FILE)
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>")), "ids"),
        _sha256("decoded", "decoded"),
    )


def exact_copies(spark: SparkSession, folder: Folder) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    docs = _read_texts(spark, folder).select("*", _sha256(text_or_empty(), "text"))
    marked_df = mark_exact_duplicates(docs, keep="largest")
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format messages into chat trees, read them back and return digests of each conversation."""
    vocabulary_path = get_tokenizer_path(CHAT_VOCABULARY_FILE)
    lines = F.transform("turns", lambda t: F.concat_ws("\n", t.role, t.text, F.lit("")))
    return read_conversations(
        build_chat_trees(messages, vocabulary_path), vocabulary_path
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _sha256(F.array_join(lines, ""), "turns"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        _sha256("loss_text", "loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def near_copies(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find near-duplicate components using 3-word shingles and a Jaccard threshold of 0.9."""
    return find_near_duplicate_components(
        _read_texts(spark, folder), words=3, threshold=0.9
    )


def repeated_words(spark: SparkSession, folder: Folder) -> DataFrame:
    """Remove from each document the 13-word sequences that appear in an earlier document."""
    return remove_repeated_words(_read_texts(spark, folder), min_words=13).select(
        "doc_id",
        F.col("size").alias("n_words"),
        removed_size().alias("n_removed"),
        _sha256("kept", "kept"),
    )


def repeated_bytes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Remove from each document the 100-byte substrings that also start earlier in the corpus."""
    return remove_repeated_bytes(_read_texts(spark, folder), min_bytes=100).select(
        "doc_id",
        F.col("size").alias("n_bytes"),
        removed_size().alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        _sha256("kept", "kept"),
    )


def page_texts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    plan_df = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_vectors(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the top 5 matches by inner product, among all vectors, for every 50th vector."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def vector_clusters(spark: SparkSession, folder: Folder) -> DataFrame:
    """Assign each vector to a cluster after 3 iterations of k-means with 16 centroids."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.filter(F.array_size("embedding") == EMBEDDING_DIMENSIONS)
    vectors = save(
        vectors.select("vec_id", quantise("embedding", scale=64).alias("vector"))
    )
    centroids, _, inertias = fit_centroids(
        vectors, EMBEDDING_DIMENSIONS, k=16, rounds=3
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return assign_clusters(vectors, centroids).select(
        *("vec_id", "cluster", "distance"),
        F.get(F.lit(inertias).cast("array<bigint>"), "cluster").alias(
            "cluster_inertia"
        ),
        F.lit(sum(inertias)).cast("bigint").alias("inertia"),
        F.get(F.lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )


def held_out() -> Column:
    """Check whether a document is in the deterministic 20% holdout set used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_toxicity_model(spark: SparkSession, folder: Folder) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return train_toxicity(_read_texts(spark, folder), labels)


def toxicity_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each document for toxicity."""
    return score_toxicity(
        _read_texts(spark, folder), fit_toxicity_model(spark, folder)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict each document's language using models trained on all but the holdout set."""
    model = train_languages(read_table(spark, folder, "documents").filter(~held_out()))
    return identify_languages(_read_texts(spark, folder), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        *("cross_entropy", "rejected"),
    )
