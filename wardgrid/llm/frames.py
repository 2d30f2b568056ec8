"""DataFrame helpers shared by the corpus operators."""

import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.functions.columns import alias_columns
from wardgrid.session import new_scratch_path
from wardgrid.sources.reading import MissingInput

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of the shuffle cleanup settings seen when each in-progress save started.
_previous_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_settings_lock = threading.Lock()


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def text_version() -> Column:
    """Return a hash of `text` to distinguish rows with the same `doc_id` but different text."""
    return F.xxhash64(text_or_empty())


def wrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with temporary columns."""
    return rows.select(F.struct("*").alias("row"), *alias_columns(columns))


def unwrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `columns`, replacing any fields with the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in names), *alias_columns(columns)
    )


def unwrap_and_deduplicate(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate on `key` and unwrap the result, keeping all rows with a null key.

    Only rows with a non-null key are shuffled. The row kept for a key is independent of row order.
    """
    # Depending on the partition ID blocks predicate pushdown. Both branches of the union therefore
    # keep the same plan and reuse any upstream shuffle of the texts instead of running it twice.
    rows = rows.select(
        "row", F.when(F.spark_partition_id() >= 0, F.col(key)).alias(key)
    )
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
    deduped = rows.filter(F.isnotnull(key)).groupBy(key).agg(min_hash_row.alias("row"))
    return unwrap_row(
        rows.filter(F.isnull(key)).select("row").union(deduped.select("row"))
    )


def save(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared scratch directory, so they survive executor loss.

    Unlike a checkpoint, the output is compressed and supports column pruning. The lineage is
    truncated, so the upstream shuffle files are cleaned up to free disk space.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Saves can run concurrently. The last one to finish restores the original setting.
    """
    with _cleanup_settings_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_settings_lock:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, _previous_cleanup_settings[spark].pop())


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a size."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "2m")


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR env var."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInput(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)
