"""Identify source files by Spark's `_metadata` columns, without reading their contents."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A file is considered unchanged as long as all of these fields are unchanged.
FILE_VERSION_KEYS = "file_path", "file_size", "file_modification_time"
FILE_COLUMNS = "file_id bigint, file_path string, file_size bigint, file_modification_time timestamp"
# Sentinel `file_id` for rows that come from a database or a DataFrame.
NO_FILE_ID = 0


def file_id() -> Column:
    """Return a hash that identifies the version of each row's source file."""
    return F.xxhash64(*(f"_metadata.{name}" for name in FILE_VERSION_KEYS)).alias(
        "file_id"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `FILE_COLUMNS` of each file that a scan of `path` would read."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        file_id(), *(f"_metadata.{name}" for name in FILE_VERSION_KEYS)
    )


def file_id_filter(file_ids: Collection[int]) -> Column:
    """Build an IN predicate on `file_id`, which lets Spark prune the source's other files."""
    return F.expr(
        f"file_id IN ({', '.join(f'{value}L' for value in file_ids)})"
        if file_ids
        else "false"
    )
