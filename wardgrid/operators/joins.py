"""Joins that handle key skew on the left side."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from wardgrid.functions.columns import any_of
from wardgrid.operators.staging import stage_with_metrics
from wardgrid.session import MAX_BROADCAST_BYTES, task_count

# Hot keys are salted into buckets of at most the average rows per task divided by this value.
SALT_BUCKETS_PER_TASK = 4
# Approximate maximum size of one task's hash table in a shuffle hash join, in bytes.
HASHED_BYTES = 32 << 20


@dataclass(frozen=True)
class Lookup:
    """A staged DataFrame, its size in bytes, and the metrics (`measured`) collected while staging."""

    rows: DataFrame
    size: int
    measured: Mapping[str, Any]


def measure(rows: DataFrame, label: str | None = None, **aggregates: Column) -> Lookup:
    """Stage the right side of a join and measure its size, which can exceed planner estimates."""
    staged, metrics = stage_with_metrics(
        rows, label, size=_estimate_size_bytes(rows), **aggregates
    )
    return Lookup(staged, metrics["size"], metrics)


def _estimate_size_bytes(rows: DataFrame) -> Column:
    row_bytes = " + ".join(
        _bytes(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return F.expr(f"coalesce(sum(8L + {row_bytes}), 0)")


def _bytes(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates the in-memory size of a value in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            ["16", *(_bytes(f"{value}.`{f.name}`", f.dataType) for f in kind)]
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"24 + 8 * coalesce(array_size({value}), 0)"
    if isinstance(kind, ArrayType):
        item_bytes = _bytes("item", kind.elementType)
        return f"24 + coalesce(aggregate({value}, 0L, (total, item) -> total + {item_bytes}), 0)"
    if isinstance(kind, MapType):
        key_bytes = _bytes(f"map_keys({value})", ArrayType(kind.keyType))
        return (
            f"{key_bytes} + {_bytes(f'map_values({value})', ArrayType(kind.valueType))}"
        )
    return "8"


def join_lookup(
    rows: DataFrame, lookup: DataFrame | Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `lookup`, which has few rows per key, onto `rows`, which may be arbitrarily skewed.

    A lookup with a small measured size is broadcast to avoid shuffling `rows`. A larger one is
    shuffled, with the hot keys of `rows` salted. `how` is inner, left, left_semi or left_anti.

    Measuring costs a checkpoint, and salting costs a second pass over `rows`. Prefer a plain join
    when no key can have many rows, such as a cell in a table with one row per cell and hour.
    """
    if not isinstance(lookup, Lookup):
        lookup = measure(lookup)
    if lookup.size <= MAX_BROADCAST_BYTES.of(rows.sparkSession):
        return rows.join(F.broadcast(lookup.rows), list(keys), how)
    return _salted_join(rows, lookup, list(keys), how)


def prepare_hash_join(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare the right side of a join without hot keys for a hash join, so neither side is sorted.

    It is broadcast if small, and otherwise repartitioned so that each partition fits in a task's
    hash table. `rows` is evaluated twice, so stage it first unless it is cheap to compute.
    """
    spark = rows.sparkSession
    ((size_bytes,),) = rows.agg(_estimate_size_bytes(rows)).collect()
    if size_bytes <= MAX_BROADCAST_BYTES.of(spark):
        return F.broadcast(rows)
    num_partitions = max(task_count(spark), math.ceil(size_bytes / HASHED_BYTES))
    return rows.repartition(num_partitions, *keys).hint("shuffle_hash")


def _salted_join(
    rows: DataFrame, lookup: Lookup, keys: list[str], how: str
) -> DataFrame:
    """Join by salting the hottest keys and replicating their lookup rows to each salt bucket.

    No key outside the top n can hold more than 1/n of the rows, so the broadcast list of hot keys
    only grows with the cluster's parallelism. The salt is a hash of the row's content and partition
    id. This spreads both a key concentrated in one partition and exact duplicates across many, and
    it is deterministic across task retries.

    The partition count is derived from the lookup's size, so that each partition fits in a task's
    hash table. `rows` is the streamed side of the join and is neither sorted nor spilled.
    """
    num_buckets = SALT_BUCKETS_PER_TASK * task_count(rows.sparkSession)
    top_key_counts, metrics = stage_with_metrics(
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .orderBy(F.desc("_rows"))
        .limit(num_buckets),
        total=F.sum("_rows"),
    )
    salt_count = F.ceil(F.col("_rows") * num_buckets / (metrics["total"] or 1))
    hot_keys = F.broadcast(top_key_counts.select(*keys, salt_count.alias("_salts")))
    key_salt_count = F.coalesce("_salts", F.lit(1))
    # Rows with a null join key never match, so they can go to any partition.
    row_salt_count = F.when(
        any_of(F.isnull(key) for key in keys), num_buckets
    ).otherwise(key_salt_count)
    hashable_cols = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), row_salt_count)
    salt = F.when(row_salt_count > 1, salt).otherwise(0)
    salted_df = rows.join(hot_keys, keys, "left").withColumn("_salt", salt)
    replicated_lookup = lookup.rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), key_salt_count - 1))
    )
    num_partitions = max(
        task_count(rows.sparkSession), math.ceil(lookup.size / HASHED_BYTES)
    )
    build_side = (
        replicated_lookup.drop("_salts")
        .repartition(num_partitions, *keys, "_salt")
        .hint("shuffle_hash")
    )
    return (
        salted_df.drop("_salts").join(build_side, [*keys, "_salt"], how).drop("_salt")
    )
