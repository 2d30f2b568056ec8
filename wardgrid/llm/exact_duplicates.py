"""Exact deduplication using only Spark's built-in functions."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.frames import (
    unwrap_and_deduplicate,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from wardgrid.operators.joins import join_lookup, measure

KeepStrategy = Literal["smallest", "largest"]
KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def hash_128(content: Column) -> Column:
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    digest: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row, grouping rows with identical `text`.

    Texts are grouped by `digest` and then compared byte for byte, so hash collisions do not affect
    the result. Null text equals the empty string. Each group keeps its smallest or largest
    `doc_id`, and a null ID only if it has no other. Duplicate rows all count towards `group_size`,
    and every row whose `doc_id` equals `keep_id` is marked as `kept`.
    """
    return unwrap_row(
        _with_duplicate_groups(docs, keep, digest),
        keep_id=F.coalesce("keep_id", "doc_id"),
        group_size=F.coalesce("group_size", F.lit(1)),
        kept=_is_kept(),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    digest: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Return exactly one row per distinct text, even if the retained row is itself duplicated."""
    retained_df = _with_duplicate_groups(docs, keep, digest).filter(_is_kept())
    dedup_key = F.when(F.isnotnull("group_size"), F.struct("digest", "own"))
    return unwrap_and_deduplicate(retained_df.withColumn("copied", dedup_key), "copied")


def _is_kept() -> Column:
    return F.isnull("group_size") | F.col("doc_id").eqNullSafe(F.col("keep_id"))


def _with_duplicate_groups(
    docs: DataFrame, keep: KeepStrategy, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return the wrapped rows, with `keep_id` and `group_size` set where the digest is not unique.

    Both aggregations combine map-side, so even a huge duplicate group shuffles one row per task.
    Groups are joined back on the digest, and include their text only if there is a hash collision.
    """
    content = text_or_empty().cast("binary")
    wrapped_df = wrap_row(
        docs, doc_id=F.col("doc_id"), content=content, digest=digest(content)
    )
    duplicate_digests = (
        wrapped_df.groupBy("digest")
        .agg(F.count("*").alias("digests"))
        .filter("digests > 1")
    )
    has_collision = F.col("group_size") < F.col("digests")
    groups = measure(
        join_lookup(wrapped_df.drop("row"), measure(duplicate_digests), ["digest"])
        .groupBy("digest", "digests", "content")
        .agg(
            KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        .select(
            "digest",
            "keep_id",
            "group_size",
            F.when(has_collision, F.col("content")).alias("own"),
        ),
        collisions=F.count("own"),
    )
    joined_df = join_lookup(wrapped_df, groups, ["digest"], "left")
    return (
        joined_df.filter("own IS NULL OR own = content")
        if groups.measured["collisions"]
        else joined_df
    )
