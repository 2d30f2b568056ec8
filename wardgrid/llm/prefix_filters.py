"""Building blocks for an exact Jaccard join over groups of equal prefixes (Bouros et al., 2012).

Identical shingle sets are deduplicated into one node. Nodes with the same size and prefix form a
group; shingles unique to one document are treated as interchangeable, since they match nothing.
Pairs of groups that share a prefix shingle are pruned by size, positional and bitmap filters. Only
then are they expanded into member pairs, whose sets are compared.

To handle skew, large groups are split into parts, parts that share a shingle are split into tiles,
and parts with many candidates are replicated. This keeps the comparisons for a frequent prefix,
shingle or candidate from landing in a single task.

The filters expect the two sides of a pair to be aliased as `a` and `b`.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.frames import save, use_small_arrow_batches
from wardgrid.llm.shingles import BITMAP_WORDS, build_shingle_profiles
from wardgrid.operators.joins import join_lookup, measure
from wardgrid.session import ConfigLimit, task_count

GROUP_COLUMNS = ("group", "size", "lone", "prefix")
# One column per bitmap word keeps the generated code for the filters small and fast.
BITMAP_COLUMNS = tuple(f"bits_{i}" for i in range(BITMAP_WORDS))
# Approximate number of nodes per part, and of parts along each side of a tile.
TILE_SIDE = ConfigLimit("spark.wardgrid.tileSide", 256)
# Two parts are compared only if they match on these columns.
JOIN_KEYS = ("shingle", "band", "smaller_seeks")


def profile_documents(
    docs: DataFrame, words: int, threshold: float
) -> tuple[DataFrame, DataFrame, Fraction]:
    """Return the materialized document profiles and nodes, and the threshold as an exact ratio."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"Cannot compare shingles of {words} words at a threshold of {threshold}"
        )
    use_small_arrow_batches(docs.sparkSession)
    ratio = Fraction(threshold).limit_denominator()
    profiles = save(build_shingle_profiles(docs, words, ratio))
    return profiles, save(_build_nodes(profiles)), ratio


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Return the distinct sets that may have a match, each with a random `ticket` in [0, 1)."""
    set_columns = ("size", "lone", "prefix", "shared", "bitmap")
    return (
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("least_id"),
            *(F.first(name).alias(name) for name in set_columns),
        )
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("group", F.xxhash64("size", "lone", "prefix"))
        .withColumn("ticket", F.shiftrightunsigned(F.xxhash64("digest"), 11) / 2.0**53)
        .withColumns(
            {name: F.get("bitmap", i) for i, name in enumerate(BITMAP_COLUMNS)}
        )
        .drop("bitmap")
    )


def assign_subgroups(nodes: DataFrame) -> DataFrame:
    """Assign each node to a subgroup (`piece`) of its group and drop its shingle set."""
    subgroup_counts = nodes.groupBy("group").agg(
        _pieces(nodes, F.count("*")).alias("pieces")
    )
    joined_df = join_lookup(
        nodes.drop("shared"), subgroup_counts.filter("pieces > 1"), ["group"], "left"
    )
    return joined_df.withColumn(
        "piece", F.xxhash64("group", F.floor(F.expr("ticket * pieces")))
    )


def _pieces(rows: DataFrame, count: Column) -> Column:
    return F.ceil(count / TILE_SIDE.of(rows.sparkSession))


def aggregate_parts(members: DataFrame) -> DataFrame:
    """Return one row per `part`, with the bitwise AND and OR of its members' bitmaps.

    All members of a part must be in the same subgroup and have the same `label`.
    """
    return members.groupBy(*GROUP_COLUMNS, "part", "label").agg(
        F.count("*").alias("members"),
        F.min("ticket").alias("ticket"),
        *(F.bit_and(name).alias(f"all_{name}") for name in BITMAP_COLUMNS),
        *(F.bit_or(name).alias(f"any_{name}") for name in BITMAP_COLUMNS),
    )


def build_postings(groups: DataFrame) -> DataFrame:
    """Return one row per prefix `shingle`, with the `previous` one and remaining set size, `rest`."""
    return (
        groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
        .withColumn("previous", F.get("prefix", F.col("place") - 1))
        .withColumn("rest", F.col("size") - F.col("lone") - F.col("place"))
        .drop("prefix", "place")
    )


def find_candidate_part_pairs(postings: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the pairs of parts with different labels that pass the filters.

    At least one part must be probing (`seeks`). `a_part` is a probing part, and `share` is the
    maximum over the postings on which the pair matched.
    """
    diff_exprs = [
        f"(a.all_{n} & ~b.any_{n}) | (b.all_{n} & ~a.any_{n})" for n in BITMAP_COLUMNS
    ]
    # Skip postings with the same previous shingle, since they were already paired on that shingle.
    is_new_pair = F.expr("""
        (a.size < b.size OR a.size = b.size AND a.part < b.part)
        AND a.label != b.label AND (a.previous = b.previous) IS NOT TRUE
    """)
    return (
        _tiled_join(*_build_join_sides(postings, ratio))
        .filter(
            is_new_pair
            & passes_positional_filter(ratio)
            & _passes_bitmap_filter(diff_exprs, ratio)
        )
        .groupBy(
            F.expr("if(a.seeks, a.part, b.part)"), F.expr("if(a.seeks, b.part, a.part)")
        )
        .agg(F.max("a.share"))
        .toDF("a_part", "b_part", "share")
    )


def _build_join_sides(
    postings: DataFrame, ratio: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the postings as the smaller-set and larger-set sides of the join, with `JOIN_KEYS`.

    The later a shingle appears in a prefix, the smaller a match must be if it shares no earlier
    shingle. The smaller side therefore needs only about half of its prefix, and the larger side
    only a few size bands.
    """
    numerator, denominator = ratio.as_integer_ratio()
    min_size = F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    max_size = F.expr(
        f"least(size, rest * {numerator + denominator} div {numerator} - size)"
    )

    def size_band(size: Column) -> Column:
        return F.floor(F.log(max(denominator / numerator, 1.01), size))

    smaller = postings.filter(max_size == F.col("size")).withColumn(
        "band", size_band(F.col("size"))
    )
    larger = postings.withColumn(
        "band", F.explode(F.sequence(size_band(min_size), size_band(max_size)))
    )
    probe_flags = F.explode(F.expr("if(seeks, array(true, false), array(true))"))
    return (
        smaller.withColumn("smaller_seeks", F.col("seeks")),
        larger.withColumn("smaller_seeks", probe_flags),
    )


def _tiled_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join on `JOIN_KEYS`, salting skewed keys so that each pair of buckets is joined separately."""
    keys_by_side = a.select(*JOIN_KEYS, F.lit("a").alias("side")).union(
        b.select(*JOIN_KEYS, F.lit("b"))
    )
    bucket_counts = (
        _pieces(a, F.count_if(F.col("side") == side)).alias(f"{side}_pieces")
        for side in "ab"
    )
    skewed_keys = measure(
        keys_by_side.groupBy(*JOIN_KEYS)
        .agg(*bucket_counts)
        .filter("a_pieces > 1 OR b_pieces > 1")
    )
    tile_keys = [*JOIN_KEYS, "a_piece", "b_piece"]

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            join_lookup(rows, skewed_keys, JOIN_KEYS, "left")
            .fillna(1, ["a_pieces", "b_pieces"])
            .filter(f"{other_side}_pieces > 0")
            .withColumn(f"{side}_piece", F.pmod(F.xxhash64("part"), f"{side}_pieces"))
            .withColumn(
                f"{other_side}_piece",
                F.explode(F.expr(f"sequence(0, {other_side}_pieces - 1)")),
            )
            .repartition(task_count(rows.sparkSession), *tile_keys)
            .alias(side)
        )

    return assign_tiles(a, "a", "b").join(
        assign_tiles(b, "b", "a").hint("merge"), tile_keys
    )


def find_candidate_member_pairs(
    pairs: DataFrame, members: DataFrame, ratio: Fraction
) -> DataFrame:
    """Expand part pairs, including self-pairs, into the node pairs that pass the bitmap filter.

    From `a_part`, only nodes whose `ticket` is below the pair's `share` are included.
    """
    member_pairs = _join_members(save(pairs), members)
    is_selected = F.expr("a.ticket < share AND (a_part != b_part OR a.node < b.node)")
    passes_filter = _passes_bitmap_filter(
        [f"a.{name} ^ b.{name}" for name in BITMAP_COLUMNS], ratio
    )
    return member_pairs.filter(is_selected & passes_filter).select(
        "a.node", F.col("b.node").alias("other")
    )


def _join_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Join the members of both parts, replicating a part about once per `TILE_SIDE` pairs."""
    endpoints = pairs.select(F.explode(F.array("a_part", "b_part")).alias("part"))
    replica_counts = endpoints.groupBy("part").agg(
        _pieces(pairs, F.count("*")).alias("copies")
    )
    skewed_parts = measure(replica_counts.filter("copies > 1"))
    salted_keys = ["part", "copy"]

    def with_replica_count(rows: DataFrame) -> DataFrame:
        return join_lookup(rows, skewed_parts, ["part"], "left").fillna(1, ["copies"])

    replicated_df = with_replica_count(members).withColumn(
        "copy", F.explode(F.expr("sequence(0, copies - 1)"))
    )
    member_struct = F.struct("node", "ticket", "size", "lone", *BITMAP_COLUMNS)
    for side, other_side in ("ab", "ba"):
        pairs = (
            with_replica_count(pairs.withColumn("part", F.col(f"{side}_part")))
            .withColumn("copy", F.pmod(F.xxhash64(f"{other_side}_part"), "copies"))
            .repartition(task_count(members.sparkSession), *salted_keys)
            .join(
                replicated_df.select(*salted_keys, member_struct.alias(side)).hint(
                    "merge"
                ),
                salted_keys,
            )
            .drop(*salted_keys, "copies")
        )
    return pairs


def passes_positional_filter(ratio: Fraction) -> Column:
    """Check that both sets have enough shingles left, from the first shared one, to match."""
    return _meets_overlap_threshold(F.least("a.rest", "b.rest"), ratio)


def _meets_overlap_threshold(overlap: Column, ratio: Fraction) -> Column:
    """Check whether sets `a` and `b` meet the Jaccard threshold with `overlap` shared shingles."""
    numerator, denominator = ratio.as_integer_ratio()
    return overlap * (denominator + numerator) >= F.expr("a.size + b.size") * numerator


def _passes_bitmap_filter(diff_exprs: list[str], ratio: Fraction) -> Column:
    """Check whether `a` and `b` can still match given the bits that differ in their bitmaps."""
    numerator, denominator = ratio.as_integer_ratio()
    min_distance = " + ".join(
        ["a.lone + b.lone", *(f"bit_count({bits})" for bits in diff_exprs)]
    )
    return F.expr(
        f"({min_distance}) * {denominator + numerator} <= (a.size + b.size) * {denominator - numerator}"
    )


def verify_pairs(pairs: DataFrame, nodes: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact Jaccard similarity meets the threshold."""

    @F.arrow_udf("bigint")
    def count_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        counts = []
        for left_set, right_set in zip(left.to_pylist(), right.to_pylist()):
            merged = np.sort(
                np.frombuffer(left_set + right_set, np.uint64), kind="stable"
            )
            counts.append(np.count_nonzero(merged[1:] == merged[:-1]))
        return pa.array(counts, pa.int64())

    def select_sets(join_key: str, alias: str) -> DataFrame:
        sets = nodes.select(
            F.col("node").alias(join_key), F.struct("size", "shared").alias(alias)
        )
        return sets.hint("merge")

    joined_df = pairs.join(select_sets("node", "a"), "node").join(
        select_sets("other", "b"), "other"
    )
    return joined_df.filter(
        _meets_overlap_threshold(count_overlap("a.shared", "b.shared"), ratio)
    ).select("node", "other")
