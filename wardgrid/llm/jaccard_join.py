"""Jaccard similarity self-join over distinct shingle sets, with per-document link counts.

Exact duplicates are never expanded into pairs. The cost still grows with the number of links
between distinct sets, which can reach n² for a cluster of n near-duplicates. If only the clusters
are needed, `near_duplicates` finds them with the same join without enumerating the links.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.components import connected_components
from wardgrid.llm.frames import save
from wardgrid.llm.prefix_filters import (
    assign_subgroups,
    find_candidate_member_pairs,
    find_candidate_part_pairs,
    aggregate_parts,
    build_postings,
    profile_documents,
    verify_pairs,
)
from wardgrid.operators.joins import join_lookup


class SimilarSets(NamedTuple):
    """Result of `jaccard_join`. Each set is identified by a 128-bit hash, stable across runs.

    `members` has one row per input row: `doc_id`, `n_shingles` and `set_id`. `set_id` is null for
    documents known to have no links without any comparison. `links` has one row per pair of similar
    sets, with `set_id` < `other_set_id`. Its `doc_id` and `other_doc_id` are the minimum document
    IDs of the two sets.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> SimilarSets:
    """Find all pairs of shingle sets with a Jaccard similarity of at least `threshold`.

    A shingle is `words` consecutive tokens, split on ASCII whitespace with A-Z lowercased, and is
    compared by its 64-bit hash. A shorter text forms a single shingle; a null or blank text matches
    nothing. Each row is treated as a separate document, even if its ID is null or duplicated.
    Other columns are ignored.
    """
    profiles, nodes, ratio = profile_documents(docs, words, threshold)
    grouped_nodes = save(
        assign_subgroups(nodes).withColumns(
            {"part": F.col("piece"), "label": F.col("piece")}
        )
    )
    parts = save(aggregate_parts(grouped_nodes)).withColumns(
        {"seeks": F.lit(True), "share": F.lit(1.0)}
    )
    self_pairs = parts.filter("members > 1").select("part", "part", "share")
    candidate_pairs = find_candidate_member_pairs(
        find_candidate_part_pairs(build_postings(parts), ratio).union(self_pairs),
        grouped_nodes,
        ratio,
    )
    id_lookup = nodes.select("node", F.struct("digest", "least_id"))
    links = (
        save(verify_pairs(candidate_pairs, nodes, ratio))
        .join(id_lookup.toDF("node", "a"), "node")
        .join(id_lookup.toDF("other", "b"), "other")
        .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .select("low.digest", "high.digest", "low.least_id", "high.least_id")
        .toDF("set_id", "other_set_id", "doc_id", "other_doc_id")
    )
    members = profiles.select("doc_id", "size", "digest").toDF(
        "doc_id", "n_shingles", "set_id"
    )
    return SimilarSets(members, save(links))


def count_links(similar: SimilarSets) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row of the join.

    `n_links` is the number of other similar rows, including exact duplicates. `component_id` is the
    minimum `doc_id` in the row's connected component, and is null only if all its IDs are null.
    """
    links = similar.links.select("set_id", "other_set_id").toDF("node", "other")
    set_stats = save(
        similar.members.filter("set_id IS NOT NULL")
        .groupBy(F.col("set_id").alias("node"))
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("least_id"))
    )
    neighbour_counts = (
        links.union(links.select("other", "node"))
        .join(set_stats.withColumnRenamed("node", "other"), "other")
        .groupBy("node")
        .agg(F.sum("copies").alias("partners"))
    )
    labelled = set_stats.join(connected_components(links), "node", "left")
    labelled = labelled.withColumn("label", F.coalesce("other", "node"))
    component_ids = save(
        labelled.groupBy("label").agg(F.min("least_id").alias("component_id"))
    )
    link_counts = labelled.join(component_ids, "label").join(
        neighbour_counts, "node", "left"
    )
    n_links = (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links")
    link_counts = link_counts.select(
        F.col("node").alias("set_id"), "component_id", n_links
    )
    return join_lookup(similar.members, link_counts, ["set_id"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
