"""Find connected components of near duplicates without computing every edge of the Jaccard join.

A component of n near duplicates has n² edges, but n - 1 are enough to connect it. Each node is
therefore first compared with its most likely match. Later passes generate only cross-component
pairs, from a growing sample of nodes, until no remaining pair could merge two components.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.components import connected_components
from wardgrid.llm.frames import unwrap_and_deduplicate, save, text_version, wrap_row
from wardgrid.llm.prefix_filters import (
    GROUP_COLUMNS,
    assign_subgroups,
    find_candidate_member_pairs,
    find_candidate_part_pairs,
    aggregate_parts,
    build_postings,
    profile_documents,
    passes_positional_filter,
    verify_pairs,
)
from wardgrid.operators.joins import join_lookup, measure
from wardgrid.operators.staging import observe
from wardgrid.session import ConfigLimit

# Approximate number of nodes per shingle that probe for matches in the first pass, and the factor
# by which it grows in each later pass. A shingle is finished once all of its nodes have probed.
INITIAL_PROBES = ConfigLimit("spark.wardgrid.firstSeekers", 1024)
PROBE_GROWTH_FACTOR = 16


def find_near_duplicate_components(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, its component's minimum id.

    Two documents share an edge if their shingle sets have a Jaccard similarity of at least
    `threshold`. A shingle is `words` consecutive tokens, split on ASCII whitespace with A-Z
    lowercased, and is compared by its 64-bit hash. A shorter text is a single shingle, and a text
    without words matches nothing. Every row is a separate document regardless of its id, and
    `component_id` is null only if all ids in the component are null. Other columns are ignored.
    """
    components = _assign_components(docs, words, threshold)
    return components.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row per near-duplicate component, the one with the minimum `doc_id`.

    A row with a null id is kept only if its component has no non-null id. Ties on the minimum id,
    including duplicate rows, are broken by a hash of the whole row. Rows without words are all kept.
    """

    def build_join_key(version: Column) -> Column:
        return F.struct(
            F.col("doc_id").cast("bigint").alias("doc_id"), version.alias("version")
        )

    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("stays")
    labelled_df = _assign_components(docs, words, threshold).filter("label IS NOT NULL")
    keep_flags = labelled_df.select(
        build_join_key(F.col("version")).alias("key"), "label", has_min_id
    ).distinct()
    flagged_df = join_lookup(
        wrap_row(docs, key=build_join_key(text_version())),
        measure(keep_flags),
        ["key"],
        "left",
    )
    return unwrap_and_deduplicate(flagged_df.filter("stays IS NOT FALSE"), "label")


def _assign_components(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """Return each row's `doc_id`, `version`, `size`, `component_id` and component `label`.

    The `label` is null for rows that cannot match any other.
    """
    profiles, nodes, ratio = profile_documents(docs, words, threshold)
    labelled_nodes = _with_component_labels(
        nodes, _merge_linked_components(nodes, _link_likeliest(nodes, ratio), ratio)
    )
    component_ids = save(
        labelled_nodes.groupBy("label").agg(F.min("least_id").alias("component_id"))
    )
    components = labelled_nodes.select("digest", "label").join(component_ids, "label")
    doc_rows = profiles.select("doc_id", "version", "size", "digest")
    singletons = doc_rows.filter("digest IS NULL").withColumn(
        "component_id", F.col("doc_id")
    )
    return doc_rows.join(components.hint("merge"), "digest").unionByName(
        singletons, allowMissingColumns=True
    )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `label` of each node's current component."""
    joined_df = nodes.join(components, "node", "left")
    return joined_df.withColumn("label", F.coalesce("other", "node")).drop("other")


def _link_likeliest(nodes: DataFrame, ratio: Fraction) -> DataFrame:
    """Build the initial components by comparing each node with its most likely match.

    Members are compared with their group's leader, and leaders with the most central candidate
    leader. Among near duplicates, the text they all derive from has the fewest rare shingles.
    """
    groups = save(nodes.groupBy(*GROUP_COLUMNS).agg(F.min("node").alias("leader")))
    postings = build_postings(groups)
    rarer_count = (F.col("size") - F.col("rest")).alias("rarer")
    central_leader = F.min(F.struct(rarer_count, "leader", "size", "rest")).alias("b")
    shingle_centers = postings.groupBy("shingle").agg(
        central_leader, F.count("*").alias("groups")
    )
    cross_group_pairs = (
        postings.select("shingle", F.struct("leader", "size", "rest").alias("a"))
        .join(save(shingle_centers.filter("groups > 1")), "shingle")
        .filter("a.leader != b.leader")
        .filter(passes_positional_filter(ratio))
        .groupBy(F.col("a.leader").alias("node"))
        .agg(F.min("b").leader.alias("other"))
    )
    members = nodes.select("group", "node").join(groups, "group")
    within_group_pairs = members.filter("node != leader").select(
        "node", F.col("leader").alias("other")
    )
    return connected_components(
        save(verify_pairs(cross_group_pairs.union(within_group_pairs), nodes, ratio))
    )


def _merge_linked_components(
    nodes: DataFrame, components: DataFrame, ratio: Fraction
) -> DataFrame:
    """Merge all `components` that are connected by an edge."""
    num_probes = INITIAL_PROBES.of(nodes.sparkSession)
    pending_shingles = None
    subgroups = assign_subgroups(nodes)
    while True:
        members = save(
            _with_component_labels(subgroups, components).withColumn(
                "part", F.xxhash64("piece", "label")
            )
        )
        postings = build_postings(save(aggregate_parts(members)))
        if pending_shingles is not None:
            postings = postings.join(pending_shingles, "shingle", "left_semi")
        shingles, shingle_metrics = observe(
            _find_cross_component_shingles(postings, num_probes),
            save,
            least=F.min("share"),
        )
        if shingle_metrics["least"] is None:
            return components
        is_probe = F.expr("label != largest AND ticket < share")
        postings = save(
            postings.join(shingles, "shingle").withColumn("seeks", is_probe)
        )
        pairs = find_candidate_member_pairs(
            find_candidate_part_pairs(postings, ratio), members, ratio
        )
        edges, edge_metrics = observe(
            verify_pairs(pairs, nodes, ratio), save, links=F.count("*")
        )
        if edge_metrics["links"]:
            components = connected_components(components.union(edges))
        if shingle_metrics["least"] >= 1:
            return components
        num_probes = num_probes * PROBE_GROWTH_FACTOR
        pending_shingles = shingles.filter("share < 1")


def _find_cross_component_shingles(postings: DataFrame, num_probes: int) -> DataFrame:
    """Return the shingles that appear in the prefixes of more than one component.

    Every cross-component pair has a node outside the `largest` component, so only those nodes need
    to probe for matches. A node probes in this pass if its `ticket` is below the shingle's sampling
    fraction, `share`. If the sample would cover most of them, all probe, which saves another pass.
    """
    sample_fraction = F.when(
        F.col("outside") > 2 * num_probes, num_probes / F.col("outside")
    ).otherwise(1.0)
    return (
        postings.groupBy("shingle", "label")
        .agg(F.sum("members").alias("members"))
        .groupBy("shingle")
        .agg(
            F.max_by("label", "members").alias("largest"),
            (F.sum("members") - F.max("members")).alias("outside"),
        )
        .filter("outside > 0")
        .select("shingle", "largest", sample_fraction.alias("share"))
    )
