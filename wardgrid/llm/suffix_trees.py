"""Find repeated word sequences with prefix-partitioned suffix trees (Mansour et al., 2011).

The suffix tree of a corpus is too large for one machine, but its subtrees are independent. Suffixes
are grouped by their first word, and a prefix with too many suffixes doubles in length until each
group fits in a task. Each task builds the subtrees of its prefixes top-down. A sufficiently deep
node whose leaves are not all preceded by the same word is a maximal repeat.

Suffixes come from candidate passages and stop at the end of their passage. A long repeat is
therefore reported as overlapping segments if its occurrences converge or diverge partway through.
"""

from collections import defaultdict
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.passages import WORD_ALPHABET, find_candidate_passages
from wardgrid.llm.repeats import (
    MEMBER_SCHEMA,
    Repeat,
    Suffixes,
    format_occurrences,
    expand_occurrences,
    remove_covered_spans,
)
from wardgrid.operators.joins import join_lookup, measure
from wardgrid.session import ConfigLimit, task_count

# Maximum suffix bytes per prefix, and roughly the amount built into trees at a time.
SUBTREE_BYTES = ConfigLimit("spark.wardgrid.subtreeBytes", 2 << 20)
# Groups shrink to keep all tasks busy, but not below this size, and each task gets only a few.
MIN_PARTITION_BYTES = 128 << 10
GROUPS_PER_TASK = 4


def repeated_word_sequences(docs: DataFrame, min_words: int) -> DataFrame:
    """Return every occurrence of each maximal repeat of at least `min_words` words.

    The result has `doc_id`, plus a zero-based `start` and a `length` in words. Occurrences of the
    same repeat share `length`, `first_doc_id` and `first_start`.
    """
    return format_occurrences(_find_occurrences(docs, min_words, every=True))


def remove_repeated_words(docs: DataFrame, min_words: int) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs under a smaller `doc_id`.

    Adds the `size` of each `text` in words, the `removed` spans as `start` and `end` word offsets,
    and the `kept` words joined by spaces. Words are split on ASCII whitespace, and duplicates are
    detected on the original input. Rows with the same id are not deduplicated against each other,
    so duplicate rows get the same result. A null id sorts last.
    """
    duplicates = _find_occurrences(docs, min_words, every=False).filter(
        "doc > first.doc"
    )
    return remove_covered_spans(docs, duplicates, WORD_ALPHABET).withColumn(
        "kept", F.col("kept").cast("string")
    )


def _find_occurrences(docs: DataFrame, min_words: int, every: bool) -> DataFrame:
    def find_members(group: pa.Table) -> pa.Table:
        suffixes = Suffixes(group, np.arange(len(group)), group["offset"].to_numpy())
        return suffixes.members(
            _find_maximal_repeats(group, min_words), every, by_document=True
        )

    passages = find_candidate_passages(docs, WORD_ALPHABET, min_words)
    num_tasks = task_count(docs.sparkSession)
    size_expr = F.sum(F.col("suffixes") * F.octet_length("text"))
    total_bytes = passages.distinct.agg(size_expr).first()[0] or 0
    capacity = min(
        SUBTREE_BYTES.of(docs.sparkSession),
        max(total_bytes // num_tasks, MIN_PARTITION_BYTES),
    )
    num_groups = total_bytes // capacity + 1
    members = (
        add_partition_prefixes(
            _explode_suffixes(passages.distinct), min_words, capacity
        )
        .withColumn("group", F.pmod(F.xxhash64("prefix"), num_groups).cast("int"))
        .drop("prefix")
        .repartitionById(
            max(min(num_tasks, num_groups), num_groups // GROUPS_PER_TASK), "group"
        )
        .groupBy("group")
        .applyInArrow(find_members, MEMBER_SCHEMA)
    )
    return expand_occurrences(members, passages)


def _explode_suffixes(passages: DataFrame) -> DataFrame:
    """Return one row per `suffix`, with its `offset` and the word `before` it in its passage."""
    text = F.col("text").cast("string")
    skipped = F.call_function(
        "substring_index", text, F.lit(" "), F.col("offset").cast("int")
    )
    suffix_start = F.when(F.col("offset") > 0, F.octet_length("skipped") + 2).otherwise(
        1
    )
    return (
        passages.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("suffixes") - 1))
        )
        .withColumn("skipped", skipped)
        .withColumn("suffix", F.substr("text", suffix_start).cast("string"))
        .withColumn("before", F.substring_index("skipped", " ", -1))
        .drop("anchor", "suffixes", "text", "skipped")
    )


def add_partition_prefixes(
    suffixes: DataFrame, max_words: int, capacity: int
) -> DataFrame:
    """Add each suffix's shortest `prefix` whose group of suffixes fits in `capacity` bytes.

    Prefix length is capped at `max_words`, because deeper subtrees must not be split. Suffixes with
    a prefix of that length share an anchor, which bounds their number.
    """
    suffixes = suffixes.withColumns(
        {"prefix": F.substring_index("suffix", " ", 1), "grown": F.lit(True)}
    )
    prefix_length = 1
    while prefix_length < max_words:
        prefix_length = min(2 * prefix_length, max_words)
        is_oversized = F.sum(F.octet_length("suffix")) > capacity
        prefixes = (
            suffixes.filter("grown").groupBy("prefix").agg(is_oversized.alias("grown"))
        )
        oversized_prefixes = measure(prefixes.filter("grown"))
        if not oversized_prefixes.size:
            break
        extended_prefix = F.when(
            F.col("grown"), F.substring_index("suffix", " ", prefix_length)
        )
        suffixes = join_lookup(
            suffixes.drop("grown"), oversized_prefixes, ["prefix"], "left"
        )
        suffixes = suffixes.withColumn("prefix", F.coalesce(extended_prefix, "prefix"))
    return suffixes.drop("grown")


def _find_maximal_repeats(group: pa.Table, min_words: int) -> Iterator[Repeat]:
    """Expand a group's compacted suffix tree node by node and yield its maximal repeats.

    A leaf from a duplicated passage represents several suffixes, so it is also an internal node.
    """
    words = [suffix.split() for suffix in group["suffix"].cast(pa.binary()).to_pylist()]
    prev_words = group["before"].to_pylist()
    copies = group["copies"].to_numpy().tolist()
    stack = [(range(len(words)), 0)]
    while stack:
        leaves, depth = stack.pop()
        edges = defaultdict(list)
        for leaf in leaves:
            if len(words[leaf]) > depth:
                edges[words[leaf][depth]].append(leaf)
        for child in edges.values():
            if len(child) > 1:
                child_depth = len(commonprefix([words[leaf] for leaf in child]))
                stack.append((child, child_depth))
            elif copies[child[0]] > 1:
                child_depth = len(words[child[0]])
            else:
                continue
            if child_depth >= min_words:
                distinct_prev_words = {prev_words[leaf] for leaf in child}
                if len(distinct_prev_words) > 1 or "" in distinct_prev_words:
                    yield child, child_depth
