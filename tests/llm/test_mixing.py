"""Test source mixing against hand-computed targets and its sampling guarantees."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns
from tests.support import TINY_LIMITS_CONF, collect_sorted, settings
from wardgrid.llm.mixing import mix_sources, plan_mix
from wardgrid.llm.queries import source_mix

SCHEMA = "doc_id bigint, text string, source string"


def assert_near_targets(mix_plan):
    for _, group in mix_plan.groupby("source", dropna=False):
        target = group.target.iloc[0]
        size = group["size"].sum()
        assert (group.source_size == size).all()
        assert (
            abs((group["size"] * group.copies).sum() - target)
            <= group["size"].max() / 2
        )
        assert group.copies.between(
            target // max(size, 1), min(target // max(size, 1) + 1, 3)
        ).all()


def test_redistributes_excess_from_capped_sources(spark):
    # In code point order the weights are Z 5, a 2, b 1, é 5 and null 2. Z is capped first, then a.
    counts = {"a": 5, "é": 40, "Z": 1, None: 24, "b": 30}
    sources = Counter(counts).elements()
    docs = spark.createDataFrame(
        [(n, "w " * 10, name) for n, name in enumerate(sources)], SCHEMA
    )
    mix_plan = plan_mix(docs, (5, 2, 1)).toPandas()
    targets = dict(zip(mix_plan.source, mix_plan.target))
    assert targets == {"Z": 30, "a": 150, "b": 102.5, "é": 512.5, None: 205}
    assert_near_targets(mix_plan)


def test_sampling_probability_depends_on_size_not_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, "w " * rng.choice([1, 4, 16]), "only") for n in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix_plan = plan_mix(docs, {"only": 1}, share=0.4).toPandas()
    assert_near_targets(mix_plan)
    rates = mix_plan.groupby("size").copies.mean()
    assert list(rates / rates[16]) == pytest.approx([0.25, 0.5, 1], abs=0.06)
    with settings(spark, TINY_LIMITS_CONF):
        repartitioned_plan = plan_mix(
            docs.repartition(5).sortWithinPartitions(F.desc("doc_id")), [1], share=0.4
        )
        assert collect_sorted(repartitioned_plan, "doc_id", "copies") == sorted(
            zip(mix_plan.doc_id, mix_plan.copies)
        )


def test_sample_is_prefix_of_rows_sorted_by_pareto_rank(spark):
    rng = random.Random(1)
    rows = [(n, "w " * rng.randrange(1, 30), rng.choice("ab")) for n in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs = docs.withColumn("ticket", F.xxhash64(F.lit(0), "doc_id", "text"))
    for _, group in (
        plan_mix(docs, {"a": 2, "b": 1}, share=0.9).toPandas().groupby("source")
    ):
        sizes = group["size"].to_numpy()
        draws = group.ticket.to_numpy().view(np.uint64) / 2.0**64
        base_copies, remainder = divmod(group.target.iloc[0], sizes.sum())
        weights = np.ceil(1024 * np.sqrt(sizes))
        probs = weights * remainder / (weights @ sizes)
        order = np.argsort(draws / (1 - draws) / (probs / (1 - probs)))
        num_sampled = np.abs(np.cumsum([0, *sizes[order]]) - remainder).argmin()
        expected = base_copies + (np.arange(len(group)) < num_sampled)
        assert 0 < num_sampled < len(group) and list(
            group.copies.to_numpy()[order]
        ) == list(expected)


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "blank"), (2, " \n", "blank"), (3, "w " * 300_000, "unwanted")]
    rows += [(None, "a b\x0bc", None)] * 2 + [(4, "d e f g", ""), (5, None, "")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    actual = mix_sources(docs, {None: 1, "": 1, "blank": 9}).collect()
    assert Counter(row.doc_id for row in actual) == {None: 6, 4: 3, 5: 3}
    assert_columns_preserved(actual)
    assert mix_sources(docs.limit(0), (5, 2, 1)).collect() == []


def test_meets_targets_on_provided_dataset(spark, data_dir):
    mix_plan = source_mix(spark, data_dir / "sf0.01").toPandas()
    assert mix_plan.groupby("source").target.first().sum() == pytest.approx(
        mix_plan["size"].sum()
    )
    assert (mix_plan.taken == mix_plan["size"] * mix_plan.copies).all()
    assert_near_targets(mix_plan)
