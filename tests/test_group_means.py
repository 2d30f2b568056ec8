"""Tests for single-pass aggregation over subgroups."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, find_executed_nodes
from wardgrid.operators.groups import Groups, add_group_aggregates
from wardgrid.operators.parts import ROWS_PER_BATCH, Aggregate, rebatch_by_group
from wardgrid.plans.safety.features import cell_history_features


def test_cell_history_features_use_single_sort(spark, town):
    assert len(find_executed_nodes(cell_history_features(spark, town), "Sort")) == 1


def test_aggregates_match_window_functions_on_nulls_zeros_and_nans(spark, either_path):
    edge_cases = "array(0D, -0D, double('nan'), NULL, 1.5D)"
    df = spark.range(400).selectExpr(
        "id",
        "string(int(sqrt(id * 3)) div 2) AS g",
        f"{edge_cases}[int(id % 5)] AS k",
        "CASE WHEN id = 77 THEN double('nan') WHEN id % 3 > 0 THEN double(-id) END AS v",
    )
    aggregates = {
        ("k",): {"mean": Aggregate("avg", "v")},
        (): {"top": Aggregate("max", "v")},
    }
    expected_df = df.withColumns(
        {
            "mean": F.when(
                F.isnotnull("k"), F.avg("v").over(Window.partitionBy("g", "k"))
            ),
            "top": F.max("v").over(Window.partitionBy("g")),
        }
    )
    actual_df = add_group_aggregates(df, Groups.of(df, ["g"]), aggregates)
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_rebatch_keeps_groups_intact_and_bounds_batch_size():
    group_sizes = [7] * 9_000 + [ROWS_PER_BATCH + 5_000] + [3] * 20_000
    group_ids = np.arange(len(group_sizes)).repeat(group_sizes)
    batches = pa.table({"n": group_ids}).to_batches(1_000)
    rebatched = [
        table["n"].to_numpy() for table in rebatch_by_group(iter(batches), "n")
    ]
    assert np.array_equal(np.concatenate(rebatched), group_ids)
    assert all(
        previous[-1] < current[0] for previous, current in zip(rebatched, rebatched[1:])
    )
    assert max(map(len, rebatched)) <= max(group_sizes) + 1_000
