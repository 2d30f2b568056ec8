"""Tests for fast_round, which falls back to decimal string conversion only when necessary."""

import pytest
from pyspark.sql import functions as F

from wardgrid.functions.columns import fast_round


@pytest.mark.parametrize("decimals", [0, 2, 6])
def test_fast_round_matches_spark_round_exactly(spark, decimals):
    edge_cases = "array(NULL, double('nan'), double('inf'), -0D, -1e-9, 1e300, 4503599627370497D, 1.005D)"
    values = f"concat({edge_cases}, array(id / 1000, id / 2e6, id / 7, id * 1e7 / 3, sin(id)))"
    df = spark.range(-20_000, 20_000).selectExpr(f"explode({values}) AS v")
    actual = fast_round("v", decimals)
    expected = F.round("v", decimals)
    assert df.filter(
        ~actual.cast("string").eqNullSafe(expected.cast("string"))
    ).isEmpty()
