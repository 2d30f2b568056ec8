"""Tests for trees, ensembles, least squares and metrics."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from wardgrid.models.linear import fit_least_squares


def make_training_df(spark, num_rows: int, seed: int):
    """Build training data with two groups of opposite feature effects and one constant group."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {"id": range(num_rows), "g": rng.choice(["up", "down", "flat"], num_rows)}
    )
    sign = pdf.g.map({"up": 1, "down": -1, "flat": 0})
    pdf["a"], pdf["b"] = rng.exponential(1, (2, num_rows)) * sign.abs().to_numpy()
    pdf["label"] = 5 + sign * (
        np.minimum(pdf.a, 3) + (pdf.b > 1) + rng.normal(0, 0.1, num_rows)
    )
    return spark.createDataFrame(pdf)


def test_least_squares_handles_constant_and_collinear_features(spark):
    training_df = make_training_df(spark, 300, 1).withColumns(
        {"sum": F.expr("a + b"), "constant": F.lit(0.1)}
    )
    features = ["a", "b", "sum", "constant"]
    fits = (
        fit_least_squares(training_df, ["g"], features, "label")
        .toPandas()
        .set_index("g")
    )
    for name, group in training_df.toPandas().groupby("g"):
        fit = fits.loc[name]
        expected = group[features] @ np.linalg.lstsq(group[features], group.label)[0]
        np.testing.assert_allclose(
            fit.intercept + group[features] @ fit.coefficients, expected
        )
        mse = ((group.label - expected) ** 2).mean()
        assert fit.rmse == pytest.approx(np.sqrt(mse))
        r2 = np.nan if name == "flat" else 1 - mse / group.label.var(ddof=0)
        assert fit.r2 == pytest.approx(r2, nan_ok=True)
