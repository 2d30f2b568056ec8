"""Per-group ordinary least squares, computed in a single aggregation pass."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.operators.scaling import ROUNDING_TOLERANCE

FIT_COLUMNS = "intercept double, coefficients array<double>, r2 double, rmse double"


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Fit one model per group, returning `row_cnt` and `FIT_COLUMNS` with in-sample `r2` and `rmse`.

    Spark aggregates each group to its means and covariances, which are sufficient statistics for
    the fit. Constant and collinear features are allowed. `r2` is null for constant labels.
    """

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [
                _solve_normal_equations(**moments)
                for moments in batch.select(["means", "upper"]).to_pylist()
            ]
            result = batch.select([*keys, "row_cnt"])
            for name in ("intercept", "coefficients", "r2", "rmse"):
                dtype = (
                    pa.list_(pa.float64()) if name == "coefficients" else pa.float64()
                )
                result = result.append_column(
                    name, pa.array([fit[name] for fit in fits], dtype)
                )
            yield result

    columns = [*features, label]
    pairs = combinations_with_replacement(columns, 2)
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("row_cnt"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a, b in pairs)).alias("upper"),
    )
    group_ddl = moments.select(*keys, "row_cnt").schema.toNullable().toDDL()
    return moments.mapInArrow(solve_batches, f"{group_ddl}, {FIT_COLUMNS}")


def _solve_normal_equations(means: list[float], upper: list[float]) -> dict:
    """Solve the normal equations from the covariance matrix's upper triangle, with the label last."""
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper
    covariance += np.triu(covariance, 1).T
    stddev = np.sqrt(covariance.diagonal().clip(0))
    has_variance = stddev > ROUNDING_TOLERANCE * np.abs(means)
    scale = np.where(has_variance, stddev, np.inf)[:-1]
    correlation = covariance[:-1, :-1] / scale / scale[:, None]
    label_covariance = covariance[:-1, -1]
    coefficients = (
        np.linalg.lstsq(correlation, label_covariance / scale, ROUNDING_TOLERANCE)[0]
        / scale
    )
    mse = max(covariance[-1, -1] - coefficients @ label_covariance, 0.0)
    return {
        "intercept": means[-1] - coefficients @ means[:-1],
        "coefficients": coefficients,
        "r2": 1 - mse / covariance[-1, -1] if has_variance[-1] else None,
        "rmse": np.sqrt(mse),
    }
