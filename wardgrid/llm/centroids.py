"""K-means over integer vectors, with distances computed from scalar lookup tables.

Quantized vectors have few distinct values per dimension, so each block of vectors is
dictionary-encoded once as indices into its distinct (dimension, value) pairs. Each iteration builds
a table of squared differences between every pair and every centroid, and a distance is the sum of
one table entry per dimension. All arithmetic is exact, so results do not depend on partitioning.

The vectors are never shuffled. Blocks produce partial sums per cluster, Spark aggregates them, and
only the centroids are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardgrid.llm.arrays import offsets
from wardgrid.llm.frames import save, unwrap_row, wrap_row

# The maximum number of vectors that share one lookup table.
BLOCK_ROWS = 8192
INT64_MAX = np.iinfo(np.int64).max
BLOCKS_SCHEMA = pa.schema(
    {"dimensions": pa.binary(), "values": pa.binary(), "codes": pa.binary()}
)
# `totals` holds a cluster's per-dimension sums, followed by its size and its inertia.
TOTALS_SCHEMA = pa.schema(
    {"cluster": pa.int32(), "totals": pa.list_(pa.decimal128(38))}
)


class Clustering(NamedTuple):
    """K-means result: each cluster's centroid row, size and inertia (sum of squared distances)."""

    centroids: np.ndarray
    sizes: list[int]
    inertias: list[int]


def fit_centroids(
    vectors: DataFrame, dimensions: int, k: int, rounds: int, seed: int = 1
) -> Clustering:
    """Fit at most `k` centroids to a DataFrame with `vec_id` and `vector` columns.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`; null IDs
    sort last and duplicate IDs are ordered by vector. Each iteration assigns every vector to the
    nearest centroid, breaking ties by lowest index, and updates the centroid of each non-empty
    cluster to the floor of its mean.

    Vectors that are null, contain a null or have the wrong length are ignored. Duplicate rows are
    all counted. With fewer than `k` vectors, there is one centroid per vector, possibly none.
    """
    if dimensions < 1 or k < 1 or rounds < 0:
        raise ValueError(
            f"Cannot fit {k} centroids of {dimensions} dimensions in {rounds} rounds"
        )
    valid_df = _filter_valid_vectors(vectors.select("vec_id", "vector"), dimensions)
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        valid_df.orderBy(sample_key.asc_nulls_last(), "vector").limit(k).collect()
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        -1, dimensions
    )
    if not initial_rows:
        return Clustering(centroids, [], [])
    bigint_df = valid_df.select(F.col("vector").cast("array<bigint>"))
    blocks = save(
        bigint_df.mapInArrow(_encode_blocks, from_arrow_schema(BLOCKS_SCHEMA))
    )
    for _ in range(rounds):
        totals = _compute_cluster_totals(blocks, centroids)
        non_empty = totals[:, dimensions] > 0
        centroids[non_empty] = (
            totals[non_empty, :dimensions] // totals[non_empty, dimensions, None]
        )
    sizes, inertias = _compute_cluster_totals(blocks, centroids)[
        :, dimensions:
    ].T.tolist()
    return Clustering(centroids, sizes, inertias)


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the index of the nearest centroid as `cluster`, and the squared `distance` to it.

    Invalid vectors are dropped, as in `fit_centroids`. Fails if the distance to the nearest
    centroid overflows 64 bits.
    """
    centroids = centroids.copy()

    @F.arrow_udf("struct<cluster int, distance bigint>")
    def find_nearest(batch: pa.Array) -> pa.Array:
        clusters, distances = CodedBlock.of(batch).nearest(centroids)
        arrays = [pa.array(clusters, pa.int32()), pa.array(distances.astype(np.int64))]
        return pa.StructArray.from_arrays(arrays, ["cluster", "distance"])

    valid_df = _filter_valid_vectors(vectors, centroids.shape[1])
    assigned_df = wrap_row(
        valid_df, nearest=find_nearest(F.col("vector").cast("array<bigint>"))
    )
    return unwrap_row(
        assigned_df,
        cluster=F.col("nearest.cluster"),
        distance=F.col("nearest.distance"),
    )


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return vectors.where(
        (F.array_size("vector") == dimensions) & ~F.exists("vector", F.isnull)
    )


@dataclass(frozen=True)
class CodedBlock:
    """A dictionary-encoded block of vectors.

    `codes` has one row per dimension, holding indices into `dimensions` and `values`.
    """

    dimensions: np.ndarray
    values: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, vectors: pa.ListArray) -> "CodedBlock":
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        indices, uniques = zip(*map(pd.factorize, np.ascontiguousarray(matrix.T)))
        counts = [len(values) for values in uniques]
        codes = np.stack(indices) + offsets(counts)[:-1, None]
        dimensions = np.repeat(np.arange(len(counts)), counts)
        return cls(
            dimensions,
            np.concatenate(uniques),
            codes.astype(_code_dtype(len(dimensions))),
        )

    @classmethod
    def unpacked(cls, row: dict[str, bytes]) -> "CodedBlock":
        dimensions, values = (
            np.frombuffer(row[name], np.int64) for name in BLOCKS_SCHEMA.names[:2]
        )
        codes = np.frombuffer(row["codes"], _code_dtype(len(values)))
        return cls(dimensions, values, codes.reshape(dimensions[-1] + 1, -1))

    def packed(self) -> dict[str, bytes]:
        return {name: array.tobytes() for name, array in vars(self).items()}

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centroid and the squared distance to it."""
        dtype = self._exact_type(centroids)
        lookup = (
            self.values.astype(dtype)[:, None]
            - centroids.T[self.dimensions].astype(dtype)
        ) ** 2
        distances = lookup.take(self.codes[0], axis=0)
        for codes in self.codes[1:]:
            distances += lookup.take(codes, axis=0)
        return distances.argmin(axis=1), distances.min(axis=1)

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return one row per cluster with its per-dimension sums, size and inertia."""
        clusters, distances = self.nearest(centroids)
        terms = np.vstack([self.values[self.codes], np.ones_like(clusters), distances])
        cluster_sums = (
            terms[:, clusters == cluster].sum(axis=1)
            for cluster in range(len(centroids))
        )
        return np.stack(list(cluster_sums)).astype(object)

    def _exact_type(self, centroids: np.ndarray) -> type:
        """Return int64 if even the block's inertia cannot overflow, else `object` (Python ints)."""
        arrays = self.values, centroids
        extrema = [
            0,
            *(int(agg(array)) for array in arrays for agg in (np.min, np.max)),
        ]
        return (
            np.int64
            if (max(extrema) - min(extrema)) ** 2 * self.codes.size <= INT64_MAX
            else object
        )


def _code_dtype(dictionary_size: int) -> np.dtype:
    return np.min_scalar_type(dictionary_size)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = CodedBlock.of(batch["vector"].slice(start, BLOCK_ROWS))
            yield pa.RecordBatch.from_pylist([block.packed()], BLOCKS_SCHEMA)


def _compute_cluster_totals(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sum the cluster totals over all blocks. Each task emits a single partial aggregate."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in batches:
            for row in batch.to_pylist():
                totals += CodedBlock.unpacked(row).totals(centroids)
        yield pa.record_batch(
            [list(range(len(totals))), totals.tolist()], schema=TOTALS_SCHEMA
        )

    shape = len(centroids), centroids.shape[1] + 2
    totals_df = (
        blocks.mapInArrow(aggregate_partition, from_arrow_schema(TOTALS_SCHEMA))
        .select("cluster", F.posexplode("totals").alias("place", "total"))
        .groupBy("cluster", "place")
        .sum("total")
    )
    totals = np.zeros(shape, object)
    for cluster, index, total in totals_df.collect():
        totals[cluster, index] = int(total)
    return totals
