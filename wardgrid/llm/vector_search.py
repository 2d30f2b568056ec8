"""Exact maximum inner product search over vectors bucketed by norm (Teflioudi et al., 2015).

An inner product is the product of the two norms and the cosine. A lower bound on a query's score
therefore gives a minimum cosine for each bucket of similar norms. Above 1 the bucket is skipped,
near 1 its vectors are pruned by coordinate, and otherwise they are pruned by norm.

Spark sorts the candidates by norm and splits them into shards of buckets (the `shelf` column). A
query is only sent to shards that can meet its lower bound, and each task searches one shard for one
block of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardgrid.operators.ranking import add_row_numbers
from wardgrid.operators.staging import stage
from wardgrid.session import task_count

# Minimum cosine at which coordinate-based pruning saves more than it costs.
COORDINATE_COSINE = 0.95
# Number of a query's largest coordinates used for pruning.
FOCUS_COORDINATES = 4
# Shards shrink to keep all tasks busy, but not below this size.
MIN_SHARD_ROWS = 512
# Number of queries multiplied with a bucket at once.
QUERY_BATCH_SIZE = 1024
# Bounds are relaxed by this tolerance so that rounding errors never prune a tie.
BOUND_TOLERANCE = 1e-6
# Products that overflow 64 bits are ranked as this value or its negative, and are never returned.
OVERFLOW_SENTINEL = 2**63 - 1


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Return floor(scale * x) for each component, or null where x is null or not finite.

    Raises an error if the result for a finite component overflows 64 bits.
    """

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        overflow_error = F.raise_error(
            F.format_string("%s is too large to quantise", value)
        )
        quantised = F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))
        return quantised.when(F.abs(value) < math.inf, overflow_error)

    return F.transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bucket_rows: int = 1024,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken
    by the smaller `vec_id`. Candidates with the query's own id are excluded. Neither queries nor
    candidates are deduplicated. Vectors with fewer dimensions are zero-padded. Rows with a null id,
    vector or component are skipped. A query without candidates produces no rows. Products are exact
    at any magnitude, and an error is raised if a score in the result overflows 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    valid_candidates = _filter_valid_vectors(candidates).withColumn(
        "shortness", -F.col("length")
    )
    ranked = add_row_numbers(valid_candidates, ["shortness", "vec_id"], "place")
    rows_per_task = ranked.count() // task_count(ranked.sparkSession) + 1
    shard_rows = min(shard_rows, max(rows_per_task, MIN_SHARD_ROWS))
    sharded = ranked.withColumn(
        "shelf", F.floor((F.col("place") - 1) / shard_rows).cast("int")
    )
    # This and the query counts below collect just one value per shard, like partition metadata.
    shard_stats = (
        sharded.groupBy("shelf").agg(F.max("length").alias("longest")).toArrow()
    )
    max_norms = shard_stats.sort_by("shelf")["longest"].to_numpy()
    first_bucket = sharded.filter(F.col("place") <= bucket_rows).toArrow()
    bounded_queries = stage(
        _add_score_lower_bounds(
            _filter_valid_vectors(queries), first_bucket, max_norms, k
        )
    )
    last_shard_counts = np.zeros(len(max_norms) + 1, np.int64)
    for last_shard, count in bounded_queries.groupBy("last_shelf").count().collect():
        last_shard_counts[last_shard] = count
    queries_per_shard = np.cumsum(last_shard_counts[::-1])[::-1]
    num_blocks = F.get(
        F.lit((-(-queries_per_shard // block_rows)).astype(np.int32)), "shelf"
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        buckets = [
            Vectors.of(chunk) for chunk in _slices(shard.sort_by("place"), bucket_rows)
        ]
        return pa.concat_tables(
            _search_buckets(chunk, buckets, k)
            for chunk in _slices(block, QUERY_BATCH_SIZE)
        )

    routed_queries = bounded_queries.withColumn(
        "shelf", F.explode(F.sequence(F.lit(0), "last_shelf"))
    )
    routed_queries = routed_queries.withColumn(
        "block", F.pmod(F.hash("query"), num_blocks)
    )
    block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    replicated_shards = sharded.filter(num_blocks > 0).withColumn("block", block_ids)
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    overflow_error = F.raise_error(
        F.format_string("A score of query %s exceeds 64 bits", "query_id")
    )
    return (
        routed_queries.groupBy("shelf", "block")
        .cogroup(replicated_shards.groupBy("shelf", "block"))
        .applyInArrow(
            search_shard, "query bigint, query_id bigint, vec_id bigint, score bigint"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
        .withColumn(
            "score",
            F.when(F.abs("score") < OVERFLOW_SENTINEL, F.col("score")).otherwise(
                overflow_error
            ),
        )
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.withColumn("length", F.sqrt(squared_norm)).dropna(
        subset=["vec_id", "length"]
    )


def _add_score_lower_bounds(
    queries: DataFrame, first_bucket: pa.Table, max_norms: np.ndarray, k: int
) -> DataFrame:
    """Add each query's score lower bound (`floor`) and the last shard to search (`last_shelf`).

    The bound comes from searching the first bucket, which holds the vectors with the largest norms.
    """
    broadcast_data = queries.sparkSession.sparkContext.broadcast(
        (first_bucket.sort_by("place"), max_norms)
    )

    def add_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = Vectors.of(broadcast_data.value[0])
        max_norms = broadcast_data.value[1]
        for batch in batches:
            for chunk in _slices(pa.Table.from_batches([batch]), QUERY_BATCH_SIZE):
                top_k = TopKAccumulator(
                    Vectors.of(chunk), np.full(len(chunk), -np.inf), k
                )
                top_k.visit(bucket)
                shard_counts = np.searchsorted(
                    -max_norms, -top_k.least_lengths(), "right"
                )
                last_shard = pa.array(np.maximum(shard_counts - 1, 0), pa.int32())
                with_bounds = chunk.append_column("floor", pa.array(top_k.floors))
                yield from with_bounds.append_column(
                    "last_shelf", last_shard
                ).to_batches()

    schema = f"{queries.schema.toDDL()}, floor double, last_shelf int"
    return queries.mapInArrow(add_bounds, schema).withColumn(
        "query", F.monotonically_increasing_id()
    )


def _slices(table: pa.Table, chunk_size: int) -> list[pa.Table]:
    return [
        table.slice(start, chunk_size)
        for start in range(0, max(len(table), 1), chunk_size)
    ]


def _search_buckets(queries: pa.Table, buckets: list["Vectors"], k: int) -> pa.Table:
    top_k = TopKAccumulator(Vectors.of(queries), queries["floor"].to_numpy().copy(), k)
    for bucket in buckets:
        top_k.visit(bucket)
    query_idx, vec_id, score = top_k.found
    query = queries["query"].take(query_idx)
    query_id = queries["vec_id"].take(query_idx)
    return pa.table(
        {"query": query, "query_id": query_id, "vec_id": vec_id, "score": score}
    )


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    lengths: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        vectors = table["vector"].combine_chunks()
        sizes = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(table), sizes.max(initial=1)), np.int64)
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return cls(table["vec_id"].to_numpy(), table["length"].to_numpy(), matrix)

    def directions(self, dim: int) -> np.ndarray:
        return self.matrix[:, :dim] / np.maximum(self.lengths, 1)[:, None]

    def products(
        self,
        indices: np.ndarray,
        other: "Vectors",
        other_indices: np.ndarray | slice,
        dim: int,
    ) -> np.ndarray:
        """Return exact inner products of the selected vectors, saturating at `OVERFLOW_SENTINEL`."""
        left = self.matrix[indices, :dim]
        right = other.matrix[other_indices, :dim]
        norms = self.lengths[indices], other.lengths[other_indices]
        # Doubles multiply much faster, and are exact while all sums stay below 2**53.
        if norms[0].max(initial=0) * norms[1].max(initial=0) < 2.0**52:
            return left.astype(float) @ right.astype(float).T
        scores = left @ right.T
        for row, may_overflow in enumerate(np.outer(*norms) >= 2.0**62):
            exact = right[may_overflow].astype(object) @ left[row].astype(object)
            scores[row, may_overflow] = exact.clip(
                -OVERFLOW_SENTINEL, OVERFLOW_SENTINEL
            )
        return scores


class TopKAccumulator:
    """Tracks the running top-k candidates and score lower bounds for a batch of queries."""

    def __init__(self, queries: Vectors, lower_bounds: np.ndarray, k: int) -> None:
        self.queries = queries
        self.floors = lower_bounds
        self.k = k
        self.found = np.zeros((3, 0), np.int64)

    def least_lengths(self) -> np.ndarray:
        """Return the minimum norm needed to meet each query's lower bound, at a cosine of 1."""
        return self.floors / np.maximum(self.queries.lengths, 1) * (1 - BOUND_TOLERANCE)

    def visit(self, bucket: Vectors) -> None:
        """Search a bucket, which must be sorted by descending norm."""
        if not len(bucket.ids):
            return
        dim = min(self.queries.matrix.shape[1], bucket.matrix.shape[1])
        min_cosines = self.least_lengths() / max(bucket.lengths[0], 1)
        if len(low_cosine_idx := np.flatnonzero(min_cosines < COORDINATE_COSINE)):
            self._by_length(low_cosine_idx, bucket, dim)
        if len(
            high_cosine_idx := np.flatnonzero(
                (min_cosines >= COORDINATE_COSINE) & (min_cosines <= 1)
            )
        ):
            self._by_coordinates(
                high_cosine_idx, min_cosines[high_cosine_idx], bucket, dim
            )

    def _by_length(self, query_idx: np.ndarray, bucket: Vectors, dim: int) -> None:
        """Score only the prefix of the bucket whose norms are large enough."""
        count = np.searchsorted(
            -bucket.lengths, -self.least_lengths()[query_idx].min(), "right"
        )
        scores = self.queries.products(query_idx, bucket, slice(count), dim)
        row_idx, col_idx = np.nonzero(scores >= self.floors[query_idx, None])
        self._admit(
            query_idx[row_idx],
            bucket.ids[col_idx],
            scores[row_idx, col_idx].astype(np.int64),
        )

    def _by_coordinates(
        self, query_idx: np.ndarray, min_cosines: np.ndarray, bucket: Vectors, dim: int
    ) -> None:
        """Score only the vectors whose direction is close enough on the query's largest coordinates.

        By the triangle inequality, two vectors' angles to any axis differ by at most the angle
        between them.
        """
        query_directions = self.queries.directions(dim)[query_idx]
        candidate_angles = np.arccos(bucket.directions(dim).T.clip(-1, 1))
        max_angles = np.arccos(min_cosines)[:, None] + BOUND_TOLERANCE
        feasible = np.ones((len(query_idx), len(bucket.ids)), bool)
        for axis in np.argsort(-np.abs(query_directions), axis=1)[
            :, :FOCUS_COORDINATES
        ].T:
            query_angles = np.arccos(
                query_directions[np.arange(len(query_idx)), axis].clip(-1, 1)
            )
            feasible &= (
                np.abs(candidate_angles[axis] - query_angles[:, None]) <= max_angles
            )
        row_idx, col_idx = np.nonzero(feasible)
        pairs = zip(query_idx[:, None], feasible)
        scores = [
            self.queries.products(idx, bucket, mask, dim)[0] for idx, mask in pairs
        ]
        flat_scores = np.concatenate(scores, dtype=np.int64, casting="unsafe")
        self._admit(query_idx[row_idx], bucket.ids[col_idx], flat_scores)

    def _admit(
        self, query_idx: np.ndarray, vec_id: np.ndarray, score: np.ndarray
    ) -> None:
        eligible = (vec_id != self.queries.ids[query_idx]) & (
            score >= self.floors[query_idx]
        )
        merged = np.hstack(
            [self.found, np.stack([query_idx, vec_id, score])[:, eligible]]
        )
        merged = merged[:, np.lexsort([merged[1], -merged[2], merged[0]])]
        rank = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0]) + 1
        self.found = merged[:, rank <= self.k]
        query_idx, _, score = merged[:, rank == self.k]
        self.floors[query_idx] = score
