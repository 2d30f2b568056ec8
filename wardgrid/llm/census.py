"""Look up corpus-wide aggregates for the fingerprints of each document.

A corpus has hundreds of fingerprints per document. Exploding them into rows to aggregate and join
back would shuffle many times the corpus size, so they are shuffled as packed binary rows instead:

1. Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates by
   fingerprint, so even a hot key costs one entry per block, and sends one row to each bucket.
2. Each bucket merges its partial aggregates and returns a one-byte result for every entry.
3. Each block is cogrouped with its results, recomputes its fingerprints and aligns the two.

Within a bucket, fingerprints are truncated to 32 bits. A few in ten thousand therefore collide,
consistently across all documents. Callers only use the results in ways that tolerate collisions.
"""

from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.arrays import (
    to_binary_array,
    byte_lengths,
    binary_to_numpy,
    offsets,
    find_run_starts,
)
from wardgrid.session import ConfigLimit, task_count

# Bytes of text that a task fingerprints at once. Larger blocks pack the shuffled rows more densely.
BLOCK_BYTES = ConfigLimit("spark.wardgrid.blockBytes", 4 << 20)
# The size of a document excluding its text, and the minimum input size that justifies a task.
ROW_OVERHEAD_BYTES = 64
TASK_BYTES = 128 << 10
BLOCKS_PER_BUCKET = 2


class KeyLookupSpec(Protocol):
    """Defines how a key lookup extracts fingerprints, aggregates them and builds its output."""

    value_type: type
    result_schema: str

    def observe(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, Any]:
        """Return a block's 64-bit fingerprints, a value for each, and the state for `conclude`."""

    def merge(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Reduce each run of values to one value. Also applied to its own partial aggregates."""

    def answer(self, merged: np.ndarray) -> np.ndarray:
        """Map each corpus-wide aggregate to a one-byte lookup result."""

    def conclude(self, state: Any, results: np.ndarray) -> pa.Table:
        """Build a block's output from the lookup result for each of its fingerprints."""


def run_key_lookup(docs: DataFrame, spec: KeyLookupSpec) -> DataFrame:
    """Run the lookup defined by `spec` over `docs`, whose `text` column must not be null.

    A row's block depends only on its content, so task retries produce the same rows.
    """
    spark = docs.sparkSession
    max_tasks = task_count(spark)
    total_bytes = (
        docs.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    partition_count = min(max_tasks, total_bytes // TASK_BYTES + 1)
    block_count = max(total_bytes // BLOCK_BYTES.of(spark) + 1, partition_count)
    bucket_count = max(block_count // BLOCKS_PER_BUCKET, partition_count)

    def to_bucketed_keys(fingerprints: np.ndarray) -> np.ndarray:
        """Pack the bucket ID into the high 32 bits and the key to shuffle into the low 32 bits."""
        return ((fingerprints >> 32) % bucket_count << 32) | (fingerprints & 0xFFFFFFFF)

    def aggregate_block(block: pa.Table) -> pa.Table:
        fingerprints, values, _ = spec.observe(block)
        keys = _SortedKeys(to_bucketed_keys(fingerprints))
        buckets = keys.distinct >> 32
        bounds = np.append(find_run_starts(buckets), len(buckets))
        return pa.table(
            {
                "bucket": buckets[bounds[:-1]].astype(np.int32),
                "block": pa.repeat(block["block"][0], len(bounds) - 1),
                "keys": to_binary_array(keys.distinct.astype(np.uint32), bounds),
                "values": to_binary_array(
                    spec.merge(values[keys.order], keys.starts), bounds
                ),
            }
        )

    def merge_bucket(partials: pa.Table) -> pa.Table:
        keys = _SortedKeys(binary_to_numpy(partials["keys"], np.uint32))
        values = binary_to_numpy(partials["values"], spec.value_type)
        results = keys.spread(spec.answer(spec.merge(values[keys.order], keys.starts)))
        packed = to_binary_array(results, offsets(byte_lengths(partials["keys"]) // 4))
        return partials.select(["bucket", "block"]).append_column("answers", packed)

    def finalize_block(block: pa.Table, bucket_results: pa.Table) -> pa.Table:
        fingerprints, _, state = spec.observe(block)
        results = binary_to_numpy(bucket_results.sort_by("bucket")["answers"])
        return spec.conclude(
            state, _SortedKeys(to_bucketed_keys(fingerprints)).spread(results)
        )

    block = F.pmod(F.xxhash64(*docs.columns), block_count).cast("int")
    blocks = (
        docs.withColumn("block", block)
        .repartitionById(partition_count, "block")
        .groupBy("block")
    )
    results_df = (
        blocks.applyInArrow(
            aggregate_block, "bucket int, block int, keys binary, values binary"
        )
        .repartitionById(partition_count, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_bucket, "bucket int, block int, answers binary")
        .repartitionById(partition_count, "block")
    )
    return blocks.cogroup(results_df.groupBy("block")).applyInArrow(
        finalize_block, spec.result_schema
    )


class _SortedKeys:
    """Sort-based grouping of keys that retains the permutation to restore their original order."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        sorted_keys = keys[self.order]
        self.starts = find_run_starts(sorted_keys)
        self.distinct = sorted_keys[self.starts]

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct key to one value per input key, in the original order."""
        values = np.empty(len(self.order), group_values.dtype)
        values[self.order] = np.repeat(
            group_values, np.diff(self.starts, append=len(self.order))
        )
        return values
