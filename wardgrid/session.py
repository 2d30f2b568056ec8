"""Spark session setup, shared scratch storage and configurable size limits for operators."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only reduce console output and improve performance; they do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "4m",
}
# Maximum number of steps that one `run_concurrently` call runs in parallel.
MAX_CONCURRENT_STEPS = 16
# Maximum open files per task in an unsorted write. Beyond this, Spark sorts the remaining rows.
OPEN_FILES = 32

_folder_lock = threading.Lock()


@dataclass(frozen=True)
class ConfigLimit:
    """A size threshold at which an operator switches plans, configurable via the Spark conf."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast.
MAX_BROADCAST_BYTES = ConfigLimit("spark.wardgrid.broadcastBytes", 32 << 20)
# Maximum rows per key that a single task sorts, clusters or scores.
MAX_GROUP_ROWS = ConfigLimit("spark.wardgrid.groupRows", 50_000)
# Maximum number of points for which a single task sums pairwise distances.
MAX_GROUP_POINTS = ConfigLimit("spark.wardgrid.groupPoints", 16_384)
# Approximate maximum rows per task for sorts and aggregations with a known row count.
ROWS_PER_TASK = ConfigLimit("spark.wardgrid.taskRows", 2_000_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("wardgrid")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def unsorted_write_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that skips the sort before partitioned writes.

    Suitable when each task writes to only a few partitions. The original session is not modified.
    """
    session = spark.newSession()
    target_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES),
        **spark.conf.getAll,
    }
    for key, value in target_conf.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, shared by all executors.

    The setting is optional only in local mode, which falls back to a new temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(checkpoint_dir or _create_temp_folder(sc.master))
        return sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="wardgrid-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy step whose small input Spark would coalesce."""
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    # Spark's default suits a cluster whose executors have yet to register, but not local mode.
    if sc.master.startswith("local") and spark.conf.get(conf_key, None) is None:
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(conf_key)))


def get_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for an in-memory step, scaled with `rows` to bound the task size."""
    return max(task_count(spark), math.ceil(rows / ROWS_PER_TASK.of(spark)))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
