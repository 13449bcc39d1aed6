"""Cluster utilities: sessions, shared scratch storage, checkpointing and size checks."""

import math
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskcard.errors import InvalidInputError, MissingInputError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_ROWS = 200_000
MIN_ROWS_PER_TASK = 8_000
# The JVM does not JIT-compile methods larger than this many bytes; it interprets them.
HUGE_METHOD_LIMIT = 8000

_scratch_dir_lock = threading.Lock()


def session_builder(app_name: str = "riskcard") -> SparkSession.Builder:
    """Return a session builder with the library's recommended settings, all of them optional."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.codegen.hugeMethodLimit": HUGE_METHOD_LIMIT,
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder is made.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if scratch_dir is None:
            if not sc.master.startswith("local"):
                raise MissingInputError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            scratch_dir = tempfile.mkdtemp(prefix="riskcard-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(
    rows: DataFrame, what: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating above ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise InvalidInputError(f"Expected at most {limit:,} {what}, but found more")
    return collected


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if its row count is small.

    Larger tables fall back to a shuffle join, so the join key must not be skewed on the other side.
    """
    lookup_df = checkpoint(lookup_df)
    return (
        F.broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count for ``n_rows``, capped at the number of shuffle partitions."""
    return min(1 + n_rows // MIN_ROWS_PER_TASK, get_shuffle_partitions(spark))


def repartition_deterministically(
    rows: DataFrame, n_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition and sort using only the row count and keys, for reproducible fits on any cluster.

    MLlib samples per partition, so partitioning must not depend on session settings. This gives
    9 partitions for 70,000 rows and about 1,000 for a billion.
    """
    return rows.repartition(1 + math.isqrt(n_rows // 1000), *keys).sortWithinPartitions(
        *keys
    )


def coalesce_to_parallelism(rows: DataFrame) -> DataFrame:
    """Coalesce to a small multiple of the cluster's parallelism, without a shuffle.

    Each task sends its partial sketch to a single merge task. With one task per file split,
    a large table would send a million sketches.
    """
    spark = rows.sparkSession
    return rows.coalesce(
        4 * max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
