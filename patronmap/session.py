"""Helpers for Spark session setup, shared storage of intermediate results, and concurrent actions."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from patronmap.errors import SettingsError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_shared_dir_lock = threading.Lock()


def session_builder(app_name: str = "patronmap") -> SparkSession.Builder:
    """Return a session builder configured for these jobs. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    Only a local-mode session may leave it unset, in which case a temporary directory is created and
    removed when the process exits.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = sc.getCheckpointDir() or ""
        shared_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or checkpoint_dir
            or _create_temp_dir(sc.master)
        ).rstrip("/")
        if (
            not checkpoint_dir
            or f"{urlparse(shared_dir).path}/" not in f"{checkpoint_dir}/"
        ):
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def _create_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise SettingsError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} share."
        )
    temp_dir = tempfile.mkdtemp(prefix="patronmap-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def written(table: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, giving the planner accurate size statistics.

    A checkpoint retains its plan's size estimate, and a join multiplies the estimates of its inputs. In a loop that
    joins a DataFrame to one derived from it, the estimate's digit count doubles each iteration and exhausts the heap.
    """
    path = new_work_dir(table.sparkSession, prefix)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed from their lineage."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is also used to size salts and value ranges."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(table: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Repartition by the given keys into at least ``min_partitions`` partitions.

    Without an explicit count, AQE coalesces partitions by compressed size, which is a poor proxy for memory use.
    The count is therefore left to Spark only when all the data would fit in a single task.
    """
    if min_partitions <= 1:
        return table.repartition(*keys)
    spark = table.sparkSession
    return table.repartition(
        max(
            min_partitions,
            min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
        ),
        *keys,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle.

    Waits for every action to finish, then returns the results in order or raises the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
