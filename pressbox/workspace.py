"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pressbox.errors import PressboxError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")

_intermediate_paths: ContextVar[list[str]] = ContextVar("steps")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise PressboxError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pressbox-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(
    spark: SparkSession, purpose: str, base_dir: str | None = None
) -> str:
    """Return a unique path under ``base_dir``, which defaults to the checkpoint directory."""
    return f"{str(base_dir or get_checkpoint_dir(spark)).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str = "table") -> DataFrame:
    """Like :func:`materialize`, but write ``rows`` to Parquet and read them back.

    This gives downstream stages column pruning, input partitions suited to the table's size,
    and size statistics for choosing a join strategy.
    """
    path = make_unique_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    _intermediate_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_result(compute: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it wrote."""
    temp_paths: list[str] = []
    token = _intermediate_paths.set(temp_paths)
    try:
        df = compute()
    finally:
        _intermediate_paths.reset(token)
    result = stored(df, purpose)
    spark = df.sparkSession
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, temp_paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
