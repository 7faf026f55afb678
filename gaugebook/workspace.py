"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gaugebook.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.gaugebook.runFolder"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="gaugebook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    app_dir = (
        f"{get_checkpoint_dir(spark)}/gaugebook-{spark.sparkContext.applicationId}"
    )
    return spark.conf.get(_RUN_FOLDER_SETTING, app_dir)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current run's scratch directory."""
    return f"{_get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit.

    DataFrames created in the context may read from that directory, so do not use them afterwards.
    """
    previous_dir = _get_run_folder(spark)
    with Folder(spark, get_checkpoint_dir(spark)).new_subfolder("gaugebook") as folder:
        spark.conf.set(_RUN_FOLDER_SETTING, folder.path)
        try:
            yield
        finally:
            spark.conf.set(_RUN_FOLDER_SETTING, previous_dir)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame that reads them back.

    Unlike a cache, the result cannot be recomputed from changed inputs after an executor is lost,
    and the optimizer has accurate size statistics for it.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_aggregate(
    rows: DataFrame, label: str, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Return the result of :func:`materialize` and an aggregate computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, agg_expr.alias("total")), label
    )
    return materialized_df, observation.get["total"]


@contextmanager
def in_background(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run a Spark action in a background thread and wait for it when the context exits."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
