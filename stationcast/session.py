"""Spark session setup, and helpers for checkpointing and concurrent job submission."""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Snapshots compress to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each cycle reuses more generated classes than the default codegen cache of 100 entries can hold.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Per-session class loaders slow down class lookup in each of the many short training tasks.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("stationcast").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The scratch folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stationcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package root to the Python workers' ``PYTHONPATH``, so that a checkout runs without installation."""
    worker_env = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if package_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, package_root])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that, unlike one built from an empty list, needs no Python worker."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def map_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool, and return the results in input order.

    Training is a sequence of short stages, so submitting Spark jobs concurrently greatly improves cluster utilization.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, one thread each, and return their results in input order."""
    return map_in_parallel(spark, lambda step: step(), steps, at_once=len(steps))
