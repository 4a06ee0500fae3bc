"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.fieldreport.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings for report runs: UTC wall-clock timestamps, adaptive execution (coalescing
# small shuffles, splitting skewed join partitions, choosing broadcast joins from
# runtime sizes) and Arrow for the few pandas helpers.
RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    When the session names none, a folder under the warehouse is used and registered,
    so lineage can still be cut with checkpoint().
    """
    path = _conf(spark, CHECKPOINT_CONF)
    if path is None:
        path = f"{warehouse_dir(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root of report outputs: spark.fieldreport.output.dir, else a folder in the warehouse."""
    return (_conf(spark, OUTPUT_DIR_CONF) or f"{warehouse_dir(spark)}/fieldreport").rstrip("/")


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def materialize(df):
    """Write `df` to the shared checkpoint folder and continue from there.

    Used for the roster-sized tables (employees, their camps, a preset's summary) that
    a report reads in many branches: lineage is cut, so neither the fact aggregation
    nor the roster parsing runs again per branch, and a lost executor re-reads the
    checkpoint instead of recomputing it.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first so that writing the checkpoint files reads the computed partitions
    # instead of running the plan a second time.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def side_by_side(*steps: Callable[[], object]) -> None:
    """Run steps that do not depend on each other at the same time; the first error of any is raised.

    A small report takes a few tasks and longer to plan than to compute, so that one alone leaves most of the
    cluster idle.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        for running in [pool.submit(inheritable_thread_target(SparkSession.active())(step)) for step in steps]:
            running.result()
