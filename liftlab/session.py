"""Session settings the library relies on, and where it stores its tables.

Calendar units are computed in UTC by the library itself, but a UTC session
zone keeps displayed timestamps and CSV text in UTC as well. Adaptive query
execution coalesces small shuffle partitions and splits skewed join
partitions at run time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Session settings recommended for every liftlab job.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

# Session setting naming the shared folder where jobs store their tables.
STORE_CONF = "liftlab.store.dir"


def build_session(app_name: str = "liftlab", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings (the UI stays off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def store_root(spark: SparkSession) -> str:
    """Shared folder for stored tables.

    liftlab.store.dir when set; else a folder under spark.checkpoint.dir; else
    a folder under the session's table warehouse (spark.sql.warehouse.dir).
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        try:
            checkpoint = spark.sparkContext.getCheckpointDir()
        except Exception:
            checkpoint = None
    if checkpoint:
        return os.path.join(checkpoint, "liftlab-store")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "liftlab-store")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a storing job, never reused by another run."""
    return os.path.join(store_root(spark), job, f"run-{uuid.uuid4().hex}")


def _versions(spark: SparkSession, job: str) -> str:
    return os.path.join(store_root(spark), job, "versions")


def published(spark: SparkSession, job: str) -> str | None:
    """Folder of a job's current output, None before the first run."""
    try:
        versions = spark.read.schema("number long, folder string").parquet(_versions(spark, job))
    except AnalysisException:
        return None
    latest = versions.orderBy(F.desc("number"), F.desc("folder")).first()
    return latest.folder if latest else None


def publish(spark: SparkSession, job: str, folder: str) -> None:
    """Makes a complete output folder the job's current one, in place of the earlier one.

    Readers that ask `published` for the folder see one whole output at any
    time. Earlier folders stay until the store's owner removes them.
    """
    number = 0
    if published(spark, job):
        number = spark.read.parquet(_versions(spark, job)).agg(F.max("number")).first()[0] + 1
    spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(
        _versions(spark, job))


def parallelism(spark: SparkSession) -> int:
    """Number of task slots to spread map-side work over (default parallelism)."""
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def dealt_by(df, *keys: str):
    """df dealt by its keys over all shuffle partitions, for tasks that keep the different rows of a partition in memory.

    With the number given, adaptive execution leaves the partitions as they
    are. It would merge them by their compressed size, and ids take few bytes
    there but many in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize(df, folder: str):
    """Writes df as Parquet to a folder of the shared store and returns it read back.

    Used where one intermediate feeds several branches of a job: the work is
    done once and the lineage is cut, so a lost executor recomputes from the
    stored table instead of from the raw input.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Runs independent Spark actions as concurrent jobs and returns their results by name.

    Each task is a function of no arguments that runs one action (a write or
    a count). Spark schedules jobs from several threads side by side, which
    keeps executors busy when each job alone is small; the first failure is
    raised after all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
