"""Spark session settings and the shared folder where jobs keep their tables."""

from __future__ import annotations

import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins (a side
# is broadcast only when its measured size is under the threshold) and splits
# skewed shuffle partitions; ANSI mode stays on, so lenient parsing is explicit.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "altimark", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without it gets
    a private temporary folder; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="altimark-")
    sc.setCheckpointDir(folder)
    return folder


# Largest part of a table that a task may hold to look up the rows of a larger one.
HASH_JOIN_BYTES = 128 << 20


def join_by_hash(spark: SparkSession) -> None:
    """Join by hash tables instead of sorting where their measured parts are small, from now on in this session.

    Tables too large to broadcast, such as the athletes of a large load, are still small beside
    the result lines, which would otherwise be sorted for every join.
    """
    spark.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", str(HASH_JOIN_BYTES))


def run_together(jobs: dict[str, callable]) -> dict[str, DataFrame]:
    """Run independent table jobs as concurrent Spark jobs and return their stored tables.

    Each callable builds and writes one table; Spark schedules their stages
    side by side, so small tables do not leave the cluster idle while a large
    one runs. The first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}
