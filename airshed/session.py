"""Spark session settings and the shared work folder.

Jobs that write tables or stream state need a folder every executor can
reach.  It is taken from the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which a
cluster points at shared storage.  Only a local-mode session without one
gets a private temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "airshed", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests).

    In local mode the driver is the only executor, so it gets 8 GiB unless
    ``extra`` says otherwise (it takes effect when this call starts the JVM).
    """
    b = SparkSession.builder.master(master).appName(app_name)
    local = {"spark.driver.memory": "8g"} if master.startswith("local") else {}
    for k, v in {**RECOMMENDED_CONF, **local, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local mode if absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="airshed-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/airshed-work/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    elif path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """The rows for a query that uses them in several places; released after it, and recomputed only where lost.

    They are computed before the query begins.  Its parts start together, so
    on a cluster each of them would else compute the rows for itself.  They
    wait on the executors' disks and take no memory from the query.
    """
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to and read from the shared work folder, which ends their lineage."""
    path = work_folder(rows.sparkSession, name) + "/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
