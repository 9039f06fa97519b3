"""Spark session settings and shared working folders.

Jobs that write (loads, exports, streams, extracts) put their files under the cluster's shared checkpoint
folder, `spark.checkpoint.dir`, never on a machine-local temporary path. The folder is read from the session;
callers that run without one (tests, a laptop) set it when they build the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings for production-size runs: adaptive execution re-plans joins from runtime sizes (a side is
# broadcast only when its measured size is under the threshold), splits skewed join partitions and
# coalesces small shuffle partitions; the RocksDB state store keeps streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Recording the Python call site of every DataFrame function costs a JVM round trip per call while plans
    # are built; error messages still name the failing expression without it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "revlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Settings that hold for what is started inside the block; the session's own are put back after it."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set with `setCheckpointDir`)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach "
            "(HDFS, S3, a shared mount) before running jobs that write")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/revlens/{job}/{uuid.uuid4().hex}"
