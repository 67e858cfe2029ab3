"""Spark session defaults and the shared folder for checkpoints and output tables."""

from __future__ import annotations

import logging
import os
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the jobs rely on: UTC timestamps, adaptive re-planning (partition coalescing
# and skew splitting), Arrow for the pandas UDF path, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # One BLAS thread per Python task: Spark already runs one task per core.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}

_SHARED_ROOTS: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "cradle",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and output tables live below it. On a local
    master with the setting absent, a fresh folder is made once per context; on a
    cluster the setting is required, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = id(sc._jsc)
    if key in _SHARED_ROOTS:
        return _SHARED_ROOTS[key]
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="cradle-")
    sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", root)
    _SHARED_ROOTS[key] = root
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared root."""
    return "/".join([shared_root(spark), *parts])


def path_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder in any store, or None if there is none."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(where) if files.exists(where) else None
