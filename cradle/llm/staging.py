"""Intermediate tables in the shared folder, and batch limits for Python stages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cradle.session import shared_path

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Staged:
    """A written intermediate table: ``df`` reads it, ``drop`` deletes its files.

    Writing cuts the lineage, so a lost executor repeats only work since the last table,
    and lets Spark delete the shuffle files behind it.
    """

    def __init__(self, df: DataFrame, name: str):
        spark = df.sparkSession
        self.path = shared_path(spark, "staged", f"{name}-{uuid.uuid4().hex}")
        before = spark.conf.get(CLEAN_SHUFFLES, "false")
        spark.conf.set(CLEAN_SHUFFLES, "true")
        try:
            df.write.parquet(self.path)
        finally:
            spark.conf.set(CLEAN_SHUFFLES, before)
        self.df = spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Delete the files that this object wrote."""
        jvm = self.df.sparkSession._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def small_batches(spark: SparkSession, megabytes: int = 8) -> None:
    """Bound the Arrow batches that Python workers receive, whatever the rows' length."""
    spark.conf.set(BATCH_BYTES, str(megabytes << 20))
