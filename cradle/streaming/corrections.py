"""Monitoring windows that are published at once and corrected whenever more of their rows arrive.

Two folders hold the state, both with a partition per hour of request time: the log rows read so far,
and the published windows. A batch adds its rows and replaces the windows of the hours that they
belong to; other hours are neither read nor written, however long the log is. Each partition is
replaced as a whole, so a batch that is run again after a failure, even one in the middle of
writing, ends in the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cradle.operators import monitor as mon
from cradle.sources.tables import REQUEST_LOG
from cradle.streaming import jobs

WINDOWS = ("service_name string, window_start timestamp, requests bigint, request_rate double, "
           "errors_4xx bigint, error_rate double, error_ratio double, p99_latency_ms double")
ROWS = ("log_id bigint, ts timestamp, service_name string, revision string, status bigint, "
        "latency_ms double, hour bigint, batch bigint")


def _replace(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df``, replacing only those partitions that it has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


class WindowCorrector:
    """``foreachBatch`` sink that keeps the window table in ``output`` equal to a batch job over all
    rows read so far. ``rows`` is the folder for these rows. ``period`` must divide an hour.
    """

    def __init__(self, output: str, rows: str, period: int = mon.DEFAULT_PERIOD, q: float = mon.DEFAULT_Q):
        if 3600 % period:
            raise ValueError(f"a period of {period} seconds doesn't divide an hour")
        self.output, self.rows, self.period, self.q = output, rows, period, q

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.floor(F.unix_seconds("ts") / 3600).cast("bigint")
        new = batch.select("log_id", "ts", "service_name", "revision", "status", "latency_ms",
                           hour.alias("hour"), F.lit(batch_id).cast("bigint").alias("batch"))
        _replace(new.distinct().repartition("hour", F.pmod("log_id", F.lit(8))), self.rows, "hour", "batch")
        # At most one value per hour of the log.
        hours = [r.hour for r in new.select("hour").distinct().collect()]
        if not hours:
            return
        folders = [f"{self.rows}/hour={h}" for h in hours]
        kept = spark.read.schema(ROWS).option("basePath", self.rows).parquet(*folders)
        # A log row read again, in this batch or an earlier one, is a copy and counts once.
        once = kept.drop("batch", "hour").distinct()
        windows = jobs.window_totals(once, self.period, self.q)
        table = mon.summarize_windows(windows, self.period).withColumn(
            "hour", F.floor(F.unix_seconds("window_start") / 3600).cast("bigint"))
        _replace(table.repartition("hour"), self.output, "hour")


def published_windows(spark: SparkSession, output: str) -> DataFrame:
    """The window table as it stands."""
    return spark.read.schema(f"{WINDOWS}, hour bigint").parquet(output).drop("hour")


def corrected_windows(spark: SparkSession, source: str | Sequence[str], output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      interval: str = "1 minute") -> StreamingQuery:
    """Start the stream that publishes and corrects windows in ``output``, every ``interval`` when it
    runs without end."""
    stream = jobs.read_stream(spark, source, REQUEST_LOG, max_files_per_trigger)
    sink = WindowCorrector(output, checkpoint.rstrip("/") + "-rows")
    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()
