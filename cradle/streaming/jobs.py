"""Structured Streaming versions of request scoring and service monitoring.

Streams read Parquet files with a declared schema, in arrival (file) order. Scoring
deduplicates on ``request_id`` in the state store and appends to a Parquet sink, so
a restart from the checkpoint neither loses nor repeats a request. Monitoring sets a
watermark on the request time and drops delivered-twice rows on (log_id, ts), which
keeps dedup state bounded by the lateness; windows are emitted once closed, through
chained aggregations (per series, then per service) in append mode.

Sustained-latency alerts need the run of consecutive breaching windows per service,
which spans micro-batches: a ``foreachBatch`` sink keeps the last breaching window of
each service (one row per service) as a versioned table next to the output, so a
replayed batch reads the same state and overwrites its own output partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cradle.functions import requests as rq
from cradle.operators import monitor as mon
from cradle.session import path_status
from cradle.sources.tables import PREDICTION_REQUESTS, REQUEST_LOG

DEFAULT_LATENESS = "10 minutes"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str | Sequence[str], schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet folders or single Parquet files, in any store."""
    if not isinstance(path, str):
        first, *rest = (read_stream(spark, p, schema, max_files_per_trigger) for p in path)
        for other in rest:
            first = first.unionByName(other)
        return first
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    status = path_status(spark, path)
    if status is not None and status.isFile():
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, STATE_STORE)


def start_to_parquet(df: DataFrame, output: str, checkpoint: str,
                     available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file-sink semantics."""
    w = (df.writeStream.format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


# --- scoring -------------------------------------------------------------------------

def scored_request_stream(requests: DataFrame) -> DataFrame:
    """One scored row per distinct request id, as the batch scoring job gives it."""
    from cradle.plans.requests import score

    once = requests.dropDuplicates(["request_id"])
    return score(rq.validate_requests(rq.encode_requests(once)))


def score_requests(spark: SparkSession, source: str, output: str, checkpoint: str,
                   max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    use_rocksdb(spark)
    stream = read_stream(spark, source, PREDICTION_REQUESTS, max_files_per_trigger)
    return start_to_parquet(scored_request_stream(stream), output, checkpoint, available_now)


# --- monitoring ----------------------------------------------------------------------

def log_once(log: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Watermarked log with copies (same log_id and ts) dropped."""
    return log.withWatermark("ts", lateness).dropDuplicates(["log_id", "ts"])


def _series_windows(log: DataFrame, period: int, q: float) -> DataFrame:
    is_4xx = F.coalesce(F.col("status").between(400, 499), F.lit(False))
    return log.groupBy(F.window("ts", f"{period} seconds"), "service_name", "revision").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_4xx).alias("errors_4xx"),
        F.percentile("latency_ms", F.lit(q)).alias("quantile"))


def _service_windows(series: DataFrame, period: int) -> DataFrame:
    agg = series.groupBy(F.window(F.window_time("window"), f"{period} seconds"),
                         "service_name").agg(
        F.sum("requests").alias("requests"), F.sum("errors_4xx").alias("errors_4xx"),
        F.count("quantile").alias("series"), F.avg("quantile").alias("p99_latency_ms"))
    return agg.withColumn("window_start", F.col("window.start")).drop("window")


def window_totals(once: DataFrame, period: int, q: float) -> DataFrame:
    """Windows per service: requests, 4xx errors and the mean latency quantile of its series."""
    return _service_windows(_series_windows(once, period, q), period)


def service_totals(log: DataFrame, period: int, q: float, lateness: str) -> DataFrame:
    """As :func:`window_totals`, for closed windows of a watermarked log."""
    return window_totals(log_once(log, lateness), period, q)


def service_window_stream(log: DataFrame, period: int = mon.DEFAULT_PERIOD,
                          q: float = mon.DEFAULT_Q,
                          lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Closed dashboard windows, with the columns of the batch window table."""
    agg = service_totals(log, period, q, lateness)
    return mon.summarize_windows(agg, period)


def error_alert_stream(log: DataFrame, period: int = mon.ALERT_PERIOD,
                       threshold: float = mon.ERROR_RATE_THRESHOLD,
                       classes: Sequence[str] = ("4xx",),
                       lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Closed windows whose client-error rate exceeds the threshold."""
    once = log_once(log, lateness)
    is_error = F.coalesce(mon.response_class().isin(*classes), F.lit(False))
    agg = once.groupBy(F.window("ts", f"{period} seconds"), "service_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_error).alias("errors"))
    rates = agg.select("service_name", F.col("window.start").alias("window_start"),
                       "errors", (F.col("errors") / F.lit(float(period))).alias("error_rate"),
                       (F.col("errors") / F.col("requests")).alias("error_ratio"))
    return rates.where(F.col("error_rate") > threshold)


def latency_window_stream(log: DataFrame, period: int = mon.ALERT_PERIOD,
                          q: float = mon.DEFAULT_Q,
                          lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Closed windows with the mean per-series latency quantile."""
    agg = service_totals(log, period, q, lateness)
    return agg.select("service_name", "window_start", "p99_latency_ms")


class LatencyRunTracker:
    """``foreachBatch`` sink that turns closed breaching windows into alerts.

    State is the last breaching window and its run length per service, stored as a
    small Parquet table per batch id; alerts go to ``output/batch_id=<id>``. Both are
    overwritten when a batch is replayed, so output is exactly once.
    """

    def __init__(self, output: str, state: str, period: int = mon.ALERT_PERIOD,
                 threshold: float = mon.LATENCY_THRESHOLD_MS,
                 duration: int = mon.LATENCY_DURATION):
        self.output, self.state = output.rstrip("/"), state.rstrip("/")
        self.period, self.threshold = period, threshold
        self.needed = int(duration // period) + 1

    def _previous_state(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if path_status(spark, self.state) is None:
            return None
        versions = (spark.read.parquet(self.state).where(F.col("batch_id") < batch_id)
                    .agg(F.max("batch_id")).first()[0])
        if versions is None:
            return None
        return (spark.read.parquet(self.state).where(F.col("batch_id") == versions)
                .drop("batch_id"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where(F.col("p99_latency_ms") > self.threshold).select(
            "service_name", "window_start", "p99_latency_ms",
            F.lit(None).cast("int").alias("carried"))
        prev = self._previous_state(spark, batch_id)
        rows = new if prev is None else prev.select(
            "service_name", "window_start", F.lit(None).cast("double").alias("p99_latency_ms"),
            F.col("run_windows").cast("int").alias("carried")).unionByName(new)
        idx = (F.unix_seconds("window_start") / F.lit(self.period)).cast("bigint")
        order = Window.partitionBy("service_name").orderBy("window_start")
        island = rows.withColumn("__run", idx - F.row_number().over(order))
        within = Window.partitionBy("service_name", "__run").orderBy("window_start")
        base = F.first("carried").over(within.rowsBetween(Window.unboundedPreceding,
                                                          Window.unboundedFollowing))
        runs = island.withColumn(
            "run_windows",
            (F.row_number().over(within) + F.coalesce(base - 1, F.lit(0))).cast("int"))
        runs = runs.cache()
        fired = runs.where(F.col("carried").isNull() & (F.col("run_windows") >= self.needed))
        (fired.select("service_name", "window_start", "p99_latency_ms", "run_windows")
         .write.mode("overwrite").parquet(f"{self.output}/batch_id={batch_id}"))
        last = Window.partitionBy("service_name").orderBy(F.col("window_start").desc())
        tail = (runs.withColumn("__last", F.row_number().over(last)).where("__last = 1")
                .select("service_name", "window_start", "run_windows"))
        tail.write.mode("overwrite").parquet(f"{self.state}/batch_id={batch_id}")
        runs.unpersist()


def latency_alerts(spark: SparkSession, source: str | Sequence[str], output: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Start the sustained-latency alert stream; alerts land in ``output``."""
    stream = read_stream(spark, source, REQUEST_LOG, max_files_per_trigger)
    windows = latency_window_stream(stream, lateness=lateness)
    tracker = LatencyRunTracker(output, checkpoint.rstrip("/") + "-runs")
    w = windows.writeStream.foreachBatch(tracker).option(
        "checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def service_windows(spark: SparkSession, source: str | Sequence[str], output: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    stream = read_stream(spark, source, REQUEST_LOG, max_files_per_trigger)
    return start_to_parquet(service_window_stream(stream, lateness=lateness), output,
                            checkpoint, available_now)


def error_alerts(spark: SparkSession, source: str | Sequence[str], output: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    stream = read_stream(spark, source, REQUEST_LOG, max_files_per_trigger)
    return start_to_parquet(error_alert_stream(stream, lateness=lateness), output,
                            checkpoint, available_now)
