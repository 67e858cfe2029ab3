"""Service monitoring from the web request log: windowed request and error rates,
mean per-revision latency percentiles, alerts and incidents.

Windows are tumbling and aligned to the Unix epoch on the request time ``ts``. A
series is (service_name, revision), a null revision being a series of its own.
Delivered-twice rows are copies sharing ``log_id``; they are dropped as exact copies
of the projected row (a hash aggregate that shuffles on the whole row, so a hot
service spreads over many tasks), and the following aggregates combine partially
before their own (small) shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PERIOD = 60
ALERT_PERIOD = 300
ERROR_RATE_THRESHOLD = 0.05
LATENCY_THRESHOLD_MS = 2000.0
LATENCY_DURATION = 300
DEFAULT_Q = 0.99


def window_start(ts: Column | str = "ts", period: int = DEFAULT_PERIOD) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, f"{int(period)} seconds").start


def response_class(status: Column | str = "status") -> Column:
    """Hundreds digit of the status followed by "xx"; null for a null status."""
    s = F.col(status) if isinstance(status, str) else status
    return F.concat(F.floor(s / 100).cast("bigint").cast("string"), F.lit("xx"))


def windowed(log: DataFrame, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Log rows with ``window_start``, one per ``log_id``.

    Rows delivered twice are whole-row copies, so ``distinct`` over the projected
    columns drops them with a hash aggregate, partially before the shuffle.
    """
    rows = log.select("log_id", "service_name", "revision", "status", "latency_ms",
                      window_start("ts", period).alias("window_start"))
    return rows.distinct()


def request_rate(log: DataFrame, period: int = DEFAULT_PERIOD) -> DataFrame:
    w = windowed(log, period)
    return w.groupBy("service_name", "window_start").agg(
        F.count(F.lit(1)).alias("requests")).withColumn(
        "request_rate", F.col("requests") / F.lit(float(period)))


def response_class_counts(log: DataFrame, period: int = DEFAULT_PERIOD) -> DataFrame:
    w = windowed(log, period).withColumn("response_class", response_class())
    return w.groupBy("service_name", "window_start", "response_class").agg(
        F.count(F.lit(1)).alias("requests"))


def error_rate(log: DataFrame, period: int = DEFAULT_PERIOD,
               classes: Sequence[str] = ("4xx",)) -> DataFrame:
    """Requests, errors of the listed classes, errors per second and error ratio."""
    w = windowed(log, period)
    is_error = F.coalesce(response_class().isin(*classes), F.lit(False))
    agg = w.groupBy("service_name", "window_start").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_error).alias("errors"))
    return agg.select("service_name", "window_start", "requests", "errors",
                      (F.col("errors") / F.lit(float(period))).alias("error_rate"),
                      (F.col("errors") / F.col("requests")).alias("error_ratio"))


def _series_quantile(latency: Column, q: float, approx: bool, accuracy: int) -> Column:
    if approx:
        return F.percentile_approx(latency, q, accuracy).cast("double")
    return F.percentile(latency, F.lit(q))


def per_series(w: DataFrame, q: float = DEFAULT_Q, approx: bool = False,
               accuracy: int = 10000) -> DataFrame:
    """Per series and window: requests, 4xx count and the latency quantile.

    The exact quantile is found in two passes with bounded memory per task (see
    ``quantiles``), so a very busy series in one window never has all of its
    latencies held by one task; ``approx`` uses one bounded sketch per series instead.
    """
    from cradle.operators.quantiles import exact_quantile

    is_4xx = F.coalesce(F.col("status").between(400, 499), F.lit(False))
    counts = [F.count(F.lit(1)).alias("requests"), F.count_if(is_4xx).alias("errors_4xx")]
    keys = ("service_name", "revision", "window_start")
    if approx:
        return w.groupBy(*keys).agg(
            *counts, _series_quantile(F.col("latency_ms"), q, True, accuracy).alias("quantile"))
    return exact_quantile(w, "latency_ms", q, keys, name="quantile", extra=counts,
                          carry=("status",))


def latency_quantile_mean(log: DataFrame, period: int = DEFAULT_PERIOD,
                          q: float = DEFAULT_Q, approx: bool = False,
                          accuracy: int = 10000) -> DataFrame:
    """Mean over a service's series of each series' latency quantile, per window.

    Not a quantile over all the service's requests: each series is reduced first
    (exactly with ``percentile``, or with a bounded sketch when ``approx``), then the
    series values are averaged.
    """
    s = per_series(windowed(log, period), q, approx, accuracy)
    return s.groupBy("service_name", "window_start").agg(
        F.count("quantile").alias("series"), F.avg("quantile").alias("p99_latency_ms"))


def service_windows(log: DataFrame, period: int = DEFAULT_PERIOD,
                    q: float = DEFAULT_Q) -> DataFrame:
    """The dashboard row per service and window: rates, 4xx ratio and mean p99."""
    s = per_series(windowed(log, period), q)
    agg = s.groupBy("service_name", "window_start").agg(
        F.sum("requests").alias("requests"), F.sum("errors_4xx").alias("errors_4xx"),
        F.avg("quantile").alias("p99_latency_ms"))
    return summarize_windows(agg, period)


def summarize_windows(agg: DataFrame, period: int = DEFAULT_PERIOD) -> DataFrame:
    p = F.lit(float(period))
    return agg.select(
        "service_name", "window_start", F.col("requests").cast("bigint").alias("requests"),
        (F.col("requests") / p).alias("request_rate"),
        F.col("errors_4xx").cast("bigint").alias("errors_4xx"),
        (F.col("errors_4xx") / p).alias("error_rate"),
        (F.col("errors_4xx") / F.col("requests")).alias("error_ratio"),
        F.col("p99_latency_ms").cast("double").alias("p99_latency_ms"))


def error_alerts(log: DataFrame, period: int = ALERT_PERIOD,
                 threshold: float = ERROR_RATE_THRESHOLD,
                 classes: Sequence[str] = ("4xx",)) -> DataFrame:
    """Windows whose client-error rate per second exceeds ``threshold``."""
    rates = error_rate(log, period, classes)
    return rates.where(F.col("error_rate") > threshold).select(
        "service_name", "window_start", "errors", "error_rate", "error_ratio")


def runs(breaching: DataFrame, period: int, by: Sequence[str] = ("service_name",)) -> DataFrame:
    """Adds ``run_id`` and ``run_windows`` to breaching windows: consecutive windows
    (starts ``period`` apart) of a group form one run.

    Gaps and islands: the window index minus the row number is constant along a run.
    The window is partitioned by service; a service's breaching windows are bounded by
    the time range divided by the period, not by the traffic.
    """
    idx = (F.unix_seconds("window_start") / F.lit(period)).cast("bigint")
    order = Window.partitionBy(*by).orderBy("window_start")
    island = breaching.withColumn("run_id", idx - F.row_number().over(order))
    within = Window.partitionBy(*by, "run_id").orderBy("window_start")
    return island.withColumn("run_windows", F.row_number().over(within).cast("int"))


def latency_alerts(log: DataFrame, period: int = ALERT_PERIOD,
                   threshold: float = LATENCY_THRESHOLD_MS,
                   duration: int = LATENCY_DURATION, q: float = DEFAULT_Q) -> DataFrame:
    """Windows where the mean p99 has exceeded ``threshold`` for ``duration`` seconds,
    that is in ``duration / period + 1`` consecutive windows."""
    needed = int(duration // period) + 1
    lat = latency_quantile_mean(log, period, q)
    breaching = lat.where(F.col("p99_latency_ms") > threshold)
    r = runs(breaching, period)
    return r.where(F.col("run_windows") >= needed).select(
        "service_name", "window_start", "p99_latency_ms", "run_windows")


def incidents(log: DataFrame, period: int = ALERT_PERIOD,
              error_threshold: float = ERROR_RATE_THRESHOLD,
              latency_threshold: float = LATENCY_THRESHOLD_MS,
              duration: int = LATENCY_DURATION, q: float = DEFAULT_Q) -> DataFrame:
    """Maximal runs of breaching windows per service and alert kind."""
    needed = int(duration // period) + 1
    w = windowed(log, period)
    s = per_series(w, q)
    agg = s.groupBy("service_name", "window_start").agg(
        F.sum("errors_4xx").alias("errors"), F.avg("quantile").alias("p99"))
    errors = agg.where(F.col("errors") / F.lit(float(period)) > error_threshold).select(
        "service_name", F.lit("error_rate").alias("kind"), "window_start",
        (F.col("errors") / F.lit(float(period))).alias("value"))
    slow = agg.where(F.col("p99") > latency_threshold).select(
        "service_name", F.lit("latency").alias("kind"), "window_start",
        F.col("p99").alias("value"))
    r = runs(errors.unionByName(slow), period, by=("service_name", "kind"))
    inc = r.groupBy("service_name", "kind", "run_id").agg(
        F.min("window_start").alias("started_at"), F.max("window_start").alias("last"),
        F.count(F.lit(1)).cast("int").alias("windows"), F.max("value").alias("peak"))
    fired = (F.col("kind") == "error_rate") | (F.col("windows") >= needed)
    return inc.select("service_name", "kind", "started_at",
                      (F.col("last") + F.expr(f"INTERVAL {int(period)} SECONDS")).alias("ended_at"),
                      "windows", F.col("peak").cast("double"), fired.alias("fired"))


def ingestion_lateness(log: DataFrame, allowed_seconds: int = 600) -> DataFrame:
    """Per service and hour of request time: rows (one per log_id), rows arriving
    more than ``allowed_seconds`` after their request time, their share, and the
    exact median and 99th percentile of the arrival delay in seconds.

    This is the evidence for choosing a stream's lateness allowance: rows beyond it
    may be dropped by the streaming jobs.
    """
    from cradle.operators.quantiles import exact_quantiles

    once = log.select("log_id", "service_name", "ts", "ingested_at").distinct()
    delay = (F.unix_micros("ingested_at") - F.unix_micros("ts")) / F.lit(1e6)
    from cradle.functions.serving import utc_hour

    rows = once.select("service_name", utc_hour("ts").alias("hour"),
                       delay.alias("delay_s"))
    late = F.col("delay_s") > allowed_seconds
    counts = [F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")]
    out = exact_quantiles(rows, "delay_s", [0.5, 0.99], ["p50_delay_s", "p99_delay_s"],
                          ("service_name", "hour"), extra=counts, carry=("delay_s",))
    return out.select("service_name", "hour", "rows", "late_rows",
                      (F.col("late_rows") / F.col("rows")).alias("late_share"),
                      "p50_delay_s", "p99_delay_s")
