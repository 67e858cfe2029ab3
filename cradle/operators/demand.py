"""How many instances a service needs at its busiest moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cradle.operators import monitor as mon

CONCURRENCY = 80
MAX_INSTANCES = 2
#: Longer requests count as lasting this many microseconds, about 30 years.
LONGEST = 10**15


def instance_demand(log: DataFrame, period: int = mon.DEFAULT_PERIOD, concurrency: int = CONCURRENCY,
                    max_instances: int = MAX_INSTANCES) -> DataFrame:
    """Requests, most requests in progress at once, and instances needed per service and window.

    A request adds one when it starts and takes it away when it ends. Changes are summed per moment
    first, and windows are only linked by their sums: a window starts from what all earlier ones left
    open, so a busy service is spread over as many tasks as it has windows.
    """
    at = F.unix_micros("ts")
    length = F.least(F.round(F.col("latency_ms") * 1000), F.lit(float(LONGEST)))
    lasts = F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms") & (length >= 1)
    once = log.select("log_id", "service_name", "ts", "latency_ms").distinct()
    size = period * 1_000_000
    change = lambda moment, step, started: F.struct(moment.alias("at"), F.lit(step).alias("step"), F.lit(started).alias("started"))
    window_of = lambda moment: moment - F.pmod(moment, F.lit(size))
    # The change of 0 at a window's start shows what is still in progress there.
    always = F.array(change(at, 0, 1), change(window_of(at), 0, 0))
    changes = F.when(lasts, F.concat(always, F.array(change(at, 1, 0), change(at + length.cast("bigint"), -1, 0)))).otherwise(always)
    moments = (once.select("service_name", F.inline(changes)).groupBy("service_name", "at")
               .agg(F.sum("step").alias("step"), F.sum("started").alias("started"))
               .withColumn("window", window_of(F.col("at"))))
    earlier = Window.partitionBy("service_name").orderBy("window").rowsBetween(Window.unboundedPreceding, -1)
    windows = moments.groupBy("service_name", "window").agg(F.sum("step").alias("step"), F.sum("started").alias("requests"))
    windows = windows.select("service_name", "window", "requests", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("open"))
    so_far = Window.partitionBy("service_name", "window").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (moments.withColumn("busy", F.sum("step").over(so_far)).groupBy("service_name", "window")
             .agg(F.max("busy").alias("busy")))
    peak = F.col("open") + F.col("busy")
    instances = F.ceil(peak / concurrency)
    return windows.where("requests > 0").join(peaks, ["service_name", "window"]).select(
        "service_name", F.timestamp_micros("window").alias("window_start"), "requests", peak.alias("peak"),
        instances.alias("instances"), (instances > max_instances).alias("over_limit"))
