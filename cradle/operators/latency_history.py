"""Long-term latency percentiles from stored summaries of bounded size.

Each portion of the request log leaves a KLL sketch of its latencies for every series and minute. Hours
and days are merged from the sketches, so no latency is read again. Which rows have been counted is
known from their log ids alone, kept by day: a row delivered again, in whatever portion, counts once.

A portion is written below a folder of its own and counts only once it is listed as complete, so a job
that was lost half-way can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.functions.serving import utc_date
from cradle.session import path_status

#: Size of a sketch. Its rank error is about 0.13 % with a probability of 99 %.
SKETCH_SIZE = 4096
QUANTILES = {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95, "p99_latency_ms": 0.99}
GRAINS = {"hour": 3600, "day": 86400}
MINUTES = ("service_name string, revision string, minute long, requests long, measured long, "
           "latencies binary, portion string")


class LatencyHistory:
    """Summaries of a request log below ``root``, a folder of their own in the shared store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.minutes, self.ids, self.complete = (f"{root}/{x}" for x in ("minutes", "ids", "complete"))

    def _read(self, path: str, schema: str) -> DataFrame:
        """Rows of complete portions."""
        if path_status(self.spark, self.complete) is None:
            return self.spark.createDataFrame([], schema)
        done = self.spark.read.schema("portion string").parquet(self.complete)
        return self.spark.read.schema(schema).parquet(path).join(done, "portion", "left_semi")

    def add(self, log: DataFrame) -> None:
        """Count the rows of a portion that no complete portion has had."""
        portion = uuid.uuid4().hex
        latency = F.when(~F.isnan("latency_ms"), F.col("latency_ms"))
        rows = log.select("log_id", utc_date("ts").alias("day"), "service_name", "revision",
                          F.floor(F.unix_seconds("ts") / 60).alias("minute"), latency.alias("latency_ms")).distinct()
        known = self._read(self.ids, "log_id long, day date, portion string").select("log_id", "day")
        new = rows.join(known, ["log_id", "day"], "left_anti").persist()
        try:
            new.select("log_id", "day", F.lit(portion).alias("portion")).write.mode("append").partitionBy(
                "portion", "day").parquet(self.ids)
            sketches = new.groupBy("service_name", "revision", "minute").agg(
                F.count("*").alias("requests"), F.count("latency_ms").alias("measured"),
                F.kll_sketch_agg_double("latency_ms", SKETCH_SIZE).alias("latencies"))
            sketches.withColumn("portion", F.lit(portion)).write.mode("append").partitionBy("portion").parquet(self.minutes)
        finally:
            new.unpersist()
        self.spark.createDataFrame([(portion,)], "portion string").coalesce(1).write.mode("append").parquet(self.complete)

    def periods(self) -> DataFrame:
        """Requests and latency percentiles of every series, hour by hour and day by day."""
        rows = self._read(self.minutes, MINUTES)
        grain = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.lit(n).alias("seconds")) for g, n in GRAINS.items()]))
        rows = rows.withColumn("g", grain)
        start = F.timestamp_seconds(F.floor(F.col("minute") * 60 / F.col("g.seconds")) * F.col("g.seconds"))
        merged = rows.groupBy("service_name", "revision", F.col("g.grain").alias("grain"), start.alias("period_start")).agg(
            F.sum("requests").alias("requests"), F.sum("measured").alias("measured"),
            F.kll_merge_agg_double(F.when(F.col("measured") > 0, F.col("latencies"))).alias("latencies"))

        def percentile(q: float) -> Column:
            return F.when(F.col("measured") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(q)))

        return merged.select("service_name", "revision", "grain", "period_start", "requests", "measured",
                             *[percentile(q).alias(name) for name, q in QUANTILES.items()])
