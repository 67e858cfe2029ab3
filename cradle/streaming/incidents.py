"""Alert incidents on live traffic: runs of breaching windows, reported once each when they are over.

Closed windows of the request log go to one state per service and alert kind. It holds the running
incident and nothing else. A timer on event time ends the incident as soon as the window after its last
one has closed without a breach, so no later row can make it grow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructType

from cradle.operators import monitor as mon
from cradle.sources.tables import REQUEST_LOG
from cradle.streaming import jobs

INCIDENTS = ("service_name string, kind string, started_at timestamp, ended_at timestamp, "
             "windows int, peak double, fired boolean")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class IncidentTracker(StatefulProcessor):
    """Joins breaching windows of one service and kind to incidents.

    Times are whole seconds since 1970. ``needed`` has the number of windows from which a kind's
    incident counts as fired.
    """

    def __init__(self, period: int, needed: dict[str, int]):
        self.period, self.needed = period, needed

    def init(self, handle: StatefulProcessorHandle) -> None:
        state = StructType().add("started", LongType()).add("last", LongType()).add("windows", LongType()).add("peak", DoubleType())
        self.handle = handle
        self.running = handle.getValueState("running", state)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        running = self.running.get() if self.running.exists() else None
        if running is not None:
            self.handle.deleteTimer(self._over(running[1]))
        for start, value in sorted((r.start, r.value) for r in rows):
            if running is not None and start == running[1] + self.period:
                running = (running[0], start, running[2] + 1, max(running[3], value))
                continue
            if running is not None:
                yield self._incident(key, running)
            running = (start, start, 1, value)
        self.running.update(tuple(running))
        self.handle.registerTimer(self._over(running[1]))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield self._incident(key, self.running.get())
        self.running.clear()

    def close(self) -> None:
        pass

    def _over(self, last: int) -> int:
        """When the window after the last one has closed, in milliseconds."""
        return (last + 2 * self.period) * 1000

    def _incident(self, key: tuple, running: Sequence) -> Row:
        started, last, windows, peak = running
        at = lambda seconds: EPOCH + timedelta(seconds=seconds)
        return Row(service_name=key[0], kind=key[1], started_at=at(started), ended_at=at(last + self.period),
                   windows=int(windows), peak=peak, fired=windows >= self.needed[key[1]])


def incident_stream(log: DataFrame, period: int = mon.ALERT_PERIOD,
                    error_threshold: float = mon.ERROR_RATE_THRESHOLD,
                    latency_threshold: float = mon.LATENCY_THRESHOLD_MS,
                    duration: int = mon.LATENCY_DURATION, q: float = mon.DEFAULT_Q,
                    lateness: str = jobs.DEFAULT_LATENESS) -> DataFrame:
    """Incidents that are over, with the columns of the batch report."""
    windows = jobs.service_totals(log, period, q, lateness)
    values = F.array(
        F.struct(F.lit("error_rate").alias("kind"), (F.col("errors_4xx") / F.lit(float(period))).alias("value"),
                 F.lit(error_threshold).alias("threshold")),
        F.struct(F.lit("latency").alias("kind"), F.col("p99_latency_ms").alias("value"),
                 F.lit(float(latency_threshold)).alias("threshold")))
    breaching = windows.select("service_name", F.unix_seconds("window_start").alias("start"),
                               F.explode(values).alias("x")).where("x.value > x.threshold")
    tracker = IncidentTracker(period, {"error_rate": 1, "latency": int(duration // period) + 1})
    return breaching.select("service_name", "x.kind", "start", "x.value").groupBy("service_name", "kind").transformWithState(
        tracker, INCIDENTS, "Append", "EventTime")


def alert_incidents(spark: SparkSession, source: str | Sequence[str], output: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    lateness: str = jobs.DEFAULT_LATENESS) -> StreamingQuery:
    """Start the incident stream; incidents are appended to ``output``."""
    jobs.use_rocksdb(spark)
    stream = jobs.read_stream(spark, source, REQUEST_LOG, max_files_per_trigger)
    return jobs.start_to_parquet(incident_stream(stream, lateness=lateness), output, checkpoint, available_now)
