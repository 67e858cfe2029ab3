"""Batch monitoring jobs over the web service's request log."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cradle.operators import demand
from cradle.operators import monitor as mon
from cradle.operators.latency_history import LatencyHistory
from cradle.plans.common import save, table
from cradle.session import shared_path
from cradle.sources.tables import table_path

WINDOWS_TABLE = "service_windows"


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "request_log")


def request_rate(spark: SparkSession, source_dir: str,
                 period: int = mon.DEFAULT_PERIOD) -> DataFrame:
    return mon.request_rate(_log(spark, source_dir), period)


def response_class_counts(spark: SparkSession, source_dir: str,
                          period: int = mon.DEFAULT_PERIOD) -> DataFrame:
    return mon.response_class_counts(_log(spark, source_dir), period)


def error_rate(spark: SparkSession, source_dir: str, period: int = mon.DEFAULT_PERIOD,
               classes: Sequence[str] = ("4xx",)) -> DataFrame:
    return mon.error_rate(_log(spark, source_dir), period, classes)


def latency_p99_mean(spark: SparkSession, source_dir: str, period: int = mon.DEFAULT_PERIOD,
                     q: float = mon.DEFAULT_Q) -> DataFrame:
    return mon.latency_quantile_mean(_log(spark, source_dir), period, q)


def latency_p99_approx(spark: SparkSession, source_dir: str,
                       period: int = mon.DEFAULT_PERIOD, q: float = mon.DEFAULT_Q,
                       accuracy: int = 10000) -> DataFrame:
    """As :func:`latency_p99_mean` with a bounded percentile sketch per series."""
    return mon.latency_quantile_mean(_log(spark, source_dir), period, q, approx=True,
                                     accuracy=accuracy)


def error_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.error_alerts(_log(spark, source_dir))


def latency_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.latency_alerts(_log(spark, source_dir))


def alert_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.incidents(_log(spark, source_dir))


def monitor_service_windows(spark: SparkSession, source_dir: str,
                            period: int = mon.DEFAULT_PERIOD) -> DataFrame:
    """The dashboard's window table, replaced on each run."""
    return save(mon.service_windows(_log(spark, source_dir), period), WINDOWS_TABLE)


def ingestion_lateness_report(spark: SparkSession, source_dir: str,
                              allowed_seconds: int = 600) -> DataFrame:
    """How late log rows arrive, per service and hour, against the stream allowance."""
    return mon.ingestion_lateness(_log(spark, source_dir), allowed_seconds)


def latency_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly and daily latency percentiles, after adding what the log has had since the last run."""
    tag = hashlib.sha1(table_path(source_dir, "request_log").encode("utf-8")).hexdigest()[:12]
    history = LatencyHistory(spark, shared_path(spark, "latency_history", tag))
    history.add(_log(spark, source_dir))
    return history.periods()


def instance_demand(spark: SparkSession, source_dir: str, period: int = mon.DEFAULT_PERIOD,
                    concurrency: int = demand.CONCURRENCY, max_instances: int = demand.MAX_INSTANCES) -> DataFrame:
    """Instances that each web service needs at its busiest moments, against its limit."""
    return demand.instance_demand(_log(spark, source_dir), period, concurrency, max_instances)
