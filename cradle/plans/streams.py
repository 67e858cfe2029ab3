"""Streaming jobs run to the end of the available input (``availableNow``).

Each job keeps its checkpoint and output below the shared folder, keyed by the
source it reads, so running it again resumes from the checkpoint instead of
starting over; the result is the output table read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cradle.session import path_status, shared_path
from cradle.sources.tables import table_path
from cradle.streaming import corrections, incidents, jobs, unanswered


def stream_dirs(spark: SparkSession, job: str, source: str | Sequence[str]) -> tuple[str, str]:
    """(output, checkpoint) folders of ``job`` reading one source or several."""
    tag = hashlib.sha1((source if isinstance(source, str) else "|".join(source)).encode("utf-8")).hexdigest()[:12]
    base = shared_path(spark, "streams", job, tag)
    return f"{base}/output", f"{base}/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def score_requests_from(spark: SparkSession, source: str) -> DataFrame:
    """Score requests arriving under ``source`` (a Parquet file or folder)."""
    output, checkpoint = stream_dirs(spark, "score_requests", source)
    _run(jobs.score_requests(spark, source, output, checkpoint))
    return spark.read.parquet(output)


def score_requests_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The request table read as a stream, scored like the batch job."""
    return score_requests_from(spark, table_path(source_dir, "prediction_requests"))


def monitor_windows_from(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Closed 60-second dashboard windows of the request log under ``source``."""
    output, checkpoint = stream_dirs(spark, "service_windows", source)
    _run(jobs.service_windows(spark, source, output, checkpoint))
    return spark.read.parquet(output)


def error_alerts_from(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    output, checkpoint = stream_dirs(spark, "error_alerts", source)
    _run(jobs.error_alerts(spark, source, output, checkpoint))
    return spark.read.parquet(output)


def latency_alerts_from(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    output, checkpoint = stream_dirs(spark, "latency_alerts", source)
    _run(jobs.latency_alerts(spark, source, output, checkpoint))
    schema = ("service_name string, window_start timestamp, p99_latency_ms double, "
              "run_windows int")
    if path_status(spark, output) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output)


def alert_incidents_from(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Incidents of the request log under ``source`` that are over."""
    output, checkpoint = stream_dirs(spark, "alert_incidents", source)
    _run(incidents.alert_incidents(spark, source, output, checkpoint))
    return spark.read.schema(incidents.INCIDENTS).parquet(output)


def unanswered_requests_from(spark: SparkSession, requests: Sequence[str], responses: Sequence[str]) -> DataFrame:
    """Requests without a usable answer in time, from the tables under ``requests`` and ``responses``."""
    output, checkpoint = stream_dirs(spark, "unanswered_requests", [*requests, *responses])
    _run(unanswered.unanswered_requests(spark, requests, responses, output, checkpoint))
    return spark.read.schema(unanswered.UNANSWERED).parquet(output)


def monitor_corrections_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monitoring windows of the request log, corrected for rows of any lateness."""
    source = table_path(source_dir, "request_log")
    output, checkpoint = stream_dirs(spark, "corrected_windows", source)
    _run(corrections.corrected_windows(spark, source, output, checkpoint))
    if path_status(spark, output) is None:
        return spark.createDataFrame([], corrections.WINDOWS)
    return corrections.published_windows(spark, output)
