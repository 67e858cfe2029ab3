"""Streams equal the batch jobs, survive a stop and restart, and never repeat rows."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import differences, duck
from cradle import oracles
from cradle.operators import monitor as mon
from cradle.plans.requests import scored_requests
from cradle.sources.tables import PREDICTION_REQUESTS, PREDICTION_RESPONSES, REQUEST_LOG
from cradle.streaming import corrections, jobs, unanswered


def chunked_copy(spark, src: str, folder: str, parts: int, order: str) -> list:
    """The table split into ``parts`` files in arrival order, written one after the
    other so the file source reads them in that order. Returns the chunks' rows."""
    df = spark.read.parquet(src).withColumn("__n", F.row_number().over(Window.orderBy(order)))
    total = df.count()
    step = -(-total // parts)
    chunks = []
    for i in range(parts):
        part = df.where((F.col("__n") > i * step) & (F.col("__n") <= (i + 1) * step))
        table = part.orderBy("__n").drop("__n").toArrow()
        pq.write_table(table, os.path.join(folder, f"part-{i:04d}.parquet"))
        chunks.append(table.to_pandas())
    return chunks


def late_windows(chunks, lateness_s: int = 600, period: int = 60) -> set:
    """(service, window start) of windows holding a row more than ``lateness_s``
    behind the latest request time of the earlier chunks."""
    seen_max = None
    out = set()
    for c in chunks:
        ts = pd.to_datetime(c["ts"], utc=True)
        if seen_max is not None:
            late = c[ts < seen_max - pd.Timedelta(seconds=lateness_s)]
            for svc, t in zip(late["service_name"], pd.to_datetime(late["ts"], utc=True)):
                out.add((svc, t.floor(f"{period}s").tz_localize(None)))
        cur = ts.max()
        seen_max = cur if seen_max is None else max(seen_max, cur)
    return out


@pytest.fixture(scope="module")
def log_chunks(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cradle-log-")
    src = os.path.join(sf001, "request_log.parquet")
    # Arrival order: rows sorted by ingestion time, so late rows come late.
    chunks = chunked_copy(spark, src, folder, 4, "ingested_at")
    return folder, chunks


def run_in_two_legs(start, first_batches: int = 2):
    """Run a stream for a few batches, stop it, then restart it to the end."""
    q = start(available_now=False)
    while q.lastProgress is None or q.lastProgress["batchId"] < first_batches - 1:
        q.awaitTermination(0.5)
        if q.exception():
            raise q.exception()
    q.stop()
    q2 = start(available_now=True)
    q2.awaitTermination()
    assert q2.exception() is None


def test_scoring_stream_equals_batch_after_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cradle-req-")
    chunked_copy(spark, os.path.join(sf001, "prediction_requests.parquet"), folder, 4,
                 "sent_at")
    out, ck = tempfile.mkdtemp(prefix="cradle-out-"), tempfile.mkdtemp(prefix="cradle-ck-")

    def start(available_now):
        return jobs.score_requests(spark, folder, out, ck, max_files_per_trigger=1,
                                   available_now=available_now)

    run_in_two_legs(start)
    got = spark.read.parquet(out)
    want = scored_requests(spark, sf001)
    assert got.count() == got.select("request_id").distinct().count() == want.count()
    a, b = differences(got.select(*want.columns).toPandas(), want.toPandas())
    assert not a and not b


def test_window_stream_equals_batch_on_closed_windows(spark, sf001, log_chunks):
    folder, chunks = log_chunks
    out, ck = tempfile.mkdtemp(prefix="cradle-out-"), tempfile.mkdtemp(prefix="cradle-ck-")

    def start(available_now):
        return jobs.service_windows(spark, folder, out, ck, max_files_per_trigger=1,
                                    available_now=available_now)

    run_in_two_legs(start)
    got = spark.read.parquet(out)
    batch = mon.service_windows(spark.read.parquet(os.path.join(sf001, "request_log.parquet")))
    assert got.count() == got.select("service_name", "window_start").distinct().count()
    # Windows still open at the end of input (the last ten minutes) are not emitted, and
    # windows holding rows later than the watermark may differ; all others are equal.
    late = late_windows(chunks)
    g = got.toPandas()
    keep = [(s, t) not in late for s, t in zip(g["service_name"], g["window_start"])]
    g = g[keep]
    b = batch.toPandas()
    b = b.merge(g[["service_name", "window_start"]], on=["service_name", "window_start"])
    only_stream, only_batch = differences(g[list(batch.columns)].reset_index(drop=True), b)
    assert not only_stream and not only_batch
    assert len(g) > 0.9 * batch.count()


def test_latency_alert_stream_matches_batch(spark, sf001, log_chunks):
    folder, _ = log_chunks
    out, ck = tempfile.mkdtemp(prefix="cradle-out-"), tempfile.mkdtemp(prefix="cradle-ck-")

    def start(available_now):
        return jobs.latency_alerts(spark, folder, out, ck, max_files_per_trigger=1,
                                   available_now=available_now)

    run_in_two_legs(start)
    got = spark.read.parquet(out).drop("batch_id")
    want = mon.latency_alerts(spark.read.parquet(os.path.join(sf001, "request_log.parquet")))
    keys = {(r["service_name"], r["window_start"]) for r in got.collect()}
    assert len(keys) == got.count()
    assert keys <= {(r["service_name"], r["window_start"]) for r in want.collect()}


def test_incident_stream_neither_loses_repeats_nor_splits(spark, tmp_path):
    """A request log made up for the test: incidents across files, a gap of one window, and copies.

    The stream is stopped after every file, in the middle of an incident too.
    """
    from datetime import datetime, timedelta, timezone

    from cradle.streaming import incidents

    begin = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = []
    for window in range(60):
        for service in ("a", "b"):
            bad = window % 9 in (2, 3, 4, 6) if service == "a" else window in (0, *range(20, 40), 59)
            slow = window % 7 < (2 if service == "a" else 1)
            for i in range(20):
                ts = begin + timedelta(seconds=300 * window + 14 * i)
                row = (len(rows), ts, ts, service, "r1" if i % 2 else None, "GET", "/", 404 if bad else 200, 3000.0 + window if slow else 10.0, "-")
                rows += [row] * (2 if i == 3 else 1)
    rows.sort(key=lambda r: r[1])
    end = begin + timedelta(days=900)
    folder, out, ck = tmp_path / "log", str(tmp_path / "out"), str(tmp_path / "ck")
    folder.mkdir()
    step = len(rows) // 3 + 1
    for i in range(4):
        part = rows[i * step:(i + 1) * step] if i < 3 else [(-1, end, end, "end", None, "GET", "/", 200, 0.0, "-")]
        pq.write_table(spark.createDataFrame(part, REQUEST_LOG).toArrow(), str(folder / f"part-{i}.parquet"))
        query = incidents.alert_incidents(spark, str(folder), out, ck)
        query.awaitTermination()
        assert query.exception() is None
    want = mon.incidents(spark.createDataFrame(rows, REQUEST_LOG))
    got = spark.read.parquet(out).select(*want.columns)
    assert got.count() == want.count() > 20
    a, b = differences(got.toPandas(), want.toPandas())
    assert not a and not b


def test_windows_are_corrected_for_late_rows(spark, sf001, log_chunks, tmp_path):
    """Late rows in every file, none dropped, with a stop between files."""
    folder, _ = log_chunks
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start(available_now):
        return corrections.corrected_windows(spark, folder, out, ck, max_files_per_trigger=1,
                                             available_now=available_now, interval="1 second")

    run_in_two_legs(start)
    want = mon.service_windows(spark.read.parquet(os.path.join(sf001, "request_log.parquet")))
    a, b = differences(corrections.published_windows(spark, out).toPandas(), want.toPandas())
    assert not a and not b


def test_correction_broken_off_while_writing(spark, tmp_path, monkeypatch):
    """A log made up for the test; its second batch fails after its rows are kept, then runs again."""
    from datetime import datetime, timedelta, timezone

    begin = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(i, begin + timedelta(seconds=37 * i), begin, "a", None if i % 3 else "r", "GET", "/", 404 if i % 5 == 0 else None,
             float(i) if i % 4 else None, "-") for i in range(400)]
    first = spark.createDataFrame(rows[::2], REQUEST_LOG)
    second = spark.createDataFrame(rows[1::2] + rows[:40], REQUEST_LOG)
    sink = corrections.WindowCorrector(str(tmp_path / "out"), str(tmp_path / "rows"))
    sink(first, 0)
    replace, written = corrections._replace, []

    def fail_on_windows(df, path, *partitions):
        if path == sink.output:
            raise OSError("lost")
        written.append(path)
        replace(df, path, *partitions)

    monkeypatch.setattr(corrections, "_replace", fail_on_windows)
    with pytest.raises(OSError):
        sink(second, 1)
    assert written == [sink.rows]
    monkeypatch.setattr(corrections, "_replace", replace)
    sink(second, 1)
    sink(spark.createDataFrame([], REQUEST_LOG), 2)
    want = mon.service_windows(spark.createDataFrame(rows, REQUEST_LOG))
    a, b = differences(corrections.published_windows(spark, sink.output).toPandas(), want.toPandas())
    assert not a and not b


@pytest.mark.parametrize("ahead", ["requests", "responses"])
def test_unanswered_requests_with_one_stream_ahead(spark, sf0001, tmp_path, ahead):
    """One table comes in a single file, the other in four, with a stop between them. The last file of
    each has a row in the far future, made up to end the stream."""
    from datetime import datetime, timezone

    end = datetime(2200, 1, 1, tzinfo=timezone.utc)
    last = {"requests": ((-1, "end", end, "-", *[None] * 6), PREDICTION_REQUESTS, "sent_at"),
            "responses": ((-2, "end", end, 200, None, None), PREDICTION_RESPONSES, "received_at")}
    for name, (row, schema, order) in last.items():
        (tmp_path / name).mkdir()
        chunked_copy(spark, os.path.join(sf0001, f"prediction_{name}.parquet"), str(tmp_path / name), 1 if name == ahead else 4, order)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start(available_now):
        return unanswered.unanswered_requests(spark, str(tmp_path / "requests"), str(tmp_path / "responses"), out, ck,
                                              max_files_per_trigger=1, available_now=available_now)

    run_in_two_legs(start)
    for name, (row, schema, _) in last.items():
        pq.write_table(spark.createDataFrame([row], schema).toArrow(), str(tmp_path / name / "part-9999.parquet"))
    start(True).awaitTermination()
    want = duck(sf0001, oracles.sql("unanswered_requests"))
    a, b = differences(spark.read.schema(unanswered.UNANSWERED).parquet(out).toPandas(), want)
    assert len(want) > 20 and not a and not b
