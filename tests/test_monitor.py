"""Window alignment, per-series percentiles, alerts and incidents."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from cradle.operators import monitor as mon
from cradle.sources.tables import REQUEST_LOG

EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)


def log(spark, rows):
    """Request-log rows made up for the test: (id, seconds, service, revision, status,
    latency)."""
    full = [(i, EPOCH + timedelta(seconds=s), EPOCH, svc, rev, "GET", "/", st, lat, "ua")
            for i, s, svc, rev, st, lat in rows]
    return spark.createDataFrame(full, REQUEST_LOG)


def test_mean_of_series_quantiles(spark):
    rows = [(i, 10, "web", "r1", 200, 1000.0) for i in range(5)]
    rows += [(10 + i, 20, "web", "r2", 200, 3000.0) for i in range(5)]
    out = mon.latency_quantile_mean(log(spark, rows), 300).first()
    assert out["series"] == 2 and out["p99_latency_ms"] == pytest.approx(2000.0)
    assert mon.latency_alerts(log(spark, rows)).count() == 0


def test_error_alert_threshold_is_strict(spark):
    def window(n, start):
        return [(start * 1000 + i, start + 1, "web", "r", 404, 10.0) for i in range(n)]

    rows = window(15, 0) + window(16, 300)
    alerts = mon.error_alerts(log(spark, rows)).collect()
    assert len(alerts) == 1 and alerts[0]["errors"] == 16


def test_copies_count_once_and_null_status_is_a_request(spark):
    rows = [(1, 5, "web", None, 404, 10.0), (1, 5, "web", None, 404, 10.0),
            (2, 6, "web", None, None, None)]
    r = mon.error_rate(log(spark, rows)).first()
    assert (r["requests"], r["errors"]) == (2, 1)


def test_latency_runs_and_incidents(spark):
    slow = [(100 * w + i, 300 * w + 1, "web", "r", 200, 5000.0)
            for w in (0, 1, 2, 4) for i in range(3)]
    alerts = mon.latency_alerts(log(spark, slow)).orderBy("window_start").collect()
    assert [a["run_windows"] for a in alerts] == [2, 3]
    inc = mon.incidents(log(spark, slow)).orderBy("started_at").collect()
    assert [(i["windows"], i["fired"]) for i in inc] == [(3, True), (1, False)]
