"""Latency percentiles from stored sketches against exact ranks, with a log in portions."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np

from cradle.operators.latency_history import LatencyHistory
from cradle.sources.tables import REQUEST_LOG


def test_portions_in_any_order_count_once_and_keep_the_bound(spark, tmp_path):
    """A request log made up for the test: a busy series, a quiet one, unmeasured rows and copies."""
    pick = np.random.default_rng(2)
    begin = datetime(2026, 3, 2, 22, tzinfo=timezone.utc)
    rows = []
    for i in range(40_000):
        quiet = i % 500 == 0
        latency = None if i % 97 == 0 else float("nan") if i % 89 == 0 else float(np.round(pick.lognormal(5, 1), 1))
        if quiet and i % 1000 == 0:
            latency = None
        ts = begin + timedelta(seconds=int(pick.integers(0, 4 * 3600)))
        rows.append((i, ts, ts, "web", None if quiet else "r1", "GET", "/", 200, latency, "-"))
    want = defaultdict(list)
    for r in rows:
        for grain, start in (("hour", r[1].replace(minute=0, second=0)), ("day", r[1].replace(hour=0, minute=0, second=0))):
            want[r[4], grain, start.replace(tzinfo=None)].append(r[8])

    history = LatencyHistory(spark, str(tmp_path))
    assert history.periods().count() == 0
    order = pick.permutation(len(rows)).tolist()
    for part in (order[:25_000], order[20_000:], order[:10] * 2):
        history.add(spark.createDataFrame([rows[i] for i in part], REQUEST_LOG))
    got = {(r.revision, r.grain, r.period_start): r for r in history.periods().collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        measured = np.sort([v for v in values if v is not None and v == v])
        row, m = got[key], len(measured)
        assert (row.requests, row.measured) == (len(values), m)
        for name, q in (("p50_latency_ms", 0.5), ("p95_latency_ms", 0.95), ("p99_latency_ms", 0.99)):
            if not m:
                assert row[name] is None
                continue
            low, high = np.searchsorted(measured, row[name], "left"), np.searchsorted(measured, row[name], "right") - 1
            slack = 1 + 0.005 * m
            assert low <= high and low <= q * (m - 1) + slack and high >= q * (m - 1) - slack
