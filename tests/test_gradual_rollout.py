"""Gradual rollout against a day-by-day replay, and its rate of false decisions."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from cradle.operators import gradual_rollout as gr

BEGIN = datetime(2026, 3, 2, tzinfo=timezone.utc)
RESPONSES = "request_id long, deployed_model_id string, received_at timestamp, prediction double"
OUTCOMES = "request_id long, reported_at timestamp, weight_pounds double"
DEPLOYMENTS = "deployed_model_id string, endpoint_id string, create_time timestamp, traffic_percent double"


def replay(responses, outcomes, endpoint, challenger, incumbent):
    """All decisions for one endpoint, each day from everything known by then."""
    percent, rows = 10.0, []
    for day in sorted({r[1].date() for r in outcomes}):
        known = {}
        for i, at, w in sorted((r for r in outcomes if r[1].date() <= day), key=lambda r: r[1]):
            known[i] = w
        known = {i: w for i, w in known.items() if w is not None and 0 < w < math.inf}
        errors = {m: np.array([abs(p - known[i]) for i, own, at, p in responses if own == m and at.date() <= day and i in known and p is not None])
                  for m in (challenger, incumbent)}
        a, b = errors[challenger], errors[incumbent]
        gap = margin = None
        if min(len(a), len(b)) >= 50:
            gap = a.mean() - b.mean()
            margin = sum(e.std() * math.sqrt(2 * (len(e) + 100) * math.log(40 * math.sqrt(1 + len(e) / 100))) / len(e) for e in (a, b))
        decision = "hold" if gap is None or abs(gap) <= margin else "widen" if gap < 0 else "roll_back"
        percent = {"hold": percent, "roll_back": 0.0, "widen": {10.0: 25.0, 25.0: 50.0, 50.0: 100.0}.get(percent)}[decision]
        rows.append((endpoint, day, challenger, incumbent, len(a), len(b), gap, margin, decision, percent))
        if percent in (0.0, 100.0):
            break
    return rows


def test_decisions_equal_a_daily_replay(spark):
    """Traffic made up for the test: a better, a worse and an equal newest model, with corrected weights."""
    pick = np.random.default_rng(5)
    responses, outcomes, day = [], [], timedelta(days=1)
    for e, scale in (("better", 0.2), ("worse", 3.0), ("equal", 1.0)):
        for i in range(900):
            request, weight = len(responses), 7 + pick.normal()
            own = i % 2
            at = BEGIN + day * (i % 7) + timedelta(hours=5)
            off = abs(pick.normal()) * (scale if own else 1.0)
            responses.append((request, f"{e}-{own}", at, None if i % 50 == 0 else weight + off))
            for n in range(i % 4 if i % 4 < 3 else 1):
                w = weight + 0.5 * n if i % 11 or n else None
                outcomes.append((request, at + day * int(pick.integers(0, 12)) + timedelta(minutes=i + n), w))
    deployments = [(f"{e}-{n}", e, BEGIN + day * n if n != 2 else None, None if n == 2 else 50.0) for e in ("better", "worse", "equal") for n in range(3)]
    deployments.append(("alone", "single", BEGIN, 100.0))
    got = gr.decide(spark.createDataFrame(responses, RESPONSES), spark.createDataFrame(outcomes + outcomes[:40], OUTCOMES),
                    spark.createDataFrame(deployments, DEPLOYMENTS)).orderBy("endpoint_id", "day").collect()
    want = [r for e in ("better", "equal", "worse") for r in replay(responses, outcomes, e, f"{e}-1", f"{e}-0")]
    assert [(*r[:6], *r[8:]) for r in got] == [(*r[:6], *r[8:]) for r in want]
    for a, b in zip(got, want):
        assert (a.gap is None) == (b[6] is None) and (b[6] is None or (a.gap, a.margin) == pytest.approx(b[6:8]))
    assert {r.decision for r in got} == {"widen", "hold", "roll_back"}


def test_equal_models_are_rarely_told_apart(spark):
    """300 made-up rollouts of two equally accurate models, looked at on each of 20 days."""
    pick = np.random.default_rng(9)
    responses, outcomes, deployments = [], [], []
    for e in range(300):
        deployments += [(f"{e}-{n}", str(e), BEGIN + timedelta(days=n), 50.0) for n in range(2)]
        for i, off in enumerate(pick.normal(size=400)):
            request, at = len(responses), BEGIN + timedelta(days=i // 20)
            responses.append((request, f"{e}-{i % 2}", at, 7.0 + float(off)))
            outcomes.append((request, at, 7.0))
    got = gr.decide(spark.createDataFrame(responses, RESPONSES), spark.createDataFrame(outcomes, OUTCOMES), spark.createDataFrame(deployments, DEPLOYMENTS))
    assert got.count() > 5000
    assert got.where("decision != 'hold'").select("endpoint_id").distinct().count() <= 15
