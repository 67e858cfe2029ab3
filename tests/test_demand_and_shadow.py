"""Instance demand on long requests, and a new model's errors beside those of the deployed ones."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from cradle.operators import outcomes as oc
from cradle.operators.demand import instance_demand
from cradle.plans.preparation import prepared_rows
from cradle.plans.retraining import shadow_test
from cradle.sources.tables import REQUEST_LOG

BEGIN = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_demand_counts_requests_from_earlier_windows(spark):
    """A log made up for the test: (start in seconds, latency in milliseconds)."""
    calls = [(0, 200_000.0), (10, 50_000.0), (60, 1000.0), (61, 1000.0), (130, None), (200, 0.0), (200, float("nan")), (250, -5.0),
             (310, 0.0004), (370, float("inf")), (430, 10.0)]
    rows = [(i, BEGIN + timedelta(seconds=s), BEGIN, "a", f"r{i % 2}", "GET", "/", 200, ms, "-") for i, (s, ms) in enumerate(calls)]
    got = instance_demand(spark.createDataFrame(rows + rows[:3], REQUEST_LOG), concurrency=1, max_instances=1)
    found = {int(r.s - BEGIN.timestamp()): (r.requests, r.peak, r.instances, r.over_limit)
             for r in got.selectExpr("*", "unix_seconds(window_start) AS s").collect()}
    # The call that ends when the second window begins isn't in progress there.
    assert found == {0: (2, 2, 2, True), 60: (2, 2, 2, True), 120: (1, 1, 1, False), 180: (2, 1, 1, False),
                     240: (1, 0, 0, False), 300: (1, 0, 0, False), 360: (1, 1, 1, False), 420: (1, 2, 2, True)}
    assert instance_demand(spark.createDataFrame([], REQUEST_LOG)).count() == 0


def test_shadow_errors_by_hand(spark):
    served = spark.createDataFrame([(1, "m", 7.0), (1, "m", 6.0), (2, "m", float("nan")), (2, "n", 8.0), (3, "n", 5.0), (9, "n", 5.0)],
                                   "request_id long, deployed_model_id string, prediction double")
    scored = spark.createDataFrame([(1, 7.5, 7.0), (2, 7.0, 7.5), (3, 6.0, 6.0)], "request_id long, weight_pounds double, new_prediction double")
    got = {r[0]: tuple(r)[1:] for r in oc.shadow_errors(served, scored).collect()}
    assert got == {"m": (2, 1.0, 0.5, 0.5), "n": (2, 1.0, 0.25, 1.0)}
