"""Traffic shares, request routing and provenance."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cradle.operators import rollout as ro
from cradle.sources.tables import DEPLOYMENTS


def deployments(spark, rows):
    """Deployments made up for the test."""
    full = [(dm, ep, f"m-{dm}", t, None, "n1") for dm, ep, t in rows]
    return spark.createDataFrame(full, DEPLOYMENTS)


ROWS = [("a", "ep1", datetime(2026, 1, 1)), ("b", "ep1", datetime(2026, 2, 1)),
        ("c", "ep1", None), ("d", "ep2", datetime(2026, 1, 1))]


def test_shares_and_intervals(spark):
    s = {r["deployed_model_id"]: r for r in
         ro.traffic_shares(deployments(spark, ROWS), 80.0).collect()}
    assert s["b"]["is_target"] and s["b"]["share_percent"] == 80.0
    assert (s["b"]["lo"], s["b"]["hi"]) == (0.0, 80.0)
    assert (s["a"]["lo"], s["a"]["hi"]) == (80.0, 90.0)
    assert (s["c"]["lo"], s["c"]["hi"]) == (90.0, 100.0)
    assert s["d"]["share_percent"] == 100.0 and s["d"]["hi"] == 100.0


def test_full_rollout_and_explicit_target(spark):
    s = ro.traffic_shares(deployments(spark, ROWS), 100.0, {"ep1": "a"}).collect()
    got = {r["deployed_model_id"]: r["share_percent"] for r in s}
    assert got == {"a": 100.0, "b": 0.0, "c": 0.0, "d": 100.0}
    with pytest.raises(ValueError):
        ro.traffic_shares(deployments(spark, ROWS), 100.0, {"ep1": "d"})


def test_routing_follows_the_split(spark):
    shares = ro.traffic_shares(deployments(spark, ROWS), 80.0)
    req = spark.createDataFrame([(i, "ep1") for i in range(10000)] + [(5, "ep9")],
                                "request_id long, endpoint_id string")
    routed = ro.route(req, shares)
    counts = {r["deployed_model_id"]: r["count"] for r in
              routed.groupBy("deployed_model_id").count().collect()}
    assert counts == {"b": 8000, "a": 1000, "c": 1000, None: 1}
    again = ro.route(req, shares)
    assert routed.exceptAll(again).count() == 0


def test_newest_registry_entry_by_integer_version(spark):
    reg = spark.createDataFrame(
        [("m1", "2", "BQML", "x", None, '{"mean_absolute_error": 0.5}'),
         ("m1", "10", "BQML", "x", None, '{"mean_absolute_error": "0.4"}')],
        "model_id string, model_version string, model_type string, display_name string, "
        "registration_time timestamp, metrics_json string")
    row = ro.newest_registry(reg).select(
        "model_version", ro.registered_number("metrics_json", "mean_absolute_error")
        .alias("mae")).first()
    assert row["model_version"] == "10" and row["mae"] is None


def test_every_bucket_has_one_deployment(spark):
    """For any percentage and number of deployments, intervals leave no gap or overlap."""
    n = [(f"d{i}", f"ep{k}", datetime(2026, 1, 1)) for k in range(1, 8) for i in range(k)]
    buckets = spark.range(10000).select((F.col("id") / F.lit(100.0)).alias("bucket"))
    for percent in (0.0, 0.1, 3.3, 5.0, 33.3, 66.6, 99.9, 100.0):
        shares = ro.traffic_shares(deployments(spark, n), percent)
        hits = shares.join(buckets, (F.col("bucket") >= F.col("lo")) & (F.col("bucket") < F.col("hi")))
        got = hits.groupBy("endpoint_id").agg(F.count("*"), F.countDistinct("bucket")).collect()
        assert len(got) == 7 and all(r[1] == r[2] == 10000 for r in got)
