"""Regression metrics, metric-log harmonisation, candidate choice and the gate."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cradle.operators import evaluate as ev
from cradle.operators import metric_log as ml
from cradle.sources.tables import METRIC_LOG


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([("a", 6.0, 6.5), ("a", 7.0, 7.0), ("a", 8.0, 7.0),
                                ("a", 9.0, 9.5)], "data_split string, weight_pounds double, "
                                                  "prediction double")
    r = ev.regression_metrics(df).first()
    assert r["rows"] == 4
    assert r["mean_absolute_error"] == pytest.approx(0.5)
    assert r["mean_squared_error"] == pytest.approx(0.375)
    assert r["r2_score"] == pytest.approx(0.7)
    assert r["median_absolute_error"] == pytest.approx(0.5)


def test_r2_null_for_constant_label(spark):
    df = spark.createDataFrame([("a", 7.0, 6.0)], "data_split string, weight_pounds double, "
                                                  "prediction double")
    assert ev.regression_metrics(df).first()["r2_score"] is None


def test_relative_metrics(spark):
    df = spark.createDataFrame([("a", 2.0, 1.0), ("a", 4.0, 5.0), ("b", 1.0, -1.0)],
                               "data_split string, weight_pounds double, prediction double")
    got = {r["data_split"]: r for r in ev.relative_metrics(df).collect()}
    assert got["a"]["mape"] == pytest.approx(100 * (0.5 + 0.25) / 2)
    assert got["b"]["rmsle"] is None


T0 = datetime(2026, 1, 1)
T1 = datetime(2026, 1, 2)


def log(spark, rows):
    """Metric log rows made up for the test."""
    return spark.createDataFrame(rows, METRIC_LOG)


def test_harmonize_derives_and_prefers_earliest(spark):
    rows = [("r1", "automl", "rootMeanSquaredError", " 1.5 ", T0),
            ("r2", "BQML", "mean_squared_error", "4", T0),
            ("r3", "bqml", "mae", "0.7", T1), ("r3", "BQML", "meanAbsoluteError", "0.9", T0),
            ("r4", "BQML", "mae", "NaN", T0), ("r4", "BQML", "mae", "6.1e-01", T1),
            ("r5", "Other", "mae", "n/a", T0)]
    got = {(r["run_id"], r["framework"]): r for r in ml.harmonize(log(spark, rows)).collect()}
    assert got[("r1", "AutoML")]["mean_squared_error"] == pytest.approx(2.25)
    assert got[("r2", "BQML")]["root_mean_squared_error"] == pytest.approx(2.0)
    assert got[("r3", "BQML")]["mean_absolute_error"] == pytest.approx(0.9)
    assert got[("r4", "BQML")]["mean_absolute_error"] == pytest.approx(0.61)
    assert got[("r5", "Other")]["mean_absolute_error"] is None


def metrics(spark, rows):
    return spark.createDataFrame(rows, "run_id string, framework string, "
                                       "mean_absolute_error double, r2_score double")


def test_select_best_ties_and_missing(spark):
    rows = [("tie", "AutoML", 0.8, 0.5), ("tie", "BQML", 0.8, 0.5),
            ("miss", "BQML", None, None), ("miss", "AutoML", 0.8, 0.4),
            ("both", "AutoML", None, None), ("both", "BQML", None, None),
            ("r2", "BQML", 0.5, 0.3), ("r2", "AutoML", 0.6, 0.4)]
    best = {r["run_id"]: r for r in ev.select_best(metrics(spark, rows)).collect()}
    assert best["tie"]["best_framework"] == "BQML"
    assert best["miss"]["best_framework"] == "AutoML"
    assert best["both"]["best_framework"] == "BQML" and best["both"]["best_value"] is None
    by_r2 = {r["run_id"]: r for r in ev.select_best(metrics(spark, rows), "r2_score").collect()}
    assert by_r2["r2"]["best_framework"] == "AutoML"
    fallback = ev.select_best(metrics(spark, rows), "no_such_metric").first()
    assert fallback["metric"] == "mean_absolute_error"


def test_gate_is_strict(spark):
    df = spark.createDataFrame([(0.89,), (0.9,), (None,)], "v double")
    got = [r[0] for r in df.select(ev.passes(F.col("v"), "mean_absolute_error")).collect()]
    assert got == [True, False, False]
    r2 = spark.createDataFrame([(0.35,), (0.36,)], "v double")
    assert [r[0] for r in r2.select(ev.passes(F.col("v"), "r2_score")).collect()] == [
        False, True]


def test_two_pass_quantile_is_exact(spark):
    import numpy as np

    from cradle.operators.quantiles import exact_quantile

    rng = np.random.default_rng(5)
    vals = np.round(rng.exponential(1.0, 50000), 3)
    grp = rng.choice(["a", "b", "c"], vals.size, p=[0.8, 0.15, 0.05])
    rows = [(str(g), float(v)) for g, v in zip(grp, vals)] + [("d", 1.5)] + [("e", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    for q in (0.0, 0.5, 0.99, 1.0):
        got = {r["g"]: r["quantile"] for r in
               exact_quantile(df, "v", q, ("g",)).collect()}
        want = {r["g"]: r["p"] for r in
                df.groupBy("g").agg(F.percentile("v", F.lit(q)).alias("p")).collect()}
        assert set(got) == set(want)
        for k, w in want.items():
            assert (got[k] is None and w is None) or got[k] == pytest.approx(w, abs=1e-12)


def test_two_pass_quantile_large_and_small_groups(spark):
    from cradle.operators.quantiles import exact_quantiles

    rows = [("big", float(i % 997)) for i in range(30000)] + [("tiny", 1.0), ("tiny", 5.0),
                                                              ("tiny", 9.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {r["g"]: (r["a"], r["b"]) for r in
           exact_quantiles(df, "v", [0.5, 0.99], ["a", "b"], ("g",)).collect()}
    want = {r["g"]: (r["a"], r["b"]) for r in df.groupBy("g").agg(
        F.percentile("v", F.lit(0.5)).alias("a"), F.percentile("v", F.lit(0.99)).alias("b"))
        .collect()}
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_infinite_metric_is_missing(spark):
    rows = [("r", "BQML", "mae", "1e999", T0), ("r", "BQML", "mae", "0.5", T1), ("r", "BQML", "mse", "2\n", T0)]
    got = ml.harmonize(log(spark, rows)).first()
    assert got["mean_absolute_error"] == 0.5 and got["mean_squared_error"] is None


def test_quantiles_of_equal_values(spark):
    from cradle.operators.quantiles import exact_quantile

    df = spark.range(50_000).select(F.lit(1.5).alias("v"), F.lit(None).cast("string").alias("g"))
    assert exact_quantile(df, "v", 0.9, ("g",)).first()["quantile"] == 1.5
