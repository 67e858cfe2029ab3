"""Drift and backtest reports against plain computations over the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from cradle.operators.attribution import NUMERIC, OUTPUT_NAMES
from cradle.operators.drift import feature_drift
from cradle.operators.prepare import extract, recode
from cradle.plans.backtest import backtest_by_year
from cradle.plans.common import table

FEATURES = ", ".join(f"{c} {'double' if c in NUMERIC else 'string'}" for c in OUTPUT_NAMES)


def drift_rows(spark, requests, train):
    asked = spark.createDataFrame(requests, f"endpoint_id string, {FEATURES}")
    known = spark.createDataFrame(train, FEATURES)
    rows = feature_drift(asked, known, OUTPUT_NAMES, NUMERIC, ("endpoint_id",)).collect()
    return {(r.endpoint_id, r.feature): (r.requests, r.distance, r.unseen_share) for r in rows}


def test_drift_equals_plain_shares(spark):
    rng = np.random.default_rng(3)
    ages, names = [None, 18.0, 25.5, 30.0, 41.0, 70.0], [None, "true", "false", "Unknown"]

    def rows(n, top):
        pick = lambda values: values[rng.integers(0, min(top, len(values)))]
        return [tuple(pick(ages if c in NUMERIC else names) for c in OUTPUT_NAMES) for _ in range(n)]

    requests = [("a", *r) for r in rows(40, 6)] + [(None, *r) for r in rows(7, 6)]
    train = rows(60, 3)
    got = drift_rows(spark, requests, train)
    assert len(got) == 12
    for (endpoint, feature), (n, distance, unseen) in got.items():
        i = list(OUTPUT_NAMES.values()).index(feature)
        p, q = [r[i + 1] for r in requests if r[0] == endpoint], [r[i] for r in train]
        if list(OUTPUT_NAMES)[i] in NUMERIC:
            low = lambda values: np.array([-1.0 if v is None else v for v in values])
            want = max(abs((low(p) <= v).mean() - (low(q) <= v).mean()) for v in low([*p, *q]))
        else:
            want = sum(abs(p.count(v) / len(p) - q.count(v) / len(q)) for v in {*p, *q}) / 2
        assert n == len(p)
        assert distance == pytest.approx(want)
        assert unseen == pytest.approx(sum(v not in q for v in p) / len(p))


def test_drift_without_training_rows(spark):
    got = drift_rows(spark, [("a", "true", 30.0, "Single(1)", None, "true", "false")], [])
    assert set(got.values()) == {(1, None, None)} and len(got) == 6


def test_backtest_equals_plain_least_squares(spark, sf0001):
    births = recode(extract(table(spark, sf0001, "natality"))).toPandas()
    got = {(r.spec, r.test_year): r for r in backtest_by_year(spark, sf0001).collect()}
    years = sorted(births.year.unique())
    assert set(got) == {(s, y) for s in ("auto", "weeks") for y in years[1:]}
    for (spec, year), row in got.items():
        numeric = ["mother_age"] + ["gestation_weeks"] * (spec == "auto")
        names = ["is_male", "plurality_category", "cigarette_use_str", "alcohol_use_str"]
        names += ["gestation_weeks"] * (spec == "weeks")
        fitted = births.year < year
        parts = [np.ones((len(births), 1)), births[numeric].to_numpy(float)]
        for name in names:
            value = births[name].astype(object).where(births[name].notna(), "none")
            levels = value[fitted].unique()
            parts.append((value.to_numpy()[:, None] == levels[None, :]).astype(float))
        x, y = np.hstack(parts), births.weight_pounds.to_numpy()
        coef = np.linalg.lstsq(x[fitted], y[fitted], rcond=1e-12)[0]
        test = births.year == year
        error = y[test] - x[test] @ coef
        assert (row.train_rows, row.test_rows) == (fitted.sum(), test.sum())
        assert row.mae == pytest.approx(np.abs(error).mean(), rel=1e-6)
        assert row.rmse == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-6)
        assert row.r2 == pytest.approx(1 - (error ** 2).mean() / y[test].var(), rel=1e-6, abs=1e-9)
