"""Ranking, waterfall, labels and completeness of logged attributions."""

from __future__ import annotations

from datetime import datetime

import pytest

from cradle.operators import explanations as ex
from cradle.sources.tables import EXPLANATIONS

T = datetime(2026, 3, 1)


def expl(spark, rows):
    """Explanations made up for the test."""
    full = [(i, "dm", T, base, out, f, v, c) for i, (base, out, f, v, c) in enumerate(rows)]
    return spark.createDataFrame(full, EXPLANATIONS)


def test_waterfall_orders_by_signed_contribution(spark):
    df = expl(spark, [(7.0, 6.9, ["a", "b", "c"], ["1", "2", "3"], [0.2, -0.5, 0.2])])
    w = ex.waterfall(df).orderBy("position").collect()
    assert [r["feature"] for r in w] == ["Baseline_Score", "a", "c", "b", "Final_Prediction"]
    assert w[0]["value"] == "--" and w[-1]["value"] == "--"
    assert w[-1]["contribution"] == pytest.approx(6.9)
    assert [round(r["cumulative"], 9) for r in w] == [7.0, 7.2, 7.4, 6.9, 6.9]


def test_ranks_with_nulls_last_and_short_values(spark):
    df = expl(spark, [(7.0, None, ["a", "b", "c"], ["1"], [None, 0.1, 0.1])])
    r = ex.rank_attributions(df).orderBy("rank").collect()
    assert [x["feature"] for x in r] == ["b", "c", "a"]
    assert r[2]["value"] == "1" and r[0]["value"] is None
    asc = ex.rank_attributions(df, ascending=True).orderBy("rank").collect()
    assert [x["feature"] for x in asc] == ["b", "c", "a"]


def test_zero_is_positive(spark):
    df = expl(spark, [(7.0, 7.0, ["a", "b"], ["1", "2"], [0.0, -0.1])])
    got = {r["feature"]: r["direction"] for r in ex.label_contributions(ex.waterfall(df))
           .collect()}
    assert got == {"a": "Positive Contribution", "b": "Negative Contribution"}
    summary = ex.label_contributions(ex.waterfall(df), rows="summary").collect()
    assert {r["feature"] for r in summary} == {"Baseline_Score", "Final_Prediction"}


def test_completeness_and_gap(spark):
    six = list(ex.FEATURE_NAMES)
    df = expl(spark, [(7.0, 7.6, six, six, [0.1] * 6),
                      (7.0, None, six[:5], six[:5], [0.1] * 5),
                      (7.0, 7.0, six + ["is_male"], six + ["x"], [0.1] * 7)])
    got = ex.additivity(df).orderBy("request_id").collect()
    assert [r["complete"] for r in got] == [True, False, False]
    assert got[0]["gap"] == pytest.approx(0.0)
    assert got[1]["gap"] is None and got[1]["features_listed"] == 5


def test_wide_takes_first_position(spark):
    df = expl(spark, [(7.0, 7.0, ["mother_age", "mother_age"], ["1", "2"], [0.3, 0.4])])
    row = ex.contributions_wide(df).first()
    assert row["mother_age"] == 0.3 and row["is_male"] is None
