"""Split-dependent jobs against a plain pandas computation over the same tables.

DuckDB has no FarmHash, so these jobs have no reference SQL; instead each result is
recomputed here row by row in pandas (the fingerprint from the NumPy function, which
is itself checked against Guava) and compared with the Spark job.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from compare import differences
from conftest import data_dir
from cradle.functions.fingerprint import fingerprint64_bytes
from cradle.plans import evaluation, preparation, requests

LABELS = {1: "Single(1)", 2: "Twins(2)", 3: "Triplets(3)", 4: "Quadruplets(4)",
          5: "Quintuplets(5)"}


def _text(v) -> str | None:
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v)


def split_of(key) -> str:
    if key is None:
        return "TEST"
    h = int(fingerprint64_bytes([key.encode("utf-8")])[0])
    r = abs(h) % 10
    return "TRAIN" if r < 8 else "VALIDATE" if r == 8 else "TEST"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request) -> str:
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def prepared_pd(src) -> pd.DataFrame:
    nat = pd.read_parquet(f"{src}/natality.parquet")
    keep = ((nat.year > 2000) & (nat.weight_pounds > 0) & (nat.mother_age > 0)
            & (nat.plurality > 0) & (nat.gestation_weeks > 19)).fillna(False)
    n = nat[keep.astype(bool)].copy()

    def boolstr(v):
        return None if pd.isna(v) else ("true" if v else "false")

    def key(r):
        if pd.isna(r.year) or pd.isna(r.month):
            return None
        wday = "0" if pd.isna(r.wday) else str(int(r.wday))
        st = "Unknown" if r.state is None else r.state
        mb = "Unknown" if r.mother_birth_state is None else r.mother_birth_state
        return f"{int(r.year)}{int(r.month)}{wday}{st}{mb}"

    out = pd.DataFrame({
        "record_id": n.record_id.astype("int64"),
        "weight_pounds": n.weight_pounds,
        "is_male": n.is_male.map(boolstr),
        "mother_age": n.mother_age.astype("int64"),
        "plurality_category": n.plurality.map(lambda p: LABELS.get(int(p), str(int(p)))),
        "gestation_weeks": n.gestation_weeks.astype("int64"),
        "cigarette_use_str": n.cigarette_use.map(lambda v: boolstr(v) or "Unknown"),
        "alcohol_use_str": n.alcohol_use.map(lambda v: boolstr(v) or "Unknown"),
    })
    out["split_key"] = [key(r) for r in n.itertuples()]
    out["data_split"] = [split_of(k) for k in out.split_key]
    k = out.plurality_category.map(lambda s: int(s.split("(")[1].rstrip(")")) if "(" in s
                                   else int(s))
    out["prediction"] = (800 + 30 * (out.gestation_weeks - 39) + 2 * (out.mother_age - 30)
                         - 50 * (k - 1) + np.where(out.is_male == "true", 25, 0)
                         - np.where(out.cigarette_use_str == "true", 40, 0)) / 100
    return out


def test_prepared_table(spark, src, prepared_pd):
    got = preparation.prepared_rows(spark, src).toPandas()
    want = prepared_pd.drop(columns=["split_key", "prediction"])
    a, b = differences(got, want)
    assert len(got) == len(want) and not a and not b


def test_split_key_groups(spark, src, prepared_pd):
    got = preparation.assign_data_split(spark, src).toPandas()
    g = prepared_pd.groupby("split_key", dropna=False).size().reset_index(name="rows")
    g["data_split"] = [split_of(_text(k)) for k in g.split_key]
    a, b = differences(got, g)
    assert not a and not b


def test_split_balance(spark, src, prepared_pd):
    got = preparation.split_balance_report(spark, src).toPandas()
    p = prepared_pd
    want = p.groupby("data_split").agg(rows=("record_id", "size"),
                                      distinct_keys=("split_key",
                                                     lambda s: s.nunique(dropna=False)))
    want["share"] = want.rows / len(p)
    a, b = differences(got, want.reset_index())
    assert not a and not b


def metrics(df: pd.DataFrame) -> dict:
    e = df.weight_pounds - df.prediction
    var = df.weight_pounds.var(ddof=0)
    mse = float(np.mean(e * e))
    return {"rows": len(df), "mean_absolute_error": float(np.mean(np.abs(e))),
            "mean_squared_error": mse, "root_mean_squared_error": mse ** 0.5,
            "r2_score": None if var == 0 else 1 - mse / var,
            "median_absolute_error": float(np.median(np.abs(e)))}


def test_regression_metrics_per_split(spark, src, prepared_pd):
    got = evaluation.regression_metrics(spark, src).toPandas()
    want = pd.DataFrame([{"data_split": s, **metrics(g)}
                         for s, g in prepared_pd.groupby("data_split")])
    a, b = differences(got, want)
    assert not a and not b


def test_segment_metrics(spark, src, prepared_pd):
    got = evaluation.segment_regression_metrics(spark, src).toPandas()
    rows = []
    for (s, c), g in prepared_pd.groupby(["data_split", "plurality_category"]):
        m = metrics(g)
        rows.append({"data_split": s, "plurality_category": c, **m})
    want = pd.DataFrame(rows)
    a, b = differences(got, want)
    assert not a and not b


def test_relative_metrics(spark, src, prepared_pd):
    got = evaluation.relative_metrics(spark, src).toPandas()
    rows = []
    for s, g in prepared_pd.groupby("data_split"):
        y, p = g.weight_pounds, g.prediction
        nz = y != 0
        neg = bool(((y < 0) | (p < 0)).any())
        rows.append({"data_split": s, "rows": len(g),
                     "mape": float(100 * np.mean(np.abs((y[nz] - p[nz]) / y[nz]))),
                     "rmsle": None if neg else float(np.sqrt(np.mean(
                         (np.log1p(p) - np.log1p(y)) ** 2)))})
    a, b = differences(got, pd.DataFrame(rows))
    assert not a and not b


def test_approx_median_within_rank_bound(spark, src, prepared_pd):
    got = evaluation.median_absolute_error_approx(spark, src).toPandas()
    for r in got.itertuples():
        e = np.sort(np.abs(prepared_pd[prepared_pd.data_split == r.data_split].eval(
            "weight_pounds - prediction")))
        rank_lo = np.searchsorted(e, r.approx_median_ae, "left")
        rank_hi = np.searchsorted(e, r.approx_median_ae, "right")
        target = 0.5 * len(e)
        assert rank_lo - 0.01 * len(e) <= target <= rank_hi + 0.01 * len(e)


def test_baseline_model_selection(spark, src, prepared_pd):
    got = evaluation.baseline_model_selection(spark, src).toPandas().set_index("candidate")
    p = prepared_pd
    train, test = p[p.data_split == "TRAIN"], p[p.data_split == "TEST"].copy()
    mean = train.weight_pounds.mean()
    by_week = train.groupby("gestation_weeks").weight_pounds.mean()
    for name, pred in [("global_mean", np.full(len(test), mean)),
                       ("gestation_mean", test.gestation_weeks.map(by_week).fillna(mean))]:
        m = metrics(test.assign(prediction=np.asarray(pred, dtype=float)))
        row = got.loc[name]
        assert row.test_rows == m["rows"]
        assert row.mae == pytest.approx(m["mean_absolute_error"], rel=1e-9)
        assert row.rmse == pytest.approx(m["root_mean_squared_error"], rel=1e-9)
        assert row.median_ae == pytest.approx(m["median_absolute_error"], rel=1e-9)
    best = got.mae.idxmin()
    assert got.loc[best, "is_best"] and got.is_best.sum() == 1
    assert list(got.deploy) == list(got.is_best & (got.mae < 0.9))


def test_holdout_and_training_view(spark, src, prepared_pd):
    hold = preparation.holdout_requests(spark, src).toPandas()
    test = prepared_pd[prepared_pd.data_split == "TEST"]
    want = pd.DataFrame({"record_id": test.record_id, "is_male": test.is_male,
                         "mother_age": test.mother_age.astype(str),
                         "plurality": test.plurality_category,
                         "gestation_weeks": test.gestation_weeks.astype(str),
                         "cigarette_use": test.cigarette_use_str,
                         "alcohol_use": test.alcohol_use_str})
    a, b = differences(hold, want)
    assert not a and not b
    view = preparation.training_view(spark, src).toPandas()
    assert sorted(view.custom_splits.unique()) == sorted(
        prepared_pd.data_split.replace({"VALIDATE": "EVAL"}).unique())
    assert len(view) == len(prepared_pd)


def test_distinct_tuples_close(spark, src, prepared_pd):
    got = preparation.distinct_feature_tuples_approx(spark, src).toPandas()
    cols = ["is_male", "mother_age", "plurality_category", "gestation_weeks",
            "cigarette_use_str", "alcohol_use_str"]
    for r in got.itertuples():
        part = prepared_pd[prepared_pd.data_split == r.data_split]
        exact = len(part[cols].astype(str).drop_duplicates())
        assert r.rows == len(part)
        assert abs(r.approx_tuples - exact) <= 0.05 * exact


def test_serving_path_agrees_with_training(spark, src, prepared_pd):
    row = requests.serving_skew_check(spark, src).first()
    assert row["rows"] == (prepared_pd.data_split == "TEST").sum()
    assert row["encoding_mismatches"] == 0 and row["prediction_mismatches"] == 0
