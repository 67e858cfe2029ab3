"""Request encoding, validation, risk flags, bands and unit conversions."""

from __future__ import annotations

from cradle.functions import requests as rq
from cradle.functions import serving as sv
from cradle.plans.requests import score
from cradle.sources.tables import PREDICTION_REQUESTS


def requests_df(spark, rows):
    """Requests as clients sent them, made up for the test."""
    full = [(i, "ep-1", None, "form_app", *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, PREDICTION_REQUESTS)


def test_spellings_map_to_one_vocabulary(spark):
    rows = [("1", "45.0", "Single(1)", "35.0", "True", "False"),
            (" TRUE ", " 31 ", "Multiple(2)", "38.5", "yes", "no"),
            ("Girl", "thirty", "single(1)", "", "Unknown", None),
            ("M", "３０", "Twins", "2.0", "n/a", "Y"),
            ("female", "-5", "Sextuplets", "41", "0", "1"),
            ("boy", "+28.", "Multiple(6)", "40", "", "FALSE"),
            (None, None, "2.0", None, None, None)]
    enc = rq.encode_requests(requests_df(spark, rows)).orderBy("request_id").collect()
    assert [r["is_male"] for r in enc] == ["true", "true", "false", None, "false", "true", None]
    assert [r["mother_age"] for r in enc] == [45.0, 31.0, None, None, -5.0, 28.0, None]
    assert [r["plurality_category"] for r in enc] == [
        "Single(1)", "Twins(2)", "Single(1)", "Twins(2)", None, "6", "Twins(2)"]
    assert [r["gestation_weeks"] for r in enc] == [35.0, 38.5, None, 2.0, 41.0, 40.0, None]
    assert [r["cigarette_use_str"] for r in enc] == [
        "true", "true", "Unknown", "Unknown", "false", "Unknown", "Unknown"]
    assert [r["alcohol_use_str"] for r in enc] == [
        "false", "false", "Unknown", "Unknown", "true", "false", "Unknown"]


def test_domains_are_inclusive(spark):
    rows = [("1", a, "Single(1)", "40", "0", "0") for a in ("11", "12", "60", "61", "12.5")]
    v = rq.validate_requests(rq.encode_requests(requests_df(spark, rows)))
    assert [r["valid"] for r in v.orderBy("request_id").collect()] == [
        False, True, True, False, True]
    bad = requests_df(spark, [(None, None, "6", "50", "0", "0")])
    got = rq.validate_requests(rq.encode_requests(bad)).first()
    assert got["violations"] == ["is_male", "mother_age", "plurality", "gestation_weeks"]


def test_risk_flags_order(spark):
    rows = [("1", "30", "Single(1)", "37", "0", "0"), ("1", "30", "Twins(2)", "36", "1", "1"),
            ("1", "30", "6", None, "0", "0")]
    enc = rq.encode_requests(requests_df(spark, rows))
    got = [r["r"] for r in enc.select(rq.risk_flags().alias("r")).orderBy("request_id")
           .collect()]
    assert got[0] == []
    assert got[1] == ["Cigarette use during pregnancy", "Alcohol use during pregnancy",
                      "Premature birth (< 37 weeks)", "Multiple birth (Twins)"]
    assert got[2] == ["Multiple birth (6)"]


def test_band_units_and_range(spark):
    df = spark.createDataFrame([(5.49,), (5.5,), (8.5,), (8.51,), (7.5,), (4.0,), (7.0,),
                                (10.0,), (None,), (float("nan"),)], "p double")
    out = df.select("p", sv.band("p").alias("b"), sv.weight_kg("p").alias("kg"),
                    sv.weight_oz("p").alias("oz"), sv.range_position("p").alias("r")).collect()
    assert [r["b"] for r in out] == ["Low", "Normal", "Normal", "High", "Normal", "Low",
                                     "Normal", "High", None, None]
    row = out[4]
    assert row["kg"] == 3.4 and row["oz"] == 120.0
    assert [out[5]["r"], out[6]["r"], out[7]["r"]] == [0.0, 0.5, 1.0]
    assert out[8]["r"] is None and out[9]["r"] is None and out[9]["kg"] is None


def test_invalid_requests_get_null_scores(spark):
    rows = [("1", "30", "Single(1)", "40", "False", "False"), ("x", "30", "Single(1)", "40",
                                                                 "0", "0")]
    s = score(rq.validate_requests(rq.encode_requests(requests_df(spark, rows))))
    got = s.orderBy("request_id").collect()
    # (800 + 30 + 0 + 0 + 25 - 0) / 100
    assert got[0]["prediction"] == 8.55 and got[0]["band"] == "High"
    assert got[0]["risks"] == []
    assert got[1]["valid"] is False
    assert all(got[1][c] is None for c in ("prediction", "band", "status", "weight_kg",
                                           "weight_oz", "range_position", "risks"))


def test_describe_labels(spark):
    rows = [("1", "30", "Twins(2)", "40", "1", "0"), (None, "30", "x", "40", None, "yes")]
    d = rq.describe_labels(rq.encode_requests(requests_df(spark, rows))).orderBy("request_id")
    a, b = d.collect()
    assert (a["sex_label"], a["smoking_label"], a["drinking_label"], a["plurality_label"]) == (
        "BOY", "SMOKING", "NO DRINKING", "TWINS(2)")
    assert (b["sex_label"], b["smoking_label"], b["drinking_label"], b["plurality_label"]) == (
        None, "UNKNOWN", "DRINKING", None)


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    # 2026-03-02 23:30 UTC is still March 2nd in UTC but 15:30 in Los Angeles.
    df = spark.createDataFrame([(datetime(2026, 3, 2, 23, 30, tzinfo=timezone.utc),)],
                               "ts timestamp")
    got = []
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(F.unix_micros(sv.utc_hour("ts")).alias("h"),
                            F.unix_date(sv.utc_date("ts")).alias("d")).first()
            got.append((row["h"], row["d"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    hour = int(datetime(2026, 3, 2, 23, tzinfo=timezone.utc).timestamp() * 1_000_000)
    day = (datetime(2026, 3, 2) - datetime(1970, 1, 1)).days
    assert got == [(hour, day)] * 3


def test_long_counts_and_line_ends(spark):
    long = "9" * 20
    df = spark.createDataFrame([(long,), (f"x({long})",), ("2\n",), ("007",), ("0.0",), ("3.0",)], "v string")
    got = [r[0] for r in df.select(rq.encode_plurality("v")).collect()]
    assert got == [long, long, None, "7", "0", "Triplets(3)"]
    ages = spark.createDataFrame([("45\n",), (" 45 ",)], "v string").select(rq.encode_number("v")).collect()
    assert [r[0] for r in ages] == [None, 45.0]
