"""Extraction boundaries, recoding, split keys and the reproducible row cap."""

from __future__ import annotations

from pyspark.sql import functions as F

from cradle.operators import prepare as prep
from cradle.sources.tables import NATALITY


def births(spark, rows):
    """Birth records built for the test; unspecified columns are null."""
    names = [f.name for f in NATALITY]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, NATALITY)


BASE = dict(record_id=1, year=2005, month=7, wday=None, state=None, mother_birth_state=None,
            weight_pounds=7.5, mother_age=30, plurality=1, gestation_weeks=39,
            is_male=True, cigarette_use=None, alcohol_use=False)


def test_extraction_boundaries(spark):
    cases = [dict(BASE, record_id=1, year=2000), dict(BASE, record_id=2, year=2001),
             dict(BASE, record_id=3, gestation_weeks=19), dict(BASE, record_id=4, gestation_weeks=20),
             dict(BASE, record_id=5, gestation_weeks=99), dict(BASE, record_id=6, plurality=None),
             dict(BASE, record_id=7, weight_pounds=0.0), dict(BASE, record_id=8, weight_pounds=99.99),
             dict(BASE, record_id=9, mother_age=0), dict(BASE, record_id=10, year=None)]
    kept = {r["record_id"] for r in prep.extract(births(spark, cases)).collect()}
    assert kept == {2, 4, 5, 8}


def test_repeated_rows_stay(spark):
    df = births(spark, [BASE, BASE, BASE])
    assert prep.extract(df).count() == 3
    assert prep.prepare(df).count() == 3


def test_recoding_and_split_key(spark):
    rows = [dict(BASE, record_id=1, plurality=2), dict(BASE, record_id=2, plurality=6, is_male=None)]
    out = {r["record_id"]: r for r in prep.prepare(births(spark, rows), keep_key=True).collect()}
    assert out[1]["plurality_category"] == "Twins(2)"
    assert out[2]["plurality_category"] == "6"
    assert out[2]["is_male"] is None
    assert out[1]["cigarette_use_str"] == "Unknown" and out[1]["alcohol_use_str"] == "false"
    assert out[1]["split_key"] == "200570UnknownUnknown"
    # Fingerprint -4716668993650880081: |h| mod 10 = 1, so TRAIN.
    assert out[1]["data_split"] == "TRAIN"


def test_legacy_table_nulls_other_plurality(spark):
    rows = [dict(BASE, record_id=1, year=2004, plurality=6), dict(BASE, record_id=2, year=2003)]
    out = prep.prepare_legacy(births(spark, rows)).collect()
    assert [r["record_id"] for r in out] == [1]
    assert out[0]["plurality"] is None


def test_null_month_goes_to_test(spark):
    rows = [dict(BASE, month=None)]
    out = prep.prepare(births(spark, rows), keep_key=True).first()
    assert out["split_key"] is None and out["data_split"] == "TEST"


def test_equal_keys_share_a_split(spark, sf001):
    from cradle.plans.preparation import prepared_rows

    p = prepared_rows(spark, sf001, keep_key=True)
    per_key = p.groupBy("split_key").agg(F.count_distinct("data_split").alias("n"))
    assert per_key.where("n > 1").count() == 0


def test_cap_rows_is_exact_and_stable(spark):
    rows = [dict(BASE, record_id=i) for i in range(500)] + [dict(BASE, record_id=7)] * 3
    df = births(spark, rows)
    prepared = prep.prepare(df)
    a = sorted(r["record_id"] for r in prep.cap_rows(prepared.repartition(7), 120).collect())
    b = sorted(r["record_id"] for r in prep.cap_rows(prepared.repartition(2), 120).collect())
    assert len(a) == 120 and a == b
    assert prep.cap_rows(prepared, 10_000).count() == 503
    assert prep.cap_rows(prepared, 0).count() == 0


def test_rejection_report_counts_each_rule(spark):
    rows = [dict(BASE, record_id=1, year=1999, mother_age=0), dict(BASE, record_id=2)]
    out = {r["rule"]: r["rows"] for r in prep.rejection_counts(births(spark, rows)).collect()}
    assert out == {"year": 1, "weight_pounds": 0, "mother_age": 1, "plurality": 0,
                   "gestation_weeks": 0, "kept": 1}


def test_vocabulary_indices_and_moments(spark):
    rows = [dict(BASE, record_id=1, mother_age=20), dict(BASE, record_id=2, mother_age=30,
                                                          is_male=False)]
    vocab = prep.vocabulary(prep.prepare(births(spark, rows)))
    got = {(r["feature"], r["value"]): r for r in vocab.collect()}
    assert got[("is_male", "false")]["index"] == 0 and got[("is_male", "true")]["index"] == 1
    assert got[("mother_age", None)]["mean"] == 25.0
    assert abs(got[("mother_age", None)]["stddev"] - 7.0710678) < 1e-6
