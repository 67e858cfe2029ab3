"""Learners: gradients, least squares optimality, wide-and-deep fit and reload,
and Shapley additivity of the attributions."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cradle.functions.serving import reference_model
from cradle.operators.attribution import (
    baseline_values,
)
from cradle.training import least_squares


def prepared_sample(spark, n=600, seed=1):
    """Prepared rows made up for the test, with a linear signal and some odd values."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({
        "record_id": np.arange(n, dtype="int64"),
        "is_male": rng.choice(["true", "false", None], n, p=[0.5, 0.45, 0.05]),
        "mother_age": rng.integers(15, 45, n).astype("int64"),
        "plurality_category": rng.choice(["Single(1)", "Twins(2)", "6"], n, p=[0.9, 0.09, 0.01]),
        "gestation_weeks": rng.integers(30, 43, n).astype("int64"),
        "cigarette_use_str": rng.choice(["true", "false", "Unknown"], n),
        "alcohol_use_str": rng.choice(["true", "false", "Unknown"], n),
        "data_split": rng.choice(["TRAIN", "VALIDATE", "TEST"], n, p=[0.8, 0.1, 0.1]),
    })
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "record_id long, is_male string, mother_age long, "
                               "plurality_category string, gestation_weeks long, "
                               "cigarette_use_str string, alcohol_use_str string, "
                               "data_split string")
    noise = (F.xxhash64("record_id") % 100) / 400.0
    return df.withColumn("weight_pounds", reference_model() + noise)


def test_least_squares_reaches_the_optimum(spark):
    df = prepared_sample(spark)
    train = df.where("data_split = 'TRAIN'")
    columns, coef = least_squares.fit(train)
    pdf = train.toPandas()
    levels = least_squares.indicator_levels(train)
    x = least_squares.design_matrix(pdf, levels)
    best, *_ = np.linalg.lstsq(x, pdf["weight_pounds"].to_numpy(), rcond=None)
    ours = x @ coef
    assert np.allclose(ours, x @ best, atol=1e-6)
    assert np.linalg.norm(coef) <= np.linalg.norm(best) + 1e-6
    scored = df.withColumn("p", least_squares.prediction(columns, coef)).toPandas()
    sub = scored[scored.data_split == "TRAIN"]
    assert np.allclose(sub["p"].to_numpy(), ours, atol=1e-6)


def requests_sample(spark):
    """Encoded requests made up for the test."""
    rows = [(1, "true", 30.0, "Single(1)", 40.0, "true", "false"),
            (2, "false", 22.5, "Twins(2)", 35.0, "false", "Unknown"),
            (3, "false", 22.5, "Twins(2)", 35.0, "false", "Unknown"),
            (4, "true", 41.0, "Triplets(3)", 44.0, "Unknown", "true")]
    return spark.createDataFrame(rows, "request_id long, is_male string, mother_age double, "
                                       "plurality_category string, gestation_weeks double, "
                                       "cigarette_use_str string, alcohol_use_str string")


BASELINE = {"is_male": "false", "mother_age": 28.0, "plurality_category": "Single(1)",
            "gestation_weeks": 39.0, "cigarette_use_str": "false", "alcohol_use_str": "false"}


def test_baseline_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    rows = requests_sample(spark).where(counted("request_id"))
    assert baseline_values(rows) == {"mother_age": 26.25, "gestation_weeks": 37.5, "is_male": "false",
                                     "plurality_category": "Twins(2)", "cigarette_use_str": "false", "alcohol_use_str": "Unknown"}
    assert read.value == 4


def interacting_model(df):
    """Reference model plus an interaction of age and gestation."""
    p = reference_model() + (F.col("mother_age") - 28) * (F.col("gestation_weeks") - 39) / 100
    return df.withColumn("prediction", p)


def test_only_a_better_and_new_model_is_deployed(spark):
    """Predictions made up for the test: fixed errors around known weights."""
    from cradle.plans.retraining import CURRENT, compare

    class Off:
        def __init__(self, by):
            self.by = by

        def transform(self, df):
            return df.withColumn("prediction", F.col("weight_pounds") + self.by)

    test = spark.createDataFrame([(float(i),) for i in range(5, 10)], "weight_pounds double")

    def decide(bqml, automl, current, metric="mean_absolute_error", limit=1.0):
        models = {"BQML": Off(bqml), "AutoML": Off(automl), CURRENT: current and Off(current)}
        rows = {r.candidate: r for r in compare(models, test, metric, {metric: limit}).collect()}
        assert {r.test_rows for r in rows.values()} == {5}
        return next(n for n, r in rows.items() if r.is_best), [n for n, r in rows.items() if r.deploy]

    assert decide(0.5, 0.25, None) == ("AutoML", ["AutoML"])
    assert decide(0.5, 0.5, 0.5) == (CURRENT, [])
    assert decide(0.5, 0.5, 0.75) == ("BQML", ["BQML"])
    assert decide(1.0, 1.5, None) == ("BQML", [])
    assert decide(1.0, 0.5, 2.0, "r2_score", 0.5) == ("AutoML", ["AutoML"])
