"""Backtest of the linear regressor: each birth year predicted from all earlier ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.operators import evaluate as ev
from cradle.operators import prepare as prep
from cradle.plans.common import table
from cradle.training import least_squares as ls
from cradle.training.encoding import FEATURES, LABEL, column_kinds

#: Column kinds that each run of the backtest declares.
SPECS = {"auto": {}, "weeks": {"gestation_weeks": "categorical"}}

_REPORT = ("spec string, test_year bigint, train_rows bigint, test_rows bigint, mae double, "
           "rmse double, r2 double")


def backtest_by_year(spark: SparkSession, source_dir: str,
                     specs: dict[str, dict[str, str]] = SPECS) -> DataFrame:
    """Error on each year of a regression fitted on all earlier years, for each of ``specs``.

    Normal equations are summed once per year; those of all earlier years add up to a year's fit,
    so the births are read once per spec however many years there are.
    """
    births = prep.recode(prep.extract(table(spark, source_dir, "natality"))).select(
        "year", LABEL, *FEATURES)
    models: dict[str, tuple] = {}
    sizes = []
    for spec, kinds in specs.items():
        numeric, categorical = column_kinds(kinds)
        levels = ls.indicator_levels(births, categorical)
        columns = ls.design_columns(levels, numeric)
        by_year = ls.equations_by(births, levels, F.col("year"), numeric)
        gram, xty, coefs = 0, 0, {}
        for year in sorted(by_year):
            if coefs or np.ndim(gram):
                coefs[year] = ls.solve_min_norm(columns, gram, xty, numeric)
                sizes.append((spec, year, int(round(gram[0, 0]))))
            gram, xty = gram + by_year[year][0], xty + by_year[year][1]
        models[spec] = levels, numeric, coefs
    if not sizes:
        return spark.createDataFrame([], _REPORT)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for spec, (levels, numeric, coefs) in models.items():
                own = pdf[pdf["year"].isin(list(coefs))]
                if len(own):
                    x = ls.design_matrix(own, levels, numeric)
                    by_row = np.stack([coefs[y] for y in own["year"]])
                    yield pd.DataFrame({"spec": spec, "test_year": own["year"], LABEL: own[LABEL],
                                        "prediction": (x * by_row).sum(1)})

    text = births.select("year", LABEL, *[F.col(c).cast("string").alias(c) for c in FEATURES])
    scored = text.mapInPandas(predict, f"spec string, test_year long, {LABEL} double, prediction double")
    errors = ev.regression_metrics(scored, by=("spec", "test_year"), median="none")
    fitted = spark.createDataFrame(sizes, "spec string, test_year long, train_rows long")
    return errors.join(fitted, ["spec", "test_year"]).select(
        "spec", "test_year", "train_rows", F.col("rows").alias("test_rows"),
        F.col("mean_absolute_error").alias("mae"), F.col("root_mean_squared_error").alias("rmse"),
        F.col("r2_score").alias("r2"))
