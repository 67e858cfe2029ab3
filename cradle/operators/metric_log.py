"""Harmonisation of the long, inconsistently named metric log of training runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Logged metric names and the standard column each one feeds.
NAME_MAP = {
    "mean_absolute_error": "mean_absolute_error",
    "meanAbsoluteError": "mean_absolute_error",
    "mae": "mean_absolute_error",
    "mean_squared_error": "mean_squared_error",
    "MeanSquaredError": "mean_squared_error",
    "mse": "mean_squared_error",
    "root_mean_squared_error": "root_mean_squared_error",
    "rootMeanSquaredError": "root_mean_squared_error",
    "r2_score": "r2_score",
    "rSquared": "r2_score",
    "median_absolute_error": "median_absolute_error",
    "medianAbsoluteError": "median_absolute_error",
}
COLUMNS = ("mean_absolute_error", "mean_squared_error", "root_mean_squared_error",
           "r2_score", "median_absolute_error")
# Framework names as written in the output; matching ignores case.
FRAMEWORKS = ("BQML", "AutoML")

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def framework_name(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for name in FRAMEWORKS:
        hit = F.lower(c) == name.lower()
        out = F.when(hit, F.lit(name)) if out is None else out.when(hit, F.lit(name))
    return out.otherwise(c)


def metric_number(col: Column | str) -> Column:
    """Text without surrounding spaces read as a finite decimal number; else null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    number = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def harmonize(log: DataFrame) -> DataFrame:
    """One row per run and framework with the five standard metric columns.

    One aggregate: per column, the readable value logged earliest wins (then the
    smallest). A missing MSE is derived from a known RMSE, and the reverse.
    """
    mapping = F.create_map(*[x for kv in NAME_MAP.items() for x in map(F.lit, kv)])
    rows = log.select(
        "run_id", framework_name("framework").alias("framework"),
        F.try_element_at(mapping, F.col("metric_name")).alias("column"),
        metric_number("metric_value").alias("value"), "logged_at")
    readable = F.col("value").isNotNull()
    aggs = [F.min(F.when((F.col("column") == c) & readable,
                         F.struct("logged_at", "value")))["value"].alias(c) for c in COLUMNS]
    wide = rows.groupBy("run_id", "framework").agg(*aggs)
    mse, rmse = F.col("mean_squared_error"), F.col("root_mean_squared_error")
    return wide.select(
        "run_id", "framework", "mean_absolute_error",
        F.coalesce(mse, rmse * rmse).alias("mean_squared_error"),
        F.coalesce(rmse, F.when(mse >= 0, F.sqrt(mse))).alias("root_mean_squared_error"),
        "r2_score", "median_absolute_error")
