"""Evaluation and selection: regression metrics per group, candidate choice and the
quality gate.

Every metric function is a single ``groupBy(by).agg`` so one pass (with partial
aggregation before the shuffle) scores any number of models, splits or segments.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

METRICS = ("mean_absolute_error", "mean_squared_error", "root_mean_squared_error",
           "r2_score", "median_absolute_error")
# Quality thresholds of the current generation: errors must be below, R² above.
THRESHOLDS = {"mean_absolute_error": 0.9, "mean_squared_error": 1.2,
              "root_mean_squared_error": 1.1, "r2_score": 0.35}
HIGHER_IS_BETTER = {"r2_score"}
SHORT_NAMES = {"mean_absolute_error": "mae", "mean_squared_error": "mse",
               "root_mean_squared_error": "rmse", "r2_score": "r2"}
DEFAULT_METRIC = "mean_absolute_error"
# Ties between candidates go to the wide-and-deep model.
PRIORITY = ("BQML", "AutoML")


def _err(label: str, prediction: str) -> Column:
    return F.col(label) - F.col(prediction)


def r2(mse: Column, variance: Column) -> Column:
    """1 - mse / population variance, null when the variance is 0."""
    return F.when(variance != 0, F.lit(1.0) - mse / variance)


def regression_metrics(df: DataFrame, label: str = "weight_pounds",
                       prediction: str = "prediction", by: Sequence[str] = ("data_split",),
                       median: str = "exact", median_accuracy: int = 10000) -> DataFrame:
    """rows, MAE, MSE, RMSE, R² against the group's population variance, median |e|.

    ``median``: "exact" finds the exact median (mean of the two middle values for an
    even count) from counts per value (see ``quantiles``); "approx" keeps
    one bounded sketch per group, in a single pass; "none" leaves it null.
    """
    from cradle.operators.quantiles import exact_quantile

    e = _err(label, prediction)
    sums = [F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mean_absolute_error"),
            F.avg(e * e).alias("mean_squared_error"), F.var_pop(label).alias("__var")]
    if median == "exact":
        agg = exact_quantile(df, F.abs(e), 0.5, by, name="median_absolute_error",
                             extra=sums, carry=(label, prediction))
    else:
        med = (F.percentile_approx(F.abs(e), 0.5, median_accuracy).cast("double")
               if median == "approx" else F.lit(None).cast("double"))
        agg = df.groupBy(*by).agg(*sums, med.alias("median_absolute_error"))
    return agg.select(
        *by, "rows", "mean_absolute_error", "mean_squared_error",
        F.sqrt("mean_squared_error").alias("root_mean_squared_error"),
        r2(F.col("mean_squared_error"), F.col("__var")).alias("r2_score"),
        "median_absolute_error",
    )


def relative_metrics(df: DataFrame, label: str = "weight_pounds",
                     prediction: str = "prediction", by: Sequence[str] = ("data_split",)
                     ) -> DataFrame:
    """MAPE in percent over non-zero labels; RMSLE, null if any value is negative."""
    y, p = F.col(label), F.col(prediction)
    ape = F.when(y != 0, F.abs((y - p) / y))
    negative = F.count_if((y < 0) | (p < 0))
    sle = F.pow(F.log1p(p) - F.log1p(y), 2)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg(ape) * 100).alias("mape"),
        F.when(negative == 0, F.sqrt(F.avg(sle))).alias("rmsle"),
    )


def approx_median_abs_error(df: DataFrame, label: str = "weight_pounds",
                            prediction: str = "prediction",
                            by: Sequence[str] = ("data_split",),
                            accuracy: int = 10000) -> DataFrame:
    """Median |e| from a bounded quantile sketch (rank error about rows / accuracy)."""
    e = F.abs(_err(label, prediction))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(e, 0.5, accuracy).cast("double").alias("approx_median_ae"))


def resolve_metric(metric: str) -> str:
    """An unknown metric name falls back to mean absolute error, with a warning."""
    if metric in THRESHOLDS:
        return metric
    log.warning("unknown metric %r; using %s", metric, DEFAULT_METRIC)
    return DEFAULT_METRIC


def _clean(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def rank_candidates(metrics: DataFrame, metric: str, by: Sequence[str] = ("run_id",),
                    candidate: str = "framework",
                    priority: Sequence[str] = PRIORITY) -> DataFrame:
    """Adds ``rank`` within each group: best value first, missing (or NaN) last, ties
    by ``priority`` and then by candidate name."""
    metric = resolve_metric(metric)
    value = _clean(F.col(metric))
    order_value = value.desc_nulls_last() if metric in HIGHER_IS_BETTER else \
        value.asc_nulls_last()
    pri = F.lit(len(priority))
    for i, name in reversed(list(enumerate(priority))):
        pri = F.when(F.col(candidate) == name, F.lit(i)).otherwise(pri)
    w = Window.partitionBy(*by).orderBy(order_value, pri, F.col(candidate))
    return metrics.withColumn("rank", F.row_number().over(w))


def select_best(metrics: DataFrame, metric: str = DEFAULT_METRIC,
                by: Sequence[str] = ("run_id",), candidate: str = "framework",
                priority: Sequence[str] = PRIORITY) -> DataFrame:
    """One row per group: the metric used, the best candidate and its value."""
    used = resolve_metric(metric)
    ranked = rank_candidates(metrics, used, by, candidate, priority)
    return ranked.where(F.col("rank") == 1).select(
        *by, F.lit(used).alias("metric"), F.col(candidate).alias(f"best_{candidate}"),
        _clean(F.col(used)).alias("best_value"))


def passes(value: Column, metric: str, threshold: float | None = None) -> Column:
    """Strictly below the threshold (above for R²); equality and missing fail.

    An absent threshold passes every finite error and no R², with a warning."""
    if threshold is None:
        threshold = THRESHOLDS.get(metric)
    if threshold is None:
        log.warning("no threshold for %s; treating it as infinite", metric)
        return F.coalesce(value.isNotNull() & F.lit(metric not in HIGHER_IS_BETTER),
                          F.lit(False))
    v = _clean(value)
    test = v > threshold if metric in HIGHER_IS_BETTER else v < threshold
    return F.coalesce(test, F.lit(False))


def quality_gate(best: DataFrame, metric: str = DEFAULT_METRIC,
                 thresholds: dict[str, float] = THRESHOLDS) -> DataFrame:
    """Adds ``threshold`` and ``deploy`` to the rows of :func:`select_best`."""
    used = resolve_metric(metric)
    limit = thresholds.get(used)
    return (best.withColumn("threshold", F.lit(limit).cast("double"))
            .withColumn("deploy", passes(F.col("best_value"), used, limit)))


def gate_all(metrics: DataFrame, thresholds: dict[str, float] = THRESHOLDS,
             by: Sequence[str] = ("run_id", "framework")) -> DataFrame:
    """Which of the thresholds each row's model passes."""
    return metrics.select(*by, *[passes(F.col(m), m, t).alias(f"passes_{SHORT_NAMES[m]}")
                                 for m, t in thresholds.items()])
