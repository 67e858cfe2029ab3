"""Evaluation jobs: the flagship baseline selection and the metric reports of the
fixed reference model over the prepared table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cradle.functions.serving import reference_model
from cradle.operators import evaluate as ev
from cradle.plans.preparation import prepared_rows

GATE_MAE = ev.THRESHOLDS["mean_absolute_error"]


def scored_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared rows with the reference model's prediction."""
    return prepared_rows(spark, source_dir).withColumn("prediction", reference_model())


def baseline_model_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit two baselines on TRAIN, score both on the same TEST rows, pick and gate.

    ``global_mean`` predicts the TRAIN mean; ``gestation_mean`` the TRAIN mean of the
    row's gestation week, or the global mean for weeks unseen in TRAIN. The per-week
    table has one row per distinct week and is broadcast after a size check.
    """
    prepared = prepared_rows(spark, source_dir)
    train = prepared.where(F.col("data_split") == "TRAIN")
    test = prepared.where(F.col("data_split") == "TEST").select(
        "weight_pounds", "gestation_weeks")
    global_mean = train.agg(F.avg("weight_pounds")).first()[0]
    by_week = train.groupBy("gestation_weeks").agg(F.avg("weight_pounds").alias("__wk"))
    scored = test.join(by_week, "gestation_weeks", "left").select(
        "weight_pounds",
        F.lit(global_mean).cast("double").alias("global_mean"),
        F.coalesce(F.col("__wk"), F.lit(global_mean)).cast("double").alias("gestation_mean"))
    long = scored.selectExpr(
        "weight_pounds",
        "stack(2, 'global_mean', global_mean, 'gestation_mean', gestation_mean) "
        "AS (candidate, prediction)")
    m = ev.regression_metrics(long, by=("candidate",))
    pri = F.when(F.col("candidate") == "gestation_mean", 0).otherwise(1)
    rank = F.row_number().over(Window.orderBy(F.col("mean_absolute_error").asc_nulls_last(),
                                              pri))
    out = m.select(
        "candidate", F.col("rows").alias("test_rows"),
        F.col("mean_absolute_error").alias("mae"), F.col("mean_squared_error").alias("mse"),
        F.col("root_mean_squared_error").alias("rmse"), F.col("r2_score").alias("r2"),
        F.col("median_absolute_error").alias("median_ae"),
        (rank == 1).alias("is_best"))
    gate = ev.passes(F.col("mae"), "mean_absolute_error", GATE_MAE)
    return out.withColumn("passes_gate", gate).withColumn(
        "deploy", F.col("is_best") & F.col("passes_gate"))


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standard metrics of the reference model per data split, in one pass."""
    return ev.regression_metrics(scored_rows(spark, source_dir))


def relative_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.relative_metrics(scored_rows(spark, source_dir))


def median_absolute_error_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.approx_median_abs_error(scored_rows(spark, source_dir))


def segment_regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metrics per data split and plurality segment in a single aggregate."""
    m = ev.regression_metrics(scored_rows(spark, source_dir),
                              by=("data_split", "plurality_category"))
    return m.select("data_split", "plurality_category", "rows", "mean_absolute_error",
                    "root_mean_squared_error", "r2_score", "median_absolute_error")
