"""Jobs over the training runs' metric log: harmonised metrics, the best candidate
per run, the quality gate, and registration of passing winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cradle.operators import evaluate as ev
from cradle.operators import metric_log as ml
from cradle.operators import rollout as ro
from cradle.plans.common import save, table

REGISTRY_UPDATES_TABLE = "registry_updates"


def harmonize_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return ml.harmonize(table(spark, source_dir, "metric_log"))


def select_best_candidate(spark: SparkSession, source_dir: str,
                          metric: str = ev.DEFAULT_METRIC) -> DataFrame:
    best = ev.select_best(harmonize_metrics(spark, source_dir), metric)
    return best.select("run_id", "metric", "best_framework", "best_value")


def quality_gate(spark: SparkSession, source_dir: str,
                 metric: str = ev.DEFAULT_METRIC) -> DataFrame:
    best = ev.select_best(harmonize_metrics(spark, source_dir), metric)
    gated = ev.quality_gate(best, metric)
    return gated.select("run_id", "best_framework", "metric", "best_value", "threshold",
                        "deploy")


def gate_all_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.gate_all(harmonize_metrics(spark, source_dir))


def register_winning_model(spark: SparkSession, source_dir: str,
                           metric: str = ev.DEFAULT_METRIC) -> DataFrame:
    """New registry versions for runs whose winner passes the gate.

    Each passing run's winner becomes the next version of one registered model of its
    framework: the one registered last (then the smallest id). It carries its harmonised
    metrics as JSON, the run id as lineage, and a flag marking it for deployment. Runs are
    numbered in order of their first log time, so reruns give the same versions; days are
    numbered on their own and added up, so no task holds all runs of a framework.
    """
    metrics = harmonize_metrics(spark, source_dir)
    best = ev.quality_gate(ev.select_best(metrics, metric), metric).where("deploy")
    first_logged = table(spark, source_dir, "metric_log").groupBy("run_id").agg(
        F.min("logged_at").alias("run_logged_at"))
    winners = (best.join(metrics.withColumnRenamed("framework", "best_framework"),
                         ["run_id", "best_framework"])
               .join(first_logged, "run_id"))
    reg = table(spark, source_dir, "model_registry")
    newest = reg.groupBy("model_type", "model_id").agg(
        F.max(ro.model_version_number()).alias("latest_version"),
        F.max_by("display_name", ro.model_version_number()).alias("display_name"),
        F.max("registration_time").alias("registered"))
    order = Window.partitionBy("model_type").orderBy(F.desc_nulls_last("registered"), "model_id")
    per_type = newest.withColumn("n", F.row_number().over(order)).where("n = 1").drop("n", "registered")
    winners = winners.withColumn("day", F.to_date("run_logged_at"))
    before = (Window.partitionBy("best_framework").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, -1))
    days = winners.groupBy("best_framework", "day").agg(F.count("*").alias("n")).select(
        "best_framework", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    in_day = Window.partitionBy("best_framework", "day").orderBy("run_logged_at", "run_id")
    winners = winners.withColumn("place", F.row_number().over(in_day)).join(days, ["best_framework", "day"])
    metrics_json = F.to_json(F.struct(*[F.col(c) for c in ev.METRICS]))
    out = winners.join(per_type, winners.best_framework == per_type.model_type, "left").select(
        "run_id", F.col("best_framework").alias("model_type"), "model_id", "display_name",
        (F.coalesce("latest_version", F.lit(0)) + F.col("earlier") + F.col("place"))
        .cast("string").alias("model_version"),
        F.col("metric"), F.col("best_value"), metrics_json.alias("metrics_json"),
        F.col("run_logged_at").alias("registration_time"),
        F.lit(True).alias("deploy"))
    return save(out, REGISTRY_UPDATES_TABLE)
