"""Jobs that use the weights reported after birth: accuracy in service and the next
traffic split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.functions.serving import utc_date
from cradle.operators import evaluate as ev
from cradle.operators import gradual_rollout as gr
from cradle.operators import outcomes as oc
from cradle.operators import rollout as ro
from cradle.plans.common import save, table
from cradle.plans.responses import decoded_responses

SPLIT_TABLE = "next_traffic_split"
CHALLENGER_TABLE = "challenger_shares"


def _labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    decoded = decoded_responses(spark, source_dir).select(
        "request_id", "deployed_model_id", utc_date("received_at").alias("day"), "prediction")
    return oc.labelled_predictions(decoded, table(spark, source_dir, "birth_outcomes"))


def online_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of served predictions per deployed model and day of the response."""
    return oc.accuracy(_labelled(spark, source_dir), ("deployed_model_id", "day"))


def warning_hit_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each deployed model's weight warnings were right, and how many it missed."""
    return oc.band_hits(_labelled(spark, source_dir), "deployed_model_id")


def rollout_decision(spark: SparkSession, source_dir: str, metric: str = ev.DEFAULT_METRIC,
                     thresholds: dict[str, float] = ev.THRESHOLDS,
                     percent: float = 100.0) -> DataFrame:
    """Give ``percent`` of an endpoint's traffic to its most accurate deployment if that one
    passes the threshold, else keep the endpoint's split; the new split replaces the old table.
    """
    metric = ev.resolve_metric(metric)
    deployments = table(spark, source_dir, "deployments")
    served = oc.accuracy(_labelled(spark, source_dir), ("deployed_model_id",))
    judged = ev.rank_candidates(
        deployments.join(served, "deployed_model_id", "left"), metric, by=("endpoint_id",),
        candidate="deployed_model_id", priority=())
    value = F.col(metric)
    judged = judged.select(
        "endpoint_id", "deployed_model_id", F.coalesce("labelled", F.lit(0)).alias("labelled"),
        value.alias("metric_value"), ((F.col("rank") == 1) & value.isNotNull()).alias("is_best"),
        ev.passes(value, metric, thresholds.get(metric)).alias("passes_gate"), "traffic_percent")
    judged = save(judged, f"{SPLIT_TABLE}_candidates")
    # One row per endpoint at most.
    winners = {r.endpoint_id: r.deployed_model_id
               for r in judged.where("is_best AND passes_gate").collect()}
    shares = ro.traffic_shares(deployments, percent, winners).select(
        "deployed_model_id", "share_percent")
    promoted = F.col("endpoint_id").isin(list(winners)) if winners else F.lit(False)
    return save(judged.join(shares, "deployed_model_id", "left").select(
        "endpoint_id", "deployed_model_id", "labelled", "metric_value", "is_best", "passes_gate",
        F.when(promoted, F.col("share_percent")).otherwise(F.col("traffic_percent"))
        .alias("next_percent")), SPLIT_TABLE)


def gradual_rollout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Widen, hold or roll back each endpoint's newest model day by day; the shares that follow
    replace the old table."""
    decisions = save(gr.decide(decoded_responses(spark, source_dir), table(spark, source_dir, "birth_outcomes"),
                               table(spark, source_dir, "deployments")), f"{CHALLENGER_TABLE}_by_day")
    latest = decisions.groupBy("endpoint_id").agg(F.max_by(F.struct("challenger", "percent"), "day").alias("last"))
    save(latest.select("endpoint_id", F.col("last.challenger").alias("deployed_model_id"), F.col("last.percent").alias("percent")),
         CHALLENGER_TABLE)
    return decisions
