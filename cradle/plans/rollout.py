"""Rollout jobs: traffic splits, request routing and canary scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.operators import rollout as ro
from cradle.plans.common import requests_once, save, table
from cradle.functions import requests as rq
from cradle.functions.serving import reference_model

CANARY_TABLE = "canary_scored_requests"


def traffic_shares(spark: SparkSession, source_dir: str, percent: float = 100.0,
                   targets: dict[str, str] | None = None) -> DataFrame:
    return ro.traffic_shares(table(spark, source_dir, "deployments"), percent, targets)


def routed_requests(spark: SparkSession, source_dir: str, percent: float = 100.0,
                    targets: dict[str, str] | None = None) -> DataFrame:
    shares = traffic_shares(spark, source_dir, percent, targets)
    return ro.route(requests_once(spark, source_dir), shares)


def _routed_ids(spark: SparkSession, source_dir: str, percent: float,
                targets: dict[str, str] | None) -> DataFrame:
    shares = traffic_shares(spark, source_dir, percent, targets)
    return ro.route(requests_once(spark, source_dir, ("request_id", "endpoint_id")), shares)


def route_requests(spark: SparkSession, source_dir: str, percent: float = 100.0,
                   targets: dict[str, str] | None = None) -> DataFrame:
    """Every distinct request assigned to one deployment of its endpoint."""
    return _routed_ids(spark, source_dir, percent, targets).select(
        "request_id", "endpoint_id", "bucket", "deployed_model_id")


def canary_scoring(spark: SparkSession, source_dir: str, percent: float = 100.0,
                   targets: dict[str, str] | None = None) -> DataFrame:
    """Route, attach registry details and score each request; write the result.

    Every deployment is scored with the fixed reference model here; a deployment's
    own model would be applied per ``deployed_model_id`` in the same plan.
    """
    routed = routed_requests(spark, source_dir, percent, targets)
    encoded = rq.validate_requests(rq.encode_requests(
        routed, keep=("request_id", "endpoint_id", "deployed_model_id")))
    scored = encoded.withColumn("prediction", F.when(F.col("valid"), reference_model()))
    dep = (table(spark, source_dir, "deployments").select("deployed_model_id",
                                                                   "model_id"))
    reg = (ro.newest_registry(table(spark, source_dir, "model_registry")).select(
        "model_id", "model_version", "model_type"))
    out = (scored.join(dep, "deployed_model_id", "left").join(reg, "model_id", "left")
           .select("request_id", "endpoint_id", "deployed_model_id", "model_id",
                   "model_version", "model_type", "prediction"))
    return save(out, CANARY_TABLE)
