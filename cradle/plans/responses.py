"""Jobs over logged endpoint responses: decoding, banding, request matching,
per-model serving health, canary comparison and provenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cradle.functions import serving as sv
from cradle.functions.responses import decode_prediction
from cradle.operators import rollout as ro
from cradle.plans.common import requests_once, table


def decoded_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every response row with its decoded prediction and whether it decoded."""
    resp = table(spark, source_dir, "prediction_responses")
    p = decode_prediction("response")
    return resp.withColumn("prediction", p).withColumn("decoded",
                                                       F.col("prediction").isNotNull())


def decode_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return decoded_responses(spark, source_dir).select(
        "request_id", "received_at", "deployed_model_id", "prediction", "decoded")


def band_logged_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The app's band, status, message, units and range position per response."""
    d = decoded_responses(spark, source_dir)
    p = F.col("prediction")
    b = sv.band(p)
    return d.select("request_id", "received_at", "prediction", b.alias("band"),
                    sv.band_status(b).alias("status"), sv.band_message(b).alias("message"),
                    sv.weight_lb(p).alias("weight_lb"), sv.weight_kg(p).alias("weight_kg"),
                    sv.weight_oz(p).alias("weight_oz"),
                    sv.range_position(p).alias("range_position"))


def match_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct request with its response count, first arrival, round trip and
    the earliest decodable prediction.

    Responses are reduced to one row per request before the join, so the join moves
    at most one row per request from each side.
    """
    req = requests_once(spark, source_dir, ("request_id", "endpoint_id", "sent_at"))
    d = decoded_responses(spark, source_dir)
    first_usable = F.min(F.when(F.col("decoded"), F.struct("received_at", "prediction")))
    per_request = d.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("received_at").alias("first_received_at"),
        first_usable["prediction"].alias("prediction"))
    j = req.join(per_request, "request_id", "left")
    rt = (F.unix_micros("first_received_at") - F.unix_micros("sent_at")) / F.lit(1000.0)
    return j.select("request_id", "endpoint_id", "sent_at",
                    F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
                    (F.coalesce("responses", F.lit(0)) > 0).alias("answered"),
                    "first_received_at", rt.alias("round_trip_ms"), "prediction")


def serving_quality_by_model(spark: SparkSession, source_dir: str,
                             exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Hourly responses, OK statuses, decoded answers, latency p50/p99 and mean
    prediction per deployed model. The exact percentiles take two passes with bounded
    memory per task; ``exact=False`` uses one bounded sketch per group instead."""
    from cradle.operators.quantiles import exact_quantiles

    d = decoded_responses(spark, source_dir).withColumn(
        "hour", sv.utc_hour("received_at"))
    lat = F.col("latency_ms")
    counts = [F.count(F.lit(1)).alias("responses"),
              F.count_if(F.col("http_status") == 200).alias("ok_status"),
              F.count_if("decoded").alias("decoded"),
              F.avg("prediction").alias("mean_prediction")]
    by = ("deployed_model_id", "hour")
    if exact:
        agg = exact_quantiles(d, lat, [0.5, 0.99], ["p50_latency_ms", "p99_latency_ms"], by,
                              extra=counts, carry=("http_status", "decoded", "prediction"))
    else:
        agg = d.groupBy(*by).agg(
            *counts, F.percentile_approx(lat, 0.5, accuracy).cast("double")
            .alias("p50_latency_ms"),
            F.percentile_approx(lat, 0.99, accuracy).cast("double").alias("p99_latency_ms"))
    return agg.select("deployed_model_id", "hour", "responses", "ok_status", "decoded",
                      (F.col("responses") - F.col("decoded")).alias("decode_failures"),
                      "p50_latency_ms", "p99_latency_ms", "mean_prediction")


def canary_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deployed models of one endpoint side by side: traffic, errors, level, bands."""
    d = decoded_responses(spark, source_dir)
    dep = (table(spark, source_dir, "deployments")
                   .select("deployed_model_id", "endpoint_id"))
    p = F.col("prediction")
    b = sv.band(p)
    rows = d.join(dep, "deployed_model_id", "left").withColumn("band", b)
    agg = rows.groupBy("endpoint_id", "deployed_model_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("http_status") != 200).alias("__errors"),
        F.count_if("decoded").alias("decoded"),
        F.avg("prediction").alias("mean_prediction"),
        F.count_if(F.col("band") == "Low").alias("__low"),
        F.count_if(F.col("band") == "Normal").alias("__normal"),
        F.count_if(F.col("band") == "High").alias("__high"))
    endpoint_total = F.sum("responses").over(Window.partitionBy("endpoint_id"))

    def share(num: str, den):
        return F.when(den != 0, F.col(num) / den)

    return agg.select(
        "endpoint_id", "deployed_model_id", "responses",
        share("responses", endpoint_total).alias("traffic_share"),
        share("__errors", F.col("responses")).alias("error_share"), "decoded",
        "mean_prediction", share("__low", F.col("decoded")).alias("low_share"),
        share("__normal", F.col("decoded")).alias("normal_share"),
        share("__high", F.col("decoded")).alias("high_share"))


def stamp_provenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each logged prediction with the registry details of the model behind it."""
    d = decode_responses(spark, source_dir)
    stamped = ro.stamp_provenance(d, table(spark, source_dir, "deployments"),
                                  table(spark, source_dir, "model_registry"))
    return stamped.select("request_id", "received_at", "deployed_model_id", "prediction",
                          "model_id", "model_version", "model_type", "registration_time",
                          "registered_mae")
