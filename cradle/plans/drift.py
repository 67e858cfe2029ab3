"""Drift of served requests from the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.functions.requests import encode_requests
from cradle.functions.serving import utc_date
from cradle.operators.attribution import NUMERIC, OUTPUT_NAMES
from cradle.operators.drift import feature_drift
from cradle.plans.common import requests_once
from cradle.plans.preparation import prepared_rows


def retrain_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance of each endpoint's daily requests from the TRAIN rows, feature by feature."""
    requests = encode_requests(
        requests_once(spark, source_dir).withColumn("day", utc_date("sent_at")),
        keep=("endpoint_id", "day"))
    train = prepared_rows(spark, source_dir).where(F.col("data_split") == "TRAIN")
    return feature_drift(requests, train, OUTPUT_NAMES, NUMERIC, ("endpoint_id", "day"))
