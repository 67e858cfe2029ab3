"""Explanation jobs: per-feature contributions for valid requests against a baseline
taken from TRAIN rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.functions.serving import reference_terms
from cradle.operators.attribution import additive_contributions, baseline_values
from cradle.plans.preparation import prepared_rows
from cradle.plans.requests import validated_requests

REFERENCE_INTERCEPT = 8.0


def train_baseline(spark: SparkSession, source_dir: str) -> dict[str, object]:
    train = prepared_rows(spark, source_dir).where(F.col("data_split") == "TRAIN")
    return baseline_values(train)


def valid_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return validated_requests(spark, source_dir).where("valid")


def explain_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact contributions of the fixed additive model for each valid request."""
    baseline = train_baseline(spark, source_dir)
    return additive_contributions(valid_requests(spark, source_dir), reference_terms(),
                                  baseline, REFERENCE_INTERCEPT)
