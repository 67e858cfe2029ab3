"""Saving and explicitly loading trained models, with their metrics and version.

A model folder holds the model itself and a one-row metadata table. Versions of a
named model are listed in an append-only Parquet table beside them; loading reads
that table and picks the newest version, so nothing is reused implicitly.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cradle.session import path_status
from cradle.training.auto import SparkModel
from cradle.training.wide_deep import WideDeepModel


def save(spark: SparkSession, model, root: str, framework: str,
         metrics: dict[str, float]) -> str:
    """Write ``model`` as a new version below ``root``; returns the version."""
    version = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    path = f"{root.rstrip('/')}/v{version}"
    if isinstance(model, WideDeepModel):
        model.save(spark, f"{path}/model")
    else:
        model.pipeline.write().save(f"{path}/model")
    row = (version, model.kind, framework, json.dumps(metrics), f"{path}/model",
           datetime.now(timezone.utc))
    spark.createDataFrame([row], "version string, kind string, framework string, "
                                 "metrics_json string, path string, saved_at timestamp"
                          ).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def latest(spark: SparkSession, root: str):
    """Metadata row of the newest saved version, or None."""
    path = f"{root.rstrip('/')}/versions"
    if path_status(spark, path) is None:
        return None
    versions = spark.read.parquet(path)
    return versions.orderBy(F.col("version").desc()).first()


def load(spark: SparkSession, meta) -> WideDeepModel | SparkModel:
    """Load the model a metadata row points to."""
    if meta["kind"] == WideDeepModel.kind:
        row = spark.read.parquet(meta["path"]).first()
        return WideDeepModel.from_row(row["meta"], row["theta"])
    return SparkModel(PipelineModel.load(meta["path"]))
