"""Declared schemas of the service's tables, and reading, writing and auditing them.

Every read goes through a declared ``StructType`` so a drifted source fails loudly
instead of silently changing types, and Parquet column pruning and filter pushdown
apply to each scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, D, B, T = StringType(), LongType(), DoubleType(), BooleanType(), TimestampType()

NATALITY = _schema(
    ("record_id", L), ("source_year", L), ("year", L), ("month", L), ("day", L),
    ("wday", L), ("state", S), ("is_male", B), ("weight_pounds", D), ("plurality", L),
    ("apgar_5min", L), ("mother_residence_state", S), ("mother_age", L),
    ("gestation_weeks", L), ("mother_married", B), ("mother_birth_state", S),
    ("cigarette_use", B), ("cigarettes_per_day", L), ("alcohol_use", B),
    ("drinks_per_week", L), ("weight_gain_pounds", L), ("father_age", L),
    ("record_weight", L),
)

# Requests carry every feature as text, exactly as clients sent it.
PREDICTION_REQUESTS = _schema(
    ("request_id", L), ("endpoint_id", S), ("sent_at", T), ("client", S),
    ("is_male", S), ("mother_age", S), ("plurality", S), ("gestation_weeks", S),
    ("cigarette_use", S), ("alcohol_use", S),
)

PREDICTION_RESPONSES = _schema(
    ("request_id", L), ("deployed_model_id", S), ("received_at", T),
    ("http_status", L), ("latency_ms", D), ("response", S),
)

BIRTH_OUTCOMES = _schema(("request_id", L), ("reported_at", T), ("weight_pounds", D))

EXPLANATIONS = _schema(
    ("request_id", L), ("deployed_model_id", S), ("explained_at", T),
    ("baseline_output", D), ("instance_output", D), ("features", ArrayType(S)),
    ("feature_values", ArrayType(S)), ("contributions", ArrayType(D)),
)

REQUEST_LOG = _schema(
    ("log_id", L), ("ts", T), ("ingested_at", T), ("service_name", S), ("revision", S),
    ("method", S), ("path", S), ("status", L), ("latency_ms", D), ("user_agent", S),
)

METRIC_LOG = _schema(
    ("run_id", S), ("framework", S), ("metric_name", S), ("metric_value", S),
    ("logged_at", T),
)

DEPLOYMENTS = _schema(
    ("deployed_model_id", S), ("endpoint_id", S), ("model_id", S), ("create_time", T),
    ("traffic_percent", D), ("machine_type", S),
)

MODEL_REGISTRY = _schema(
    ("model_id", S), ("model_version", S), ("model_type", S), ("display_name", S),
    ("registration_time", T), ("metrics_json", S),
)

SCHEMAS: dict[str, StructType] = {
    "natality": NATALITY,
    "prediction_requests": PREDICTION_REQUESTS,
    "prediction_responses": PREDICTION_RESPONSES,
    "birth_outcomes": BIRTH_OUTCOMES,
    "explanations": EXPLANATIONS,
    "request_log": REQUEST_LOG,
    "metric_log": METRIC_LOG,
    "deployments": DEPLOYMENTS,
    "model_registry": MODEL_REGISTRY,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of a source table stored as ``<dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Scan one source table with its declared schema."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(source_dir, name))


def write_table(df: DataFrame, table: str, location: str) -> str:
    """Replace ``namespace.table`` whole with ``df`` and return its qualified name.

    The namespace is created at ``location`` if absent. Each replacement is written to a
    folder of its own, and the table is then registered anew over it with the new schema,
    so a job that still reads the old version keeps its files.
    """
    spark = df.sparkSession
    namespace, _, name = table.rpartition(".")
    if not namespace:
        raise ValueError("table must be qualified as namespace.name")
    location = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    path = f"{location}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    qualified = f"`{namespace}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    return f"{namespace}.{name}"


def _readable(spark: SparkSession, name: str) -> DataFrame | None:
    try:
        if spark.catalog.tableExists(name):
            return spark.table(name)
    except Exception:
        pass
    try:
        return spark.read.parquet(name)
    except Exception:
        return None


def audit_tables(spark: SparkSession, targets: Iterable[tuple[str, str]]) -> DataFrame:
    """Existence and row count of each stage's output; missing tables give a row too.

    Each existing table contributes one global count (a partial aggregate per scan
    task), so the audit never moves table rows; the per-target rows are unioned.
    """
    parts = []
    for stage, name in targets:
        df = _readable(spark, name)
        if df is None:
            part = spark.range(1).select(
                F.lit(stage).alias("stage"), F.lit(name).alias("table_name"),
                F.lit(False).alias("table_exists"),
                F.lit(None).cast("bigint").alias("row_count"))
        else:
            part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(stage).alias("stage"), F.lit(name).alias("table_name"),
                F.lit(True).alias("table_exists"), F.col("row_count"))
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
