"""Inputs and output locations shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cradle.session import shared_path
from cradle.sources.tables import read_table, write_table

NAMESPACE = "cradle"


def warehouse(spark: SparkSession) -> str:
    """Location of the jobs' output namespace, below the shared folder."""
    return shared_path(spark, "warehouse", f"{NAMESPACE}.db")


def save(df: DataFrame, name: str) -> DataFrame:
    """Replace the output table ``name`` with ``df`` and return the table read back."""
    spark = df.sparkSession
    qualified = write_table(df, f"{NAMESPACE}.{name}", warehouse(spark))
    return spark.table(qualified)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def requests_once(spark: SparkSession, source_dir: str,
                  columns: tuple[str, ...] | None = None) -> DataFrame:
    """Prediction requests, one row per ``request_id``, optionally only ``columns``.

    Client retries repeat the whole row, so dropping exact copies (of any projection
    that keeps ``request_id``) leaves one row per id. ``distinct`` plans a hash
    aggregate that also drops copies inside each task before the shuffle, so even an id
    repeated very many times moves only one row per task; projecting first keeps the
    scan to the columns a job needs.
    """
    req = table(spark, source_dir, "prediction_requests")
    if columns:
        req = req.select("request_id", *[c for c in columns if c != "request_id"])
    return req.distinct()
