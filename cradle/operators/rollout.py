"""Rollout: traffic splits per endpoint, request routing and model provenance.

Joins against deployments and registry entries leave the choice of broadcast or shuffle
to adaptive execution, which knows their measured size and splits hot endpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def traffic_shares(deployments: DataFrame, percent: float = 100.0,
                   targets: dict[str, str] | None = None) -> DataFrame:
    """Share and ``[lo, hi)`` interval of every deployment after a rollout.

    The target (given per endpoint, else the newest deployment, missing times last and
    ties to the smallest id) gets ``percent``; the others split the rest equally; a
    lone deployment gets 100. Intervals run from 0, target first, then by id.
    """
    dep = deployments.select("endpoint_id", "deployed_model_id", "create_time")
    if targets:
        spark = deployments.sparkSession
        wanted = spark.createDataFrame(list(targets.items()),
                                       "endpoint_id string, target_id string")
        unknown = (wanted.join(dep, (wanted.endpoint_id == dep.endpoint_id)
                               & (wanted.target_id == dep.deployed_model_id), "left_anti")
                   .collect())
        if unknown:
            raise ValueError(f"targets not deployed on their endpoints: {unknown}")
        dep = dep.join(F.broadcast(wanted), "endpoint_id", "left")
        chosen = F.coalesce(F.col("target_id") == F.col("deployed_model_id"), F.lit(False))
        newest = Window.partitionBy("endpoint_id").orderBy(
            (~chosen).cast("int"), F.col("create_time").desc_nulls_last(),
            "deployed_model_id")
    else:
        newest = Window.partitionBy("endpoint_id").orderBy(
            F.col("create_time").desc_nulls_last(), "deployed_model_id")
    ranked = dep.withColumn("__pick", F.row_number().over(newest))
    per_endpoint = Window.partitionBy("endpoint_id")
    n = F.count(F.lit(1)).over(per_endpoint)
    is_target = F.col("__pick") == 1
    share = (F.when(n == 1, F.lit(100.0)).when(is_target, F.lit(float(percent)))
             .otherwise((F.lit(100.0) - F.lit(float(percent))) / (n - 1)))
    shared = ranked.select("endpoint_id", "deployed_model_id", is_target.alias("is_target"),
                           share.alias("share_percent"))
    order = Window.partitionBy("endpoint_id").orderBy(
        F.col("is_target").desc(), "deployed_model_id")
    running = F.sum("share_percent").over(order.rowsBetween(Window.unboundedPreceding, 0))
    last = F.row_number().over(order) == F.count(F.lit(1)).over(per_endpoint)
    ends = shared.withColumn("hi", F.when(last, F.lit(100.0)).otherwise(running))
    # Each interval starts exactly where the one before it ends, whatever was rounded.
    return ends.select(
        "endpoint_id", "deployed_model_id", "is_target", "share_percent",
        F.coalesce(F.lag("hi").over(order), F.lit(0.0)).alias("lo"), "hi")


def request_bucket(request_id: Column | str = "request_id") -> Column:
    """A request's position in [0, 100): (id mod 10000) / 100."""
    rid = F.col(request_id) if isinstance(request_id, str) else request_id
    return (F.pmod(rid, F.lit(10000)) / F.lit(100.0)).cast("double")


def route(requests: DataFrame, shares: DataFrame) -> DataFrame:
    """Each request joined to the deployment whose interval holds its bucket.

    An equi-join on the endpoint with the interval as a join condition.
    """
    req = requests.withColumn("bucket", request_bucket())
    sh = (shares.select("endpoint_id", F.col("deployed_model_id").alias("__dm"),
                             F.col("lo").alias("__lo"), F.col("hi").alias("__hi")))
    cond = ((req.endpoint_id == sh.endpoint_id) & (F.col("bucket") >= F.col("__lo"))
            & (F.col("bucket") < F.col("__hi")))
    joined = req.join(sh, cond, "left")
    return joined.drop(sh.endpoint_id).withColumnRenamed("__dm", "deployed_model_id") \
        .drop("__lo", "__hi")


def model_version_number(col: Column | str = "model_version") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast("bigint")


def newest_registry(registry: DataFrame) -> DataFrame:
    """Per model, the registry entry with the greatest version read as an integer."""
    entry = F.struct(model_version_number().alias("__v"), "model_version", "model_type",
                     "registration_time", "metrics_json")
    latest = registry.groupBy("model_id").agg(F.max(entry).alias("__e"))
    return latest.select("model_id", "__e.model_version", "__e.model_type",
                         "__e.registration_time", "__e.metrics_json")


def registered_number(metrics_json: Column | str, key: str) -> Column:
    """The JSON number under ``key`` of a metrics object; null when absent or not a
    number."""
    from cradle.functions.responses import _is_number

    c = F.col(metrics_json) if isinstance(metrics_json, str) else metrics_json
    got = F.try_element_at(F.from_json(c, "map<string,variant>"), F.lit(key))
    return F.when(_is_number(got), F.try_variant_get(got, "$", "double"))


def stamp_provenance(scored: DataFrame, deployments: DataFrame,
                     registry: DataFrame) -> DataFrame:
    """Attach model id, version, type, registration time and registered MAE."""
    dep = deployments.select("deployed_model_id", "model_id")
    reg = (newest_registry(registry).select(
        "model_id", "model_version", "model_type", "registration_time",
        registered_number("metrics_json", "mean_absolute_error").alias("registered_mae")))
    return scored.join(dep, "deployed_model_id", "left").join(reg, "model_id", "left")
