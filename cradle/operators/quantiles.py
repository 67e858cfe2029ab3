"""Exact quantiles of groups of any size.

Rows are first counted per distinct value, so equal values never travel as rows. The
counts are range-partitioned and sorted by group and value; each partition's totals tell
how many rows of a group lie before it, and with them every partition finds the wanted
ranks among its own values. A large group spreads over many partitions, and no task holds
more than one of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cradle.session import shared_path


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join on group keys where a null key matches a null key (a group of its own)."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def exact_quantiles(df: DataFrame, value: Column | str, qs: Sequence[float],
                    names: Sequence[str], by: Sequence[str] = (),
                    extra: Sequence[Column] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by``: the exact linearly interpolated quantiles ``qs`` of non-null
    ``value`` (columns ``names``), as ``percentile`` gives them.

    ``extra`` aggregates (over all rows of the group, including null values) ride along,
    with ``carry`` naming the input columns they read. The counts per value are written
    when this is called; they are the only thing computed twice otherwise.
    """
    keys = list(by) or ["__all"]
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*by, *carry, v.cast("double").alias("__v"))
    if not by:
        values = values.withColumn("__all", F.lit(0))
    groups = values.groupBy(*keys).agg(F.count("__v").alias("__n"), *extra)
    spark = df.sparkSession
    path = shared_path(spark, "quantiles", uuid.uuid4().hex)
    (values.where(F.col("__v").isNotNull()).groupBy(*keys, "__v").agg(F.count("*").alias("__c"))
     .repartitionByRange(*keys, "__v").withColumn("__part", F.spark_partition_id())
     .write.parquet(path))
    counts = spark.read.parquet(path)
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy(*keys, "__part").agg(F.sum("__c").alias("__c")).select(
        *keys, "__part", F.coalesce(F.sum("__c").over(earlier), F.lit(0)).alias("__before"))
    up_to = Window.partitionBy(*keys, "__part").orderBy("__v").rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = join_on_keys(counts, parts, [*keys, "__part"]).withColumn(
        "__last", F.col("__before") + F.sum("__c").over(up_to))
    ranked = join_on_keys(ranked, groups.select(*keys, "__n"), keys)
    picks, ends = [], []
    for i, (q, name) in enumerate(zip(qs, names)):
        at = F.lit(float(q)) * (F.col("__n") - 1)
        for side, rank in (("lo", F.floor(at)), ("hi", F.ceil(at))):
            inside = (rank < F.col("__last")) & (rank >= F.col("__last") - F.col("__c"))
            picks.append(F.max(F.when(inside, F.col("__v"))).alias(f"__{side}_{i}"))
        lo, hi = F.col(f"__lo_{i}"), F.col(f"__hi_{i}")
        ends.append((lo + (at - F.floor(at)) * (hi - lo)).alias(name))
    found = ranked.groupBy(*keys).agg(*picks)
    extras = [c for c in groups.columns if c not in (*keys, "__n")]
    return join_on_keys(groups, found, keys, "left").select(*by, *extras, *ends)


def exact_quantile(df: DataFrame, value: Column | str, q: float, by: Sequence[str] = (),
                   name: str = "quantile", extra: Sequence[Column] = (),
                   carry: Sequence[str] = ()) -> DataFrame:
    """One exact quantile per group; see :func:`exact_quantiles`."""
    return exact_quantiles(df, value, [q], [name], by, extra, carry)
