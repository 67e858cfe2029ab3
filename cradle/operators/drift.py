"""Distance between the features of served requests and those a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_values(rows: DataFrame, names: dict[str, str], numeric: Sequence[str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """A row for each row and feature: (*keep, feature, number, text), one of the two null."""
    none = {"number": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}
    entries = [F.struct(
        F.lit(name).alias("feature"),
        (F.col(c).cast("double") if c in numeric else none["number"]).alias("number"),
        (none["text"] if c in numeric else F.col(c).cast("string")).alias("text"))
        for c, name in names.items()]
    return rows.select(*keep, F.inline(F.array(*entries)))


def feature_drift(requests: DataFrame, train: DataFrame, names: dict[str, str],
                  numeric: Sequence[str], by: Sequence[str]) -> DataFrame:
    """How far each group's feature values lie from the training rows'.

    ``distance`` is the largest gap between the cumulative shares of a numeric feature, and half
    the sum of all gaps between the shares of a category. A null is a value of its own, below
    every number. ``unseen_share`` is the share of requests whose value no training row has. Both
    are null without training rows. Rows are counted per distinct value before anything is
    compared, so windows hold distinct values, not rows.
    """
    value = ("feature", "number", "text")
    asked = (feature_values(requests, names, numeric, by).groupBy(*by, *value)
             .agg(F.count(F.lit(1)).alias("n")))
    known = feature_values(train, names, numeric).groupBy(*value).agg(F.count(F.lit(1)).alias("m"))
    # Training shares up to every value that either side has.
    every = (known.unionByName(asked.select(*value, F.lit(0).cast("long").alias("m")))
             .groupBy(*value).agg(F.sum("m").alias("m")))
    of_feature = Window.partitionBy("feature")
    shares = every.select(
        *[F.col(c).alias(f"_{c}") for c in value], "m", F.sum("m").over(of_feature).alias("rows"),
        F.sum("m").over(of_feature.orderBy("number", "text")).alias("up_to"))
    met = asked.join(shares, (F.col("feature") == F.col("_feature"))
                     & F.col("number").eqNullSafe(F.col("_number"))
                     & F.col("text").eqNullSafe(F.col("_text")))
    group = Window.partitionBy(*by, "feature")
    met = (met.withColumn("requests", F.sum("n").over(group))
           .withColumn("asked_to", F.sum("n").over(group.orderBy("number", "text"))))
    p, q = F.col("n") / F.col("requests"), F.try_divide("m", "rows")
    # Cumulative shares are farthest apart at a requested value or right below one.
    here = F.abs(F.col("asked_to") / F.col("requests") - F.try_divide("up_to", "rows"))
    below = F.abs((F.col("asked_to") - F.col("n")) / F.col("requests")
                  - F.try_divide(F.col("up_to") - F.col("m"), F.col("rows")))
    is_number = F.col("feature").isin([names[c] for c in numeric])
    return met.groupBy(*by, "feature").agg(
        F.max("requests").alias("requests"),
        F.when(F.first(is_number), F.max(F.greatest(here, below)))
        .otherwise((F.sum(F.abs(p - q)) + 1 - F.sum(q)) / 2).alias("distance"),
        F.when(F.max("rows") > 0, F.sum(F.when(F.col("m") == 0, F.col("n")).otherwise(0))
               / F.max("requests")).alias("unseen_share"))
