"""Gradual rollout of an endpoint's newest model, on bounds that hold however often one looks.

Every day, the newest model's mean absolute error is held against that of the model with most traffic.
The difference counts only beyond a margin that is valid for all days at once (a normal-mixture
boundary), so daily looks don't add up to false promotions.

What is known changes with time: a weight is reported weeks after the prediction and may be corrected
later. Each labelled prediction is therefore an amount that is added on one day and, when a later
report replaces its weight, taken back on another. Running sums of these give every day's state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cradle.functions.serving import utc_date

LEAST_LABELLED = 50
STEPS = (10.0, 25.0, 50.0, 100.0)
#: The margin's shape, and 2 over the chance of a false decision for each model.
SPREAD, ODDS = 100.0, 40.0
INFINITE = float("inf")


def rivals(deployments: DataFrame) -> DataFrame:
    """Newest model and, of the others, the one with most traffic, of endpoints with several.

    Missing times and shares come last; ties go to the alphabetically first model.
    """
    name, endpoint = F.col("deployed_model_id"), Window.partitionBy("endpoint_id")
    newest = F.row_number().over(endpoint.orderBy(F.col("create_time").desc_nulls_last(), name))
    busiest = F.row_number().over(endpoint.orderBy(F.col("newest") == 1, F.col("traffic_percent").desc_nulls_last(), name))
    ranked = deployments.withColumn("newest", newest).withColumn("busiest", busiest)
    return ranked.groupBy("endpoint_id").agg(
        F.max(F.when(F.col("newest") == 1, name)).alias("challenger"),
        F.max(F.when((F.col("busiest") == 1) & (F.col("newest") > 1), name)).alias("incumbent")).dropna()


def known_errors(decoded: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What each day changes in a model's labelled count and sums of absolute errors and their squares."""
    daily = outcomes.groupBy("request_id", utc_date("reported_at").alias("day")).agg(
        F.max(F.struct("reported_at", "weight_pounds")).alias("last"))
    until = F.lead("day").over(Window.partitionBy("request_id").orderBy("day"))
    weight = F.col("last.weight_pounds")
    weights = daily.select("request_id", "day", until.alias("until"), weight.alias("weight_pounds")).where(
        (F.col("weight_pounds") > 0) & (F.col("weight_pounds") < INFINITE))
    served = decoded.where(F.abs("prediction") < INFINITE).select(
        "request_id", "deployed_model_id", "prediction", utc_date("received_at").alias("received"))
    pairs = served.join(weights, "request_id").withColumn("day", F.greatest("day", "received"))
    pairs = pairs.where(F.col("until").isNull() | (F.col("day") < F.col("until")))
    e = F.abs(F.col("prediction") - F.col("weight_pounds"))
    added = F.struct("day", F.lit(1).alias("sign"))
    taken = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    changes = pairs.select("deployed_model_id", e.alias("e"), F.inline(F.array_compact(F.array(added, taken))))
    return changes.groupBy("deployed_model_id", "day").agg(
        F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("e")).alias("sum"),
        F.sum(F.col("sign") * F.col("e") * F.col("e")).alias("squares"))


def margin(n: Column, deviation: Column) -> Column:
    """How far a mean of n errors may be off on any day, with a chance of 5 % for two models together."""
    return deviation * F.sqrt(2 * (n + SPREAD) * F.log(ODDS * F.sqrt(1 + n / SPREAD))) / n


def decide(decoded: DataFrame, outcomes: DataFrame, deployments: DataFrame) -> DataFrame:
    """One row per endpoint and day with reports, up to the day on which the rollout ends."""
    pairs = rivals(deployments).collect()  # at most one row for each endpoint
    schema = "endpoint_id string, challenger string, incumbent string"
    days = outcomes.select(utc_date("reported_at").alias("day")).distinct()
    if not pairs:
        pairs, days = [(None, None, None)], days.limit(0)
    roles = F.array(*[F.struct(*[F.lit(v).cast("string").alias(c.split()[0]) for v, c in zip(p, schema.split(", "))]) for p in pairs])
    looks = days.select("day", F.inline(roles))
    asked = looks.select("endpoint_id", "day", "challenger", "incumbent", F.explode(F.array("challenger", "incumbent")).alias("deployed_model_id"))
    history = asked.unionByName(known_errors(decoded, outcomes), allowMissingColumns=True)
    so_far = Window.partitionBy("deployed_model_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("n", "sum", "squares")]
    state = history.select("endpoint_id", "day", "challenger", "incumbent", "deployed_model_id", *sums).where("endpoint_id IS NOT NULL")
    mean = F.try_divide("sum", "n")
    deviation = F.sqrt(F.greatest(F.try_divide("squares", "n") - mean * mean, F.lit(0.0)))
    state = state.withColumn("mean", mean).withColumn("margin", F.when(F.col("n") > 0, margin(F.col("n"), deviation)))

    of = lambda role, value: F.max(F.when(F.col("deployed_model_id") == F.col(role), F.col(value)))
    daily = state.groupBy("endpoint_id", "day", "challenger", "incumbent").agg(
        of("challenger", "n").cast("long").alias("challenger_labelled"), of("incumbent", "n").cast("long").alias("incumbent_labelled"),
        (of("challenger", "mean") - of("incumbent", "mean")).alias("gap"), F.sum("margin").alias("margin"))
    enough = F.least("challenger_labelled", "incumbent_labelled") >= LEAST_LABELLED
    daily = daily.withColumns({c: F.when(enough, F.col(c)) for c in ("gap", "margin")})
    decision = (F.when(F.col("gap") < -F.col("margin"), "widen").when(F.col("gap") > F.col("margin"), "roll_back").otherwise("hold"))
    order = Window.partitionBy("endpoint_id").orderBy("day")
    before, now = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    widened = lambda w: F.count_if(F.col("decision") == "widen").over(w)
    daily = daily.withColumn("decision", decision)
    daily = daily.withColumn("ended", (F.count_if(F.col("decision") == "roll_back").over(before) > 0) | (widened(before) >= len(STEPS) - 1))
    share = F.get(F.array(*map(F.lit, STEPS)), widened(now).cast("int"))
    percent = F.when(F.col("decision") == "roll_back", 0.0).otherwise(share)
    return daily.withColumn("percent", percent).where(~F.col("ended")).drop("ended")
