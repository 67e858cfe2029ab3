"""Served predictions against the weights reported after birth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cradle.functions.serving import band
from cradle.operators import evaluate as ev
from cradle.operators.quantiles import exact_quantile

INFINITE = float("inf")
BANDS = ("Low", "Normal", "High")


def known_weights(outcomes: DataFrame) -> DataFrame:
    """The true weight of each request, by its latest report: (request_id, weight_pounds).

    A request whose latest report has no finite weight above 0 has no row, whatever earlier
    reports said.
    """
    latest = outcomes.groupBy("request_id").agg(
        F.max(F.struct("reported_at", "weight_pounds")).alias("last"))
    w = F.col("last.weight_pounds")
    return (latest.select("request_id", w.alias("weight_pounds"))
            .where((F.col("weight_pounds") > 0) & (F.col("weight_pounds") < INFINITE)))


def labelled_predictions(decoded: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every finite prediction with its request's known weight, or null where there is none."""
    finite = F.abs("prediction") < INFINITE
    return decoded.where(finite).join(known_weights(outcomes), "request_id", "left")


def accuracy(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Predictions, labelled ones and their errors per group; the errors are null without any."""
    y, p = F.col("weight_pounds"), F.col("prediction")
    e = p - y
    sums = [F.count(F.lit(1)).alias("predictions"), F.count(y).alias("labelled"),
            F.avg(e).alias("mean_error"), F.avg(F.abs(e)).alias("mean_absolute_error"),
            F.avg(e * e).alias("mean_squared_error"), F.var_pop(y).alias("__var")]
    agg = exact_quantile(labelled, F.abs(e), 0.5, by, name="median_absolute_error", extra=sums,
                         carry=("weight_pounds", "prediction"))
    return agg.select(
        *by, "predictions", "labelled", "mean_error", "mean_absolute_error", "mean_squared_error",
        F.sqrt("mean_squared_error").alias("root_mean_squared_error"),
        ev.r2(F.col("mean_squared_error"), F.col("__var")).alias("r2_score"),
        "median_absolute_error")


def band_hits(labelled: DataFrame, by: str) -> DataFrame:
    """How often served bands agree with the true ones: a row per group and band, seen or not.

    All nine counts of a group come from one aggregate, so a group with most of the rows is added up
    in every task first.
    """
    known = labelled.where(F.col("weight_pounds").isNotNull()).select(
        by, band("prediction").alias("said"), band("weight_pounds").alias("was"))

    def counts(name: str):
        said, was = F.col("said") == name, F.col("was") == name
        return F.struct(F.lit(name).alias("band"), F.count_if(said).alias("predicted"),
                        F.count_if(was).alias("actual"), F.count_if(said & was).alias("correct"))

    rows = known.groupBy(by).agg(F.array(*[counts(b) for b in BANDS]).alias("bands")).select(by, F.inline("bands"))
    share = lambda of: F.when(F.col(of) > 0, F.col("correct") / F.col(of))
    return rows.select("*", share("predicted").alias("precision"), share("actual").alias("recall"))


def shadow_errors(served: DataFrame, scored: DataFrame) -> DataFrame:
    """Errors of served predictions beside those of a model that only predicted in their shadow.

    ``served`` has (request_id, deployed_model_id, prediction); ``scored`` has one row per request:
    (request_id, weight_pounds, new_prediction). A request answered twice counts twice.
    """
    both = served.where(F.abs("prediction") < INFINITE).join(scored, "request_id")
    old, new = (F.abs(F.col(p) - F.col("weight_pounds")) for p in ("prediction", "new_prediction"))
    return both.groupBy("deployed_model_id").agg(
        F.count(F.lit(1)).alias("compared"), F.avg(old).alias("served_mae"), F.avg(new).alias("new_mae"),
        F.avg((new < old).cast("double")).alias("new_better_share"))
