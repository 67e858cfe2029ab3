"""Operators over logged feature attributions.

An explanation is one row with three parallel lists (features, raw values,
contributions). Ranking, the waterfall and the wide view are computed inside each row
with array functions, so none of them shuffles; only the global importance summary
aggregates across rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_NAMES = ("is_male", "mother_age", "plurality", "gestation_weeks", "cigarette_use",
                 "alcohol_use")
BASELINE_ROW = "Baseline_Score"
FINAL_ROW = "Final_Prediction"
SUMMARY_VALUE = "--"


def _entries() -> Column:
    """Array of (index, feature, value, contribution) over the features list."""
    idx = F.sequence(F.lit(0), F.size("features") - 1)
    return F.when(F.size("features") > 0, F.transform(idx, lambda i: F.struct(
        i.alias("i"),
        F.try_element_at("features", i + 1).alias("feature"),
        F.try_element_at("feature_values", i + 1).alias("value"),
        F.try_element_at("contributions", i + 1).alias("contribution"),
    ))).otherwise(F.array().cast(
        "array<struct<i:int,feature:string,value:string,contribution:double>>"))


def ranked_entries(ascending: bool = False) -> Column:
    """Entries ordered by signed contribution (largest first unless ``ascending``),
    nulls last, ties in list order."""
    def compare(left: Column, right: Column) -> Column:
        lc, rc = left["contribution"], right["contribution"]
        by_index = F.when(left["i"] < right["i"], -1).when(left["i"] > right["i"], 1) \
            .otherwise(0)
        first, second = (lc, rc) if ascending else (rc, lc)
        return (F.when(lc.isNull() & rc.isNull(), by_index)
                .when(lc.isNull(), 1).when(rc.isNull(), -1)
                .when(first < second, -1).when(first > second, 1)
                .otherwise(by_index))

    return F.array_sort(_entries(), compare)


def rank_attributions(expl: DataFrame, ascending: bool = False) -> DataFrame:
    """One row per explanation and feature with its rank from 1."""
    ranked = expl.select("request_id", "explained_at",
                         F.posexplode(ranked_entries(ascending)).alias("pos", "e"))
    return ranked.select("request_id", "explained_at",
                         (F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("e.feature").alias("feature"), F.col("e.value").alias("value"),
                         F.col("e.contribution").alias("contribution"))


def waterfall(expl: DataFrame) -> DataFrame:
    """Baseline row, ranked feature rows and the final total, with running sums.

    The final row's contribution is baseline plus the non-null contributions, and its
    cumulative value is that total itself.
    """
    ranked = ranked_entries(False)
    base = F.col("baseline_output")

    def step(e: Column, i: Column) -> Column:
        upto = F.slice(ranked, 1, i + 1)
        run = F.aggregate(upto, F.lit(0.0), lambda acc, x: acc + F.coalesce(
            x["contribution"], F.lit(0.0)))
        return F.struct((i + 1).alias("position"), e["feature"].alias("feature"),
                        e["value"].alias("value"), e["contribution"].alias("contribution"),
                        (base + run).alias("cumulative"))

    total = base + F.aggregate(ranked, F.lit(0.0), lambda acc, x: acc + F.coalesce(
        x["contribution"], F.lit(0.0)))
    first = F.struct(F.lit(0).alias("position"), F.lit(BASELINE_ROW).alias("feature"),
                     F.lit(SUMMARY_VALUE).alias("value"), base.alias("contribution"),
                     base.alias("cumulative"))
    last = F.struct((F.size(ranked) + 1).alias("position"), F.lit(FINAL_ROW).alias("feature"),
                    F.lit(SUMMARY_VALUE).alias("value"), total.alias("contribution"),
                    total.alias("cumulative"))
    rows = F.concat(F.array(first), F.transform(ranked, step), F.array(last))
    out = expl.select("request_id", "explained_at", F.inline(rows))
    return out.select("request_id", "explained_at", F.col("position").cast("int"),
                      "feature", "value", "contribution", "cumulative")


def label_contributions(table: DataFrame, rows: str = "features") -> DataFrame:
    """Positive / negative marking of waterfall rows (0 counts as positive)."""
    summary = F.col("feature").isin(BASELINE_ROW, FINAL_ROW) & (F.col("value") == SUMMARY_VALUE)
    if rows == "features":
        kept = table.where(~summary)
    elif rows == "summary":
        kept = table.where(summary)
    else:
        raise ValueError("rows must be 'features' or 'summary'")
    c = F.col("contribution")
    direction = (F.when(c < 0, F.lit("Negative Contribution"))
                 .when(c.isNotNull(), F.lit("Positive Contribution")))
    return kept.select("request_id", "explained_at", "position", "feature", "contribution",
                       direction.alias("direction"))


def contribution_of(name: str) -> Column:
    """Contribution at the first position of ``name`` in the features list."""
    pos = F.array_position("features", F.lit(name))
    return F.when(pos > 0, F.try_element_at("contributions", pos.cast("int")))


def contributions_wide(expl: DataFrame, features: tuple[str, ...] = FEATURE_NAMES) -> DataFrame:
    return expl.select("request_id", "explained_at", "deployed_model_id",
                       *[contribution_of(f).alias(f) for f in features])


def additivity(expl: DataFrame, features: tuple[str, ...] = FEATURE_NAMES) -> DataFrame:
    """Completeness of each explanation and the gap to the returned prediction."""
    entries = _entries()
    checks = []
    def named(name: str):
        return lambda e: e["feature"] == name

    for name in features:
        hits = F.filter(entries, named(name))
        checks.append((F.size(hits) == 1)
                      & F.coalesce(F.try_element_at(hits, F.lit(1))["contribution"]
                                   .isNotNull(), F.lit(False)))
    complete = checks[0]
    for c in checks[1:]:
        complete = complete & c
    total = F.aggregate(F.coalesce(F.col("contributions"), F.array().cast("array<double>")),
                        F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return expl.select(
        "request_id", "explained_at", F.size("features").cast("int").alias("features_listed"),
        complete.alias("complete"), total.alias("contribution_sum"),
        (F.col("instance_output") - F.col("baseline_output") - total).alias("gap"))


def global_importance(expl: DataFrame) -> DataFrame:
    """Per deployed model and feature: entries, mean |contribution|, mean, share > 0.

    Feature entries are exploded and aggregated with partial aggregation before the
    shuffle, so a model holding most explanations costs no skewed task.
    """
    long = expl.select("deployed_model_id", F.posexplode("features").alias("i", "feature"),
                       "contributions")
    long = long.select("deployed_model_id", "feature",
                       F.try_element_at("contributions", (F.col("i") + 1).cast("int"))
                       .alias("c")).where(F.col("c").isNotNull())
    c = F.col("c")
    return long.groupBy("deployed_model_id", "feature").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg(F.abs(c)).alias("mean_abs_contribution"),
        F.avg(c).alias("mean_contribution"),
        F.avg(F.when(c > 0, 1.0).otherwise(0.0)).alias("positive_share"))
