"""Retraining on births and on served requests whose true weight is known by now."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.operators import evaluate as ev
from cradle.operators import outcomes as oc
from cradle.operators.prepare import split_of_key
from cradle.plans import training as tr
from cradle.plans.common import save, table
from cradle.plans.preparation import prepared_rows
from cradle.plans.requests import validated_requests
from cradle.plans.responses import decoded_responses
from cradle.training import store
from cradle.training.encoding import FEATURES, LABEL

RETRAINING_TABLE = "retraining_rows"
COLUMN_SPECS = {"gestation_weeks": "categorical"}
METRIC = "r2_score"
THRESHOLDS = {"r2_score": 0.02}
CURRENT = "current"
PRIORITY = (CURRENT, "BQML", "AutoML")
METRICS = ("mean_absolute_error", "mean_squared_error", "root_mean_squared_error", "r2_score",
           "median_absolute_error")


def labelled_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid requests with a known weight as prepared rows; the id in digits is the split key."""
    known = oc.known_weights(table(spark, source_dir, "birth_outcomes"))
    rows = validated_requests(spark, source_dir).where("valid").join(known, "request_id")
    key = F.col("request_id").cast("string")
    return rows.select(F.col("request_id").alias("record_id"), LABEL, *FEATURES,
                       split_of_key(key).alias("data_split"))


def retraining_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared births followed by the labelled requests, with numbers as doubles."""
    numbers = {c: F.col(c).cast("double") for c in ("mother_age", "gestation_weeks")}
    parts = (prepared_rows(spark, source_dir), labelled_requests(spark, source_dir))
    return reduce(DataFrame.unionByName, [p.withColumns(numbers) for p in parts])


def shadow_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved winner on past requests with a known weight, beside the models that answered them.

    Each request is scored once, however often it was answered. Nothing is fitted here: without a
    saved model, the new model's columns are null.
    """
    known = oc.known_weights(table(spark, source_dir, "birth_outcomes"))
    asked = validated_requests(spark, source_dir).where("valid").select("request_id", *FEATURES).join(known, "request_id")
    saved = store.latest(spark, tr.model_root(spark, source_dir))
    new = store.load(spark, saved).transform(asked) if saved else asked.withColumn("prediction", F.lit(None).cast("double"))
    served = decoded_responses(spark, source_dir).select("request_id", "deployed_model_id", "prediction")
    return oc.shadow_errors(served, new.select("request_id", LABEL, F.col("prediction").alias("new_prediction")))


def compare(models: dict, test: DataFrame, metric: str, thresholds: dict[str, float]) -> DataFrame:
    """Metrics of every candidate over the same rows, the best one, and whether to deploy it.

    A candidate without a model has null metrics and is never the best while another has any.
    The current model wins ties, and is never deployed again.
    """
    metric = ev.resolve_metric(metric)
    spark = test.sparkSession
    scored = [m.transform(test).withColumn("candidate", F.lit(name)) for name, m in models.items() if m]
    measured = ev.regression_metrics(reduce(DataFrame.unionByName, scored), by=("candidate",))
    names = spark.createDataFrame([(name,) for name in models], "candidate string")
    rows = names.join(measured, "candidate", "left").withColumn("test_rows", F.lit(test.count()).cast("long"))
    ranked = ev.rank_candidates(rows, metric, by=(), candidate="candidate", priority=PRIORITY)
    best = F.col("rank") == 1
    deploy = best & (F.col("candidate") != CURRENT) & ev.passes(F.col(metric), metric, thresholds.get(metric))
    return ranked.select("candidate", "test_rows", *METRICS, best.alias("is_best"), deploy.alias("deploy"))


def retrain_with_outcomes(spark: SparkSession, source_dir: str, specs: dict[str, str] | None = None,
                          metric: str = METRIC, thresholds: dict[str, float] | None = None,
                          budget: int = tr.AUTO_BUDGET) -> DataFrame:
    """Fit both candidates anew and hold them against the current model on the same TEST rows.

    The best becomes a new version only if it is new and strictly past the threshold. Earlier
    versions stay, and the current model is loaded as it was saved. ``specs`` declares features
    "numeric", "categorical" or "auto".
    """
    rows = save(retraining_rows(spark, source_dir), RETRAINING_TABLE)
    root = tr.model_root(spark, source_dir)
    saved = store.latest(spark, root)
    models = tr.fit_candidates(spark, rows, budget, COLUMN_SPECS if specs is None else specs)
    models[CURRENT] = store.load(spark, saved) if saved else None
    out = compare(models, rows.where(F.col("data_split") == "TEST"), metric,
                  THRESHOLDS if thresholds is None else thresholds)
    result = out.collect()
    for r in result:
        if r["deploy"]:
            store.save(spark, models[r["candidate"]], root, r["candidate"], {ev.SHORT_NAMES[m]: r[m] for m in METRICS if m in ev.SHORT_NAMES})
    return spark.createDataFrame(result, out.schema)
