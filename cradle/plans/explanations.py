"""Jobs over logged feature attributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cradle.operators import explanations as ex
from cradle.plans.common import table


def _expl(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "explanations")


def rank_attributions(spark: SparkSession, source_dir: str,
                      ascending: bool = False) -> DataFrame:
    return ex.rank_attributions(_expl(spark, source_dir), ascending)


def attribution_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.waterfall(_expl(spark, source_dir))


def label_contributions(spark: SparkSession, source_dir: str,
                        rows: str = "features") -> DataFrame:
    return ex.label_contributions(ex.waterfall(_expl(spark, source_dir)), rows)


def contributions_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.contributions_wide(_expl(spark, source_dir))


def explanation_additivity(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.additivity(_expl(spark, source_dir))


def global_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.global_importance(_expl(spark, source_dir))
