"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from cradle.plans import monitoring, preparation, requests, responses


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = formatted(preparation.prepared_rows(spark, sf001))
    assert "GreaterThan(year,2000)" in text and "GreaterThan(gestation_weeks,19)" in text
    read = [ln for ln in text.splitlines() if ln.strip().startswith("ReadSchema")][0]
    assert "apgar_5min" not in read and "father_age" not in read


def test_copies_are_dropped_by_hash_aggregation(spark, sf001):
    for df in (requests.scored_requests(spark, sf001),
               monitoring.request_rate(spark, sf001)):
        text = plan_text(df)
        assert "SortAggregate" not in text and "HashAggregate" in text


def test_small_dimensions_are_broadcast(spark, sf001):
    text = plan_text(responses.stamp_provenance(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
