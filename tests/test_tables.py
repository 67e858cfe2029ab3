"""Writing, reading back and auditing stage tables."""

from __future__ import annotations

from compare import differences
from cradle.plans import preparation
from cradle.plans.common import NAMESPACE
from cradle.session import shared_path
from cradle.sources.tables import write_table


def test_prepared_table_reads_back_whole_and_is_replaced(spark, sf0001):
    first = preparation.prepare_training_table(spark, sf0001)
    again = preparation.prepare_training_table(spark, sf0001)
    computed = preparation.prepared_rows(spark, sf0001)
    assert first.count() == again.count() == computed.count()
    only_table, only_plan = differences(again.toPandas(), computed.toPandas())
    assert not only_table and not only_plan
    assert spark.catalog.databaseExists(NAMESPACE)


def test_audit_reports_missing_tables(spark, sf0001):
    out = {r["stage"]: r for r in preparation.audit_stage_outputs(spark, sf0001).collect()}
    assert out["source"]["table_exists"] and out["prepared"]["table_exists"]
    natality = spark.read.parquet(f"{sf0001}/natality.parquet").count()
    assert out["source"]["row_count"] == natality
    assert out["prepared"]["row_count"] == preparation.prepared_rows(spark, sf0001).count()
    assert out["missing"]["table_exists"] is False and out["missing"]["row_count"] is None


def test_replacement_takes_the_new_schema_and_spares_readers(spark):
    place = shared_path(spark, "replaced")
    write_table(spark.createDataFrame([(1, 2)], "id int, x int"), "replaced_tables.t", place)
    reader = spark.table("replaced_tables.t")
    write_table(spark.createDataFrame([(1, "a")], "id int, y string"), "replaced_tables.t", place)
    assert spark.table("replaced_tables.t").collect() == [(1, "a")]
    assert reader.collect() == [(1, 2)]
