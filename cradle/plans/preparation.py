"""Jobs that turn raw birth records into the model-ready table, and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.operators import prepare as prep
from cradle.plans.common import NAMESPACE, save, table
from cradle.sources.tables import audit_tables, table_path

PREPARED_TABLE = "prepared_births"
EXTRACTED_TABLE = "extracted_births"
LEGACY_TABLE = "prepared_births_legacy"


def prepared_rows(spark: SparkSession, source_dir: str, keep_key: bool = False) -> DataFrame:
    """Prepared rows computed from the source (a lazy plan, nothing written)."""
    return prep.prepare(table(spark, source_dir, "natality"), keep_key=keep_key)


def prepare_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter, recode and split the birth records; replace the prepared table whole
    and return it as read back from storage."""
    return save(prepared_rows(spark, source_dir), PREPARED_TABLE)


def extract_births(spark: SparkSession, source_dir: str,
                   filter_year: int = prep.CURRENT_FILTER_YEAR) -> DataFrame:
    """The modelling columns of records passing the filters, written as a table."""
    return save(prep.extract(table(spark, source_dir, "natality"), filter_year),
                EXTRACTED_TABLE)


def recode_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recoded categories for every birth record, unfiltered."""
    from cradle.functions.recode import as_category, fill_category, label_codes

    nat = table(spark, source_dir, "natality")
    return nat.select("record_id", as_category("is_male").alias("is_male_str"),
                      label_codes("plurality").alias("plurality_category"),
                      fill_category("cigarette_use").alias("cigarette_use_str"),
                      fill_category("alcohol_use").alias("alcohol_use_str"))


def split_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split key, Fingerprint64 and remainder of every birth record."""
    return prep.split_hash(table(spark, source_dir, "natality"))


def assign_data_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct split key of the extracted rows, with rows and split."""
    return prep.key_groups(prep.extract(table(spark, source_dir, "natality")))


def cap_rows(spark: SparkSession, source_dir: str, n: int = 100_000) -> DataFrame:
    """At most ``n`` prepared rows, chosen reproducibly."""
    return prep.cap_rows(prepared_rows(spark, source_dir), n)


def training_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep.training_view(prepared_rows(spark, source_dir))


def holdout_requests(spark: SparkSession, source_dir: str, n: int | None = None) -> DataFrame:
    return prep.holdout_requests(prepared_rows(spark, source_dir), n=n)


def split_balance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep.split_balance(prepared_rows(spark, source_dir, keep_key=True))


def filter_rejection_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep.rejection_counts(table(spark, source_dir, "natality"))


def feature_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category indices and numeric moments fitted on TRAIN rows."""
    train = prepared_rows(spark, source_dir).where(F.col("data_split") == "TRAIN")
    return prep.vocabulary(train)


def prepare_legacy_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The older generation's prepared table, replaced whole on each run."""
    return save(prep.prepare_legacy(table(spark, source_dir, "natality")), LEGACY_TABLE)


def distinct_feature_tuples_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return prep.approx_distinct_tuples(prepared_rows(spark, source_dir))


def audit_stage_outputs(spark: SparkSession, source_dir: str,
                        stages: list[tuple[str, str]] | None = None) -> DataFrame:
    """Existence and row counts of stage outputs; missing tables are reported.

    By default: the source records, the prepared table (written first) and a table
    that does not exist.
    """
    if stages is None:
        prepare_training_table(spark, source_dir)
        stages = [("source", table_path(source_dir, "natality")),
                  ("prepared", f"{NAMESPACE}.{PREPARED_TABLE}"),
                  ("missing", f"{NAMESPACE}.no_such_stage_output")]
    return audit_tables(spark, stages)
