"""Preparation of birth records: extraction, recoding, the reproducible split, the row
cap and the views and reports built on the prepared table.

Everything here is a narrow transformation of the source scan except where noted, so
the filters and the column list reach the Parquet reader (``PushedFilters`` and a
pruned ``ReadSchema``) and the whole preparation stays in one codegen stage plus the
Arrow batch that computes the split fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradle.functions.fingerprint import fingerprint64
from cradle.functions.recode import (
    MISSING,
    as_category,
    assign_split,
    fill_category,
    label_codes,
    split_key,
    split_remainder,
)

# Columns kept by the extraction, after the record id.
MODEL_COLUMNS = ("weight_pounds", "is_male", "mother_age", "plurality", "gestation_weeks",
                 "cigarette_use", "alcohol_use", "year", "month", "wday", "state",
                 "mother_birth_state")
KEY_COLUMNS = ("year", "month", "wday", "state", "mother_birth_state")
PREPARED_COLUMNS = ("record_id", "weight_pounds", "is_male", "mother_age",
                    "plurality_category", "gestation_weeks", "cigarette_use_str",
                    "alcohol_use_str", "data_split")
FEATURES = ("is_male", "mother_age", "plurality_category", "gestation_weeks",
            "cigarette_use_str", "alcohol_use_str")
CURRENT_FILTER_YEAR = 2000
LEGACY_FILTER_YEAR = 2003


def extraction_rules(filter_year: int = CURRENT_FILTER_YEAR) -> dict[str, Column]:
    """Each rule as a predicate that is true when a row passes; nulls fail."""
    return {
        "year": F.col("year") > filter_year,
        "weight_pounds": F.col("weight_pounds") > 0,
        "mother_age": F.col("mother_age") > 0,
        "plurality": F.col("plurality") > 0,
        "gestation_weeks": F.col("gestation_weeks") > 19,
    }


def extract(natality: DataFrame, filter_year: int = CURRENT_FILTER_YEAR,
            id_col: str = "record_id") -> DataFrame:
    """Modelling columns of records passing the year and plausibility filters."""
    keep = None
    for rule in extraction_rules(filter_year).values():
        keep = rule if keep is None else keep & rule
    return natality.where(keep).select(id_col, *MODEL_COLUMNS)


def with_split_key(df: DataFrame) -> DataFrame:
    return df.withColumn("split_key", split_key(*KEY_COLUMNS))


def split_hash(df: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Split key, its Fingerprint64 and the remainder that picks the split."""
    keyed = df.select(id_col, split_key(*KEY_COLUMNS).alias("split_key"))
    hashed = keyed.withColumn("fingerprint", fingerprint64("split_key"))
    return hashed.withColumn("remainder", split_remainder("fingerprint"))


def split_of_key(key: Column | str) -> Column:
    return assign_split(split_remainder(fingerprint64(key)))


def recode(df: DataFrame) -> DataFrame:
    """Booleans and plurality codes to the string categories of training."""
    return df.select(
        *[c for c in df.columns if c not in ("is_male", "plurality", "cigarette_use",
                                             "alcohol_use")],
        as_category("is_male").alias("is_male"),
        label_codes("plurality").alias("plurality_category"),
        fill_category("cigarette_use").alias("cigarette_use_str"),
        fill_category("alcohol_use").alias("alcohol_use_str"),
    )


def prepare(natality: DataFrame, filter_year: int = CURRENT_FILTER_YEAR,
            id_col: str = "record_id", keep_key: bool = False) -> DataFrame:
    """The model-ready table: filter, recode, and a split shared by equal keys."""
    base = extract(natality, filter_year, id_col)
    out = base.select(
        id_col, "weight_pounds", as_category("is_male").alias("is_male"), "mother_age",
        label_codes("plurality").alias("plurality_category"), "gestation_weeks",
        fill_category("cigarette_use").alias("cigarette_use_str"),
        fill_category("alcohol_use").alias("alcohol_use_str"),
        split_key(*KEY_COLUMNS).alias("split_key"),
    ).withColumn("data_split", split_of_key("split_key"))
    cols = [id_col, *PREPARED_COLUMNS[1:]] + (["split_key"] if keep_key else [])
    return out.select(*cols)


def prepare_legacy(natality: DataFrame, id_col: str = "record_id") -> DataFrame:
    """The older generation's table: year > 2003, named plurality only, its own names."""
    base = extract(natality, LEGACY_FILTER_YEAR, id_col)
    return base.select(
        id_col, "weight_pounds", as_category("is_male").alias("is_male"), "mother_age",
        label_codes("plurality", keep_other=False).alias("plurality"), "gestation_weeks",
        fill_category("cigarette_use").alias("cigarette_use"),
        fill_category("alcohol_use").alias("alcohol_use"),
        split_of_key(split_key(*KEY_COLUMNS)).alias("splits"),
    )


def key_groups(extracted: DataFrame) -> DataFrame:
    """One row per distinct split key with its row count and split.

    Rows are counted per key first (a partial aggregate before the shuffle), so the
    fingerprint is computed once per distinct key rather than once per row.
    """
    counted = (with_split_key(extracted).groupBy("split_key")
               .agg(F.count(F.lit(1)).alias("rows")))
    return counted.select("split_key", "rows",
                          split_of_key("split_key").alias("data_split"))


def training_view(prepared: DataFrame) -> DataFrame:
    """``data_split`` renamed to ``custom_splits``, with VALIDATE called EVAL."""
    s = F.col("data_split")
    custom = F.when(s == "VALIDATE", F.lit("EVAL")).otherwise(s)
    cols = [c for c in prepared.columns if c != "data_split"]
    return prepared.select(*cols, custom.alias("custom_splits"))


def holdout_requests(prepared: DataFrame, id_col: str = "record_id", n: int | None = None) -> DataFrame:
    """TEST rows as serving requests: the six features as strings; with ``n``, the first n by id."""
    test = prepared.where(F.col("data_split") == "TEST")
    if n is not None:
        test = test.orderBy(id_col).limit(n)
    return test.select(
        id_col,
        F.col("is_male").alias("is_male"),
        F.col("mother_age").cast("string").alias("mother_age"),
        F.col("plurality_category").alias("plurality"),
        F.col("gestation_weeks").cast("string").alias("gestation_weeks"),
        F.col("cigarette_use_str").alias("cigarette_use"),
        F.col("alcohol_use_str").alias("alcohol_use"),
    )


def rejection_counts(natality: DataFrame, filter_year: int = CURRENT_FILTER_YEAR) -> DataFrame:
    """Rows failing each extraction rule, and rows passing all, in one aggregate."""
    rules = extraction_rules(filter_year)
    fails = {name: ~F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}
    kept = None
    for fail in fails.values():
        kept = fail if kept is None else kept | fail
    aggs = [F.count_if(fail).alias(name) for name, fail in fails.items()]
    aggs.append(F.count_if(~kept).alias("kept"))
    wide = natality.agg(*aggs)
    names = [*rules, "kept"]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stacked}) AS (rule, rows)")


def split_balance(prepared_with_key: DataFrame) -> DataFrame:
    """Rows, share of all rows and distinct keys per split (a null key counts once)."""
    per_split = prepared_with_key.groupBy("data_split").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("split_key")
         + F.max(F.when(F.col("split_key").isNull(), 1).otherwise(0))).alias("distinct_keys"),
    )
    from pyspark.sql import Window

    # The per-split result has at most three rows, so the global window is cheap.
    total = F.sum("rows").over(Window.partitionBy())
    return per_split.select("data_split", "rows", (F.col("rows") / total).alias("share"),
                            F.col("distinct_keys").cast("bigint").alias("distinct_keys"))


def approx_distinct_tuples(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct feature tuples per split (null is a value)."""
    tup = F.struct(*[F.col(c) for c in FEATURES])
    return prepared.groupBy("data_split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(tup, rsd).alias("approx_tuples"),
    )


def vocabulary(train: DataFrame, categorical: tuple[str, ...] = ("is_male",
                                                                  "plurality_category",
                                                                  "cigarette_use_str",
                                                                  "alcohol_use_str"),
               numeric: tuple[str, ...] = ("mother_age", "gestation_weeks")) -> DataFrame:
    """Category vocabularies (index in ascending byte order) and numeric moments.

    The categorical values are counted in one aggregate over an unpivoted view; only
    the distinct values (a few per feature) reach the per-feature index window.
    """
    from pyspark.sql import Window

    stacked = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in categorical)
    long = train.selectExpr(f"stack({len(categorical)}, {stacked}) AS (feature, value)")
    counts = (long.where(F.col("value").isNotNull()).groupBy("feature", "value")
              .agg(F.count(F.lit(1)).alias("count")))
    cats = counts.select(
        "feature", F.lit("categorical").alias("kind"), "value",
        (F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1)
        .cast("int").alias("index"),
        "count", F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("stddev"))
    aggs = []
    for c in numeric:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__sd")]
    moments = train.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`" for c in numeric)
    nums = moments.selectExpr(f"stack({len(numeric)}, {stacked}) AS (feature, count, mean, stddev)")
    nums = nums.select("feature", F.lit("numeric").alias("kind"),
                       F.lit(None).cast("string").alias("value"),
                       F.lit(None).cast("int").alias("index"), "count", "mean", "stddev")
    return cats.unionByName(nums)


def cap_rows(df: DataFrame, n: int, id_col: str = "record_id", buckets_bits: int = 16,
             seed: int = 0x5EED) -> DataFrame:
    """At most ``n`` rows, the same ones on every run and for any partitioning.

    Rows are ranked by a hash of the row id that is independent of the split hash.
    A histogram of the top hash bits (at most 2**bits small rows) finds the bucket in
    which the n-th row falls; only rows up to that bucket reach the final ordered
    limit, so the single merging task sees about n rows rather than n per partition.
    Copies of a row share the id and are interchangeable, so ties do not change the
    result.
    """
    if n <= 0:
        return df.limit(0)
    h = F.xxhash64(F.col(id_col), F.lit(seed))
    shift = 64 - buckets_bits
    hashed = df.withColumn("__h", h).withColumn("__b", F.shiftright("__h", shift))
    hist = hashed.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    from pyspark.sql import Window

    cum = hist.withColumn("__cum", F.sum("__n").over(Window.orderBy("__b")))
    boundary = cum.where(F.col("__cum") >= n).agg(F.min("__b")).first()[0]
    if boundary is None:
        return df
    keep = hashed.where(F.col("__b") <= boundary)
    return keep.orderBy("__h", id_col).limit(n).drop("__h", "__b")
