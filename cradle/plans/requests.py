"""Jobs over logged prediction requests: encoding, validation, scoring with the fixed
reference model, and request-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cradle.functions import requests as rq
from cradle.functions import serving as sv
from cradle.plans.common import requests_once, save

SCORED_TABLE = "scored_requests"


def encoded_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return rq.encode_requests(requests_once(spark, source_dir))


def validated_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return rq.validate_requests(encoded_requests(spark, source_dir))


def score(validated: DataFrame) -> DataFrame:
    """Reference-model prediction, band, units, range position and risks; every
    column after ``valid`` is null for an invalid request."""
    valid = F.col("valid")
    p = F.when(valid, sv.reference_model())
    b = sv.band(p)
    return validated.select(
        "request_id", "endpoint_id", "valid", p.alias("prediction"), b.alias("band"),
        sv.band_status(b).alias("status"), sv.weight_kg(p).alias("weight_kg"),
        sv.weight_oz(p).alias("weight_oz"), sv.range_position(p).alias("range_position"),
        F.when(valid, rq.risk_flags()).alias("risks"))


def encode_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per request with the client's spellings mapped to the vocabulary."""
    return encoded_requests(spark, source_dir)


def validate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return validated_requests(spark, source_dir).select("request_id", "valid", "violations")


def risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return encoded_requests(spark, source_dir).select("request_id",
                                                      rq.risk_flags().alias("risks"))


def describe_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return rq.describe_labels(encoded_requests(spark, source_dir))


def scored_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return score(validated_requests(spark, source_dir))


def score_requests_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every logged request and replace the scored-requests table."""
    return save(scored_requests(spark, source_dir), SCORED_TABLE)


def validate_serving_probe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per endpoint: requests, valid ones, finite, null and non-finite predictions."""
    s = scored_requests(spark, source_dir)
    p = F.col("prediction")
    finite = p.isNotNull() & ~F.isnan(p) & (F.abs(p) != float("inf"))
    agg = s.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("valid").alias("valid"),
        F.count_if(F.col("valid") & finite).alias("scored"),
        F.count_if(F.col("valid") & p.isNull()).alias("null_predictions"),
        F.count_if(p.isNotNull() & ~finite).alias("non_finite"))
    return agg.withColumn("passed", (F.col("valid") > 0) & (F.col("scored") == F.col("valid")))


def request_violation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily invalid requests per endpoint and per violated rule."""
    v = rq.validate_requests(rq.encode_requests(requests_once(spark, source_dir),
                                                keep=("request_id", "endpoint_id",
                                                      "sent_at")))

    def has(rule: str):
        return F.array_contains("violations", rule)

    return v.groupBy("endpoint_id", sv.utc_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(has("is_male")).alias("bad_is_male"),
        F.count_if(has("mother_age")).alias("bad_mother_age"),
        F.count_if(has("plurality")).alias("bad_plurality"),
        F.count_if(has("gestation_weeks")).alias("bad_gestation_weeks"))


def unseen_request_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values the encoding cannot map, with how many requests carried each.

    The six raw columns are unpivoted and counted in one aggregate.
    """
    req = requests_once(spark, source_dir)
    checks = {
        "is_male": rq.encode_sex("is_male").isNull(),
        "mother_age": rq.encode_number("mother_age").isNull(),
        "plurality": rq.encode_plurality("plurality").isNull(),
        "gestation_weeks": rq.encode_number("gestation_weeks").isNull(),
        "cigarette_use": (rq.encode_habit("cigarette_use") == "Unknown")
        & (rq.normalized("cigarette_use") != "unknown"),
        "alcohol_use": (rq.encode_habit("alcohol_use") == "Unknown")
        & (rq.normalized("alcohol_use") != "unknown"),
    }
    entry = "struct<raw:string,bad:boolean>"
    flagged = req.select(*[F.struct(F.col(c).alias("raw"), F.coalesce(cond, F.lit(False))
                                    .alias("bad")).cast(entry).alias(c)
                           for c, cond in checks.items()])
    stacked = ", ".join(f"'{c}', `{c}`" for c in checks)
    long = flagged.selectExpr(f"stack({len(checks)}, {stacked}) AS (feature, v)")
    unmapped = long.where(F.col("v.raw").isNotNull() & F.col("v.bad"))
    return unmapped.groupBy("feature", F.col("v.raw").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("requests"))


def serving_skew_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode TEST rows as serving requests and compare with how training saw them.

    Each holdout request is derived from its prepared row in the same projection, so
    the comparison pairs every row with itself (record id and position among repeats)
    without a join.
    """
    from cradle.plans.preparation import prepared_rows

    prepared = prepared_rows(spark, source_dir).where(F.col("data_split") == "TEST")
    as_request = {
        "is_male": F.col("is_male"),
        "mother_age": F.col("mother_age").cast("string"),
        "plurality": F.col("plurality_category"),
        "gestation_weeks": F.col("gestation_weeks").cast("string"),
        "cigarette_use": F.col("cigarette_use_str"),
        "alcohol_use": F.col("alcohol_use_str"),
    }
    encoded = {
        "is_male": rq.encode_sex(as_request["is_male"]),
        "mother_age": rq.encode_number(as_request["mother_age"]),
        "plurality_category": rq.encode_plurality(as_request["plurality"]),
        "gestation_weeks": rq.encode_number(as_request["gestation_weeks"]),
        "cigarette_use_str": rq.encode_habit(as_request["cigarette_use"]),
        "alcohol_use_str": rq.encode_habit(as_request["alcohol_use"]),
    }
    differs = None
    for name, value in encoded.items():
        trained = F.col(name).cast("double") if name in ("mother_age", "gestation_weeks") \
            else F.col(name)
        d = ~value.eqNullSafe(trained)
        differs = d if differs is None else differs | d
    served = sv.reference_model(encoded["gestation_weeks"], encoded["mother_age"],
                                encoded["plurality_category"], encoded["is_male"],
                                encoded["cigarette_use_str"])
    trained = sv.reference_model()
    pred_differs = (served.isNull() != trained.isNull()) | F.coalesce(
        F.abs(served - trained) > 1e-9, F.lit(False))
    return prepared.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(differs).alias("encoding_mismatches"),
                        F.count_if(pred_differs).alias("prediction_mismatches"))
