"""Prediction requests that got no usable answer in time, reported once each so they can be sent again.

Requests and responses are two streams with a watermark each. An outer join in time pairs every
request with the responses that came soon enough; the pairs are counted per request once neither
stream can bring another one. Either stream may run ahead: the slower one decides what is over.
All state expires with the watermarks, so it is bounded by the wait and the lateness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cradle.functions.responses import decode_prediction
from cradle.sources.tables import PREDICTION_REQUESTS, PREDICTION_RESPONSES
from cradle.streaming import jobs

UNANSWERED = ("request_id bigint, endpoint_id string, client string, sent_at timestamp, "
              "failures bigint, last_status bigint")
#: Seconds that a response may take.
WAIT = 300
#: A second more than the ten minutes allowed, since a row right at the watermark counts as late.
LATENESS = "601 seconds"


def unanswered_stream(requests: DataFrame, responses: DataFrame, wait: int = WAIT,
                      lateness: str = LATENESS) -> DataFrame:
    """Requests without a decodable response within ``wait`` seconds, both ends included.

    ``failures`` counts the responses in that span and ``last_status`` is the status of the latest,
    the largest one on ties. A retried request is a copy of the first row and adds none.
    """
    asked = (requests.select("request_id", "endpoint_id", "client", "sent_at")
             .withWatermark("sent_at", lateness).dropDuplicates(["request_id", "sent_at"]))
    answer = F.struct(F.unix_micros("received_at").alias("at"), F.col("http_status").alias("status"),
                      decode_prediction("response").isNotNull().alias("usable"))
    answers = (responses.select(F.col("request_id").alias("answered_id"), "received_at", answer.alias("answer"))
               .withWatermark("received_at", lateness))
    in_time = F.col("received_at").between(F.col("sent_at"), F.col("sent_at") + F.expr(f"INTERVAL {int(wait)} SECONDS"))
    pairs = asked.join(answers, (F.col("request_id") == F.col("answered_id")) & in_time, "left_outer")
    counted = pairs.select("request_id", "endpoint_id", "client", "sent_at", "answer").groupBy(
        "request_id", "endpoint_id", "client", "sent_at").agg(
        F.count("answer").alias("failures"), F.count_if("answer.usable").alias("usable"),
        F.max(F.struct("answer.at", "answer.status")).alias("last"))
    return counted.where("usable = 0").select(
        "request_id", "endpoint_id", "client", "sent_at", "failures", F.col("last.status").alias("last_status"))


def unanswered_requests(spark: SparkSession, requests: str | Sequence[str], responses: str | Sequence[str],
                        output: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream; unanswered requests are appended to ``output``."""
    jobs.use_rocksdb(spark)
    found = unanswered_stream(jobs.read_stream(spark, requests, PREDICTION_REQUESTS, max_files_per_trigger),
                              jobs.read_stream(spark, responses, PREDICTION_RESPONSES, max_files_per_trigger))
    return jobs.start_to_parquet(found, output, checkpoint, available_now)
