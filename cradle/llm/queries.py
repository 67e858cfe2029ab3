"""Ready-made runs of the operators over the tables of a folder."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from cradle.llm import language, near_duplicates, neighbors, packing, quality, repeats, sentencepieces, sharding, toxicity, warc
from cradle.session import shared_path


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the records read back."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", F.encode("html", "UTF-8").alias("html"))
    now = datetime.now(timezone.utc)
    path = shared_path(spark, "archives", f"pages-{now:%Y%m%dT%H%M%S%f}")
    warc.write_archives(warc.link_copies(pages, "page_id", "html"), path, "page_id", "url", "html",
                        f"{now:%Y-%m-%dT%H:%M:%SZ}", warc.train_dictionary(pages, "html"))
    records = warc.read_archives(spark, path, with_payload=False)
    return records.select(F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").try_cast("long").alias("refers_to"), "target_uri", "problem")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every 50th one."""
    rows = neighbors.scaled_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", "embedding", 256)
    return neighbors.nearest(rows.filter(F.col("vec_id") % 50 == 0), rows, 5)


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return sentencepieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as sequences of 2048 tokens that mix the sources in proportion."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.drop("ids")


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.judge(spark.read.parquet(f"{source_dir}/documents.parquet"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together."""
    rows = sharding.assign_shards(spark.read.parquet(f"{source_dir}/documents.parquet"), 16)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.label_languages(docs, language.fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates.near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return repeats.remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("kept")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    tagger = toxicity.fit(docs, spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out))
    return toxicity.score_texts(docs, tagger).select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")
