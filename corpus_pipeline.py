"""From raw documents to packed token sequences.

Every stage works on all documents that the one before it kept. Each result is written to the shared
folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cradle.llm import language, near_duplicates, packing, quality, repeats
from cradle.llm.staging import Staged


def drop_poor_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject, with or without an id."""
    return quality.judge(docs, carry=True).filter("kept").select("row.*")


def drop_unclear_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents without words and those that no language covers by half, with or without an id."""
    found = language.label_languages(docs, language.fit(docs), carry=True)
    return found.filter((F.col("lang_pred") != "und") & (F.col("score") >= 0.5)).select("row.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id among near-duplicates."""
    others = near_duplicates.near_duplicates(docs).filter("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; a document with nothing left goes.

    Documents without id stay whole.
    """
    left = repeats.remove_repeats(docs, with_text=True).filter(F.trim("kept") != "").select("doc_id", F.col("kept").alias("text"))
    unnamed = docs.filter(F.col("doc_id").isNull() & (F.trim("text") != ""))
    rows = docs.drop("text", "n_chars").join(left, "doc_id").unionByName(unnamed.drop("n_chars"))
    return rows.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, with every source's share."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", drop_poor_text),
    ("language", drop_unclear_language),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Only the last result stays in the shared folder."""
    docs, last = spark.read.parquet(f"{source_dir}/documents.parquet"), None
    for name, stage in STAGES:
        written = Staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
        if last is not None:
            last.drop()
        docs, last = written.df, written
    return docs
