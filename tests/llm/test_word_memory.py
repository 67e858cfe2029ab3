"""Python workers keep one codec for all tasks, but no words of a task that has ended."""

from __future__ import annotations

import os

import pyarrow as pa

from cradle.llm import sentencepieces


def test_words_are_forgotten_after_each_task(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('number ', id, ' of some made-up texts') AS text")
    assert sentencepieces.encode_texts(docs, model).where("restored").count() == 400

    def held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"codecs": [len(sentencepieces._codecs)], "held": [sum(c.parts.held for c in sentencepieces._codecs.values())]})

    found = spark.range(400).mapInArrow(held, "codecs long, held long").collect()
    assert any(r.codecs for r in found) and not any(r.held for r in found)
