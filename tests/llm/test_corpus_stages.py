"""The stages of the corpus pipeline, one by one and in a row."""

from __future__ import annotations

import os
import random
import zlib

import corpus_pipeline as stages


def test_stages_on_odd_documents(spark, tmp_path):
    """Documents made up for the test: clean ones, some without id, and one or two for each stage to drop or cut."""
    pick = random.Random(6)
    vocabulary = ["the", "and", "of", "to", "in", "is", "that", "was"] + ["".join(pick.choice("aeiou" if i % 2 else "bcdlnrst") for i in range(pick.randint(3, 9))) for _ in range(2000)]
    prose = lambda n: " ".join(pick.choice(vocabulary[:8] if i % 2 else vocabulary) for i in range(n)) + "."
    clean = [prose(120) for _ in range(60)]
    shared = prose(70)
    rows = [(i if i % 10 else None, t, "en", f"s{i % 3}", len(t), i) for i, t in enumerate(clean)]
    odd = {100: None, 101: "", 102: "same three words " * 60, 103: "12 34 -- " * 40, 104: clean[1] + " more", 105: clean[2] + " " + shared, 106: prose(90) + " " + shared}
    rows += [(i, t, "en", None, None, i) for i, t in odd.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, row long"
    docs = spark.createDataFrame(rows, columns).repartition(3)

    good = stages.drop_poor_text(spark, docs, "")
    assert good.columns == docs.columns
    left = {r.row for r in good.collect()}
    assert left == set(range(60)) | {104, 105, 106}
    spoken = stages.drop_unclear_language(spark, docs, "")
    assert spoken.columns == docs.columns and {r.row for r in spoken.collect()} == set(range(60)) | {102, 104, 105, 106}
    single = stages.keep_one_of_each_class(spark, good, "")
    assert {r.row for r in single.collect()} == left - {104}
    cut = {r.row: r for r in stages.cut_repeats(spark, single, "").collect()}
    assert cut[105].text.endswith(shared) and shared[10:-10] not in cut[106].text and cut[106].n_chars == len(cut[106].text)

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = stages.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in cut.values()}
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in pieces)
    from cradle.session import shared_path

    names = [n.rsplit("-", 1)[0] for n in os.listdir(shared_path(spark, "staged"))]
    assert "packing" in names and not {"quality-rules", "language", "near-duplicates", "repeated-passages"} & set(names)
    empty = docs.limit(0)
    for _, stage in stages.STAGES:
        assert stage(spark, empty, "").count() == 0
