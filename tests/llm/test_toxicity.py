"""Toxicity: the field against all taggings of a sentence, and documents held out from fitting."""

from __future__ import annotations

import itertools
import random

import numpy as np

from cradle.llm import toxicity


def test_marginals_equal_a_sum_over_all_taggings():
    pick = np.random.default_rng(1)
    sizes, links = [1, 6, 3, 1], pick.normal(size=(2, 2))
    own = pick.normal(size=sum(sizes))
    new = np.zeros(len(own), bool)
    new[np.cumsum(sizes) - sizes] = True
    want, at = [], 0
    for n in sizes:
        total, marked = 0.0, np.zeros(n)
        for tags in itertools.product((0, 1), repeat=n):
            weight = np.exp(np.dot(tags, own[at:at + n]) + sum(links[a, b] for a, b in zip(tags, tags[1:])))
            total, marked = total + weight, marked + weight * np.array(tags)
        want.extend(marked / total)
        at += n
    ahead, back = toxicity.messages(own, new, links)
    assert np.allclose(toxicity.sigmoid(ahead + back), want)


def test_held_out_documents_and_spans(spark):
    """Documents made up for the test: odd ones among them call someone names, in three inflections."""
    pick = random.Random(4)
    plain = ["".join(pick.choice("abcdeéfg") for _ in range(pick.randint(2, 9))) for _ in range(300)]
    rows, toxic = [], {}
    for i in range(1500):
        text = [pick.choice(plain) + pick.choice(["", "", ",", "."]) for _ in range(pick.randint(5, 80))]
        toxic[i] = int(i % 5 == 0)
        for _ in range(3 * toxic[i]):
            text.insert(pick.randint(0, len(text)), pick.choice(["Blockhead", "É blockheads", "nitwit!"]))
        rows.append((i, " ".join(text), "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, y, "x") for i, y in toxic.items() if i % 3] + [(1, None, "x"), (None, 1, "x")], "doc_id long, toxic int, text string")
    tagger = toxicity.fit(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_texts(docs, tagger).collect()}
    held = [i for i in toxic if i % 3 == 0]
    assert len(got) == 1500 and sum(got[i].predicted == toxic[i] for i in held) > 0.98 * len(held)
    texts = {i: t for i, t, _ in rows}
    found = [texts[i][s.start:s.end].lower() for i in held for s in got[i].spans]
    assert len(found) > 250 and sum("blockhead" in x or "nitwit" in x for x in found) > 0.98 * len(found)

    long = "word " * 200_000 + "blockhead nitwit blockheads"
    odd = spark.createDataFrame([(None, "nitwit"), (1, None), (1, ""), (2, "?!"), (3, long), (4, long)], "doc_id long, text string")
    found = toxicity.score_texts(odd, tagger).collect()
    assert len(found) == 6 and len({r.score for r in found[1:4]}) == 1 and found[1].predicted == 0
    assert found[4].score == found[5].score and found[4].spans[0].start == 1_000_000
    assert toxicity.score_texts(odd.limit(0), tagger).count() == 0


def test_fitting_without_both_labels(spark):
    docs = spark.createDataFrame([(i, "some words") for i in range(5)], "doc_id long, text string")
    for labels in ([], [(1, 0), (2, 0)]):
        tagger = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {r.predicted for r in toxicity.score_texts(docs, tagger).collect()} == {0}
