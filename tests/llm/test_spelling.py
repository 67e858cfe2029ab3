"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

import pytest

from cradle.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words: dict[str, int]) -> set[tuple]:
    forms = {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = (best if best is not None and words[best] >= 10 * n else None, len(others))
    out = set()
    for w, n in words.items():
        root = w
        while forms[root][0] is not None:
            root = forms[root][0]
        form = forms[w][0]
        out.add((w, form, root, n, forms[w][1], words.get(form)))
    return out


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_variants_equal_a_comparison_of_all_words(spark, ranges):
    """Words made up for the test, among them long runs of one letter, the empty word and letters beyond ASCII."""
    pick = random.Random(5)
    words = {"": 5, "a": 60, "aa": 700, "aaa": 8000, "aaaa": 90000, "ab" * 3000: 1, "ab" * 2999 + "a": 20, "é": 1, "éa": 3, "漢字": 2, "漢": 40}
    for _ in range(500):
        words["".join(pick.choice("abé") for _ in range(pick.randint(3, 8)))] = 10 ** pick.randint(0, 5) + pick.randint(0, 2)
    table = spark.createDataFrame([*words.items(), (None, 3), ("none", None)], "word string, n long").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {tuple(r) for r in spelling.group_variants(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == plain(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Example, example\tEXAMPLE?example", None, "", "Übung übung1übung žxample", "x" * 100_000 + " " + "x" * 100_000, "short short"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.count_words(rows, least_length=5).collect()}
    assert got == {"example": 4, "übung": 2, "x" * 100_000: 2, "short": 2}
    assert spelling.group_variants(spelling.count_words(rows.limit(0))).count() == 0
