"""Spelling variants: words of a corpus that are one letter apart, and the usual form of each.

The nodes of two tries are numbered, one over the words and one over the reversed words. A word with
one letter left out is then a pair of numbers: the node of what precedes the letter and the node of
what follows it. Words that differ in one letter have such a pair in common; a word that lacks a
letter of another has the other's pair at one of its own gaps. So an equi-join on pairs of integers
finds exactly the neighbours, and no two words are ever compared.

A node of a single word can't be in such a pair, so words give only positions between the longest
beginning and the longest ending that they share with another word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cradle.llm.staging import Staged, small_batches

#: Words that a task counts before it hands the counts on.
COUNTED = 200_000
#: Steps of doubling after which a path of forms has surely ended: every step has ten times the count.
DOUBLINGS = 5


def _letters() -> bytes:
    """Translation of Latin-1 bytes: letters in lower case for A to Z, spaces for all but letters."""
    table = bytearray(b" " * 256)
    for i in (*range(97, 123), *range(0xC0, 0x100)):
        table[i] = i
    table[65:91] = table[97:123]
    return bytes(table)


LETTERS = _letters()


def plain_words(text: str | None) -> bytes:
    """The runs of letters (A-Z, a-z and U+00C0 to U+00FF) of a text, as Latin-1 bytes between spaces.

    Only A to Z are put into lower case. Each letter is one byte.
    """
    return (text or "").encode("latin-1", "replace").translate(LETTERS)


def count_words(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """How often each word stands in all texts: (word, n). A null text has no words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for value in batch[0]:
                held.update(plain_words(value.as_py()).split())
                if len(held) >= COUNTED:
                    yield table(held)
                    held = Counter()
        yield table(held)

    def table(held: Counter) -> pa.RecordBatch:
        rows = [(w.decode("latin-1"), n) for w, n in held.items() if len(w) >= least_length]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], ["word", "n"])

    small_batches(docs.sparkSession)
    parts = docs.select(F.col(text).alias("text")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def common(a: str, b: str) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def number_nodes(words: DataFrame, word: str) -> tuple[DataFrame, Staged]:
    """Number the trie nodes of a column of distinct words: (word, rank, nodes), and the table it reads.

    ``nodes`` holds the node of each beginning that another word shares, the empty one first; equal
    beginnings have equal numbers, others never. Ranks ascend with the words. The words are sorted into
    ranges, and each range is numbered for itself. Only beginnings of a range's first word can also lie in
    earlier ranges; these nodes are named after the range whose last word has them first. The driver
    gets the first and last word of every range, nothing else.
    """
    ranges = words.select(word).repartitionByRange(word).withColumn("part", F.spark_partition_id())
    written = Staged(ranges, "word-ranges")
    ranges = written.df
    edges = [tuple(r) for r in ranges.groupBy("part").agg(F.min(word), F.max(word)).orderBy("part").collect()]
    place = {part: i for i, (part, _, _) in enumerate(edges)}

    def inherited(at: int) -> list[int]:
        """Nodes that the first word of a range shares with the range before."""
        first, nodes = edges[at][1], [0]
        shared = common(edges[at - 1][2], first) if at else 0
        for depth in range(1, shared + 1):
            owner = at - 1
            while owner and common(edges[owner - 1][2], first) >= depth:
                owner -= 1
            nodes.append(-(owner << 32) - depth)
        return nodes

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, None
        out: list[tuple] = []
        for batch in batches:
            for own, value in zip(batch["part"].to_pylist(), batch[word].to_pylist()):
                if own != part:
                    if held is not None:
                        out.append(entry(held, after))
                    part, at = own, place[own]
                    nodes, rank, new = inherited(at), at << 32, (at << 40) + 1
                    last, after = edges[at][2], edges[at + 1][1] if at + 1 < len(edges) else ""
                    over = common(last, after)
                    shared = len(nodes) - 1
                else:
                    shared = common(held[0], value)
                    out.append(entry(held, value))
                    nodes = held[2][:shared + 1]
                # Beginnings of the next range's first word are named as that range names them.
                known = min(over, common(value, last)) if over > shared else 0
                for depth in range(len(nodes), len(value) + 1):
                    nodes.append(-(at << 32) - depth if depth <= known else new)
                    new += 1
                held, rank = (value, rank, nodes, shared), rank + 1
            yield table(out)
            out = []
        if held is not None:
            yield table([entry(held, after)])

    def entry(held: tuple, following: str) -> tuple:
        value, rank, nodes, shared = held
        return value, rank, nodes[:max(shared, common(value, following)) + 1]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[], [], []]
        kinds = pa.string(), pa.int64(), pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [word, "rank", "nodes"])

    small_batches(words.sparkSession)
    dealt = ranges.repartition("part").sortWithinPartitions("part", word)
    return dealt.mapInArrow(numbered, f"{word} string, rank long, nodes array<long>"), written


def _positions(words: DataFrame) -> DataFrame:
    """Node pairs of all words: with a letter left out (``gap`` false) and of the whole word (true).

    Leaving out any letter of a run of equal ones gives the same word; ``first`` marks the run's first.
    """
    size, before, after = F.char_length("word"), F.size("prefixes") - 1, F.size("suffixes") - 1
    whole = F.transform(F.filter(F.sequence(F.greatest(size - after, F.lit(0)), F.greatest(size, before)), lambda i: i <= before),
                        lambda i: F.struct(i.alias("i"), F.lit(True).alias("gap")))
    short = F.transform(F.filter(F.sequence(F.greatest(size - 1 - after, F.lit(0)), F.greatest(size - 1, before)),
                                 lambda i: (i <= before) & (i < size) & (i >= 0)), lambda i: F.struct(i.alias("i"), F.lit(False).alias("gap")))
    rows = words.withColumn("at", F.explode(F.concat(whole, short)))
    i, gap = F.col("at.i"), F.col("at.gap")
    rest = F.col("size") - i - F.when(gap, 0).otherwise(1)
    first = gap | (i == 0) | (F.expr("substr(word, at.i + 1, 1)") != F.expr("substr(word, at.i, 1)"))
    return rows.withColumn("size", size).select(
        "rank", "n", gap.alias("gap"), first.alias("first"),
        F.get("prefixes", i).alias("prefix"), F.get("suffixes", rest).alias("suffix"))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Near words, usual form and root of every word.

    ``words`` has (word, n), each word once. Two words are near if one inserted, deleted or replaced
    letter turns one into the other. A word's form is its near word of largest n (ties: the first in
    code-point order) if that n is at least ``ratio`` times the word's own; its root is what following the
    forms ends at. Returns (word, form, root, n, n_near, form_n). Null words, and words without a positive
    count, take no part; an empty table gives no rows. A word of any length gives a row for each position at most.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = Staged(words.select("word", F.col("n").cast("long").alias("n")).filter("word IS NOT NULL AND n > 0"), "words")
    ahead, ranges = number_nodes(words.df, "word")
    back, turned = number_nodes(words.df.select(F.reverse("word").alias("turned")), "turned")
    back = back.select(F.reverse("turned").alias("word"), F.col("nodes").alias("suffixes"))
    known = Staged(words.df.join(ahead.withColumnRenamed("nodes", "prefixes"), "word").join(back, "word"), "numbered-words")
    for table in (words, ranges, turned):
        table.drop()

    # Of equal counts, the word of smaller rank is the larger pair.
    pair = F.struct("n", (-F.col("rank")).alias("back"))
    same = Window.partitionBy("prefix", "suffix")
    gap, first = F.col("gap"), F.col("first")
    seen = _positions(known.df).select(
        "rank", "n", "gap", "first", F.count_if(~gap).over(same).alias("replaced"),
        F.count_if(~gap & first).over(same).alias("longer"), F.count_if(gap).over(same).alias("shorter"),
        F.max(F.when(~gap, pair)).over(same).alias("of_replaced"), F.max(F.when(~gap & first, pair)).over(same).alias("of_longer"),
        F.max(F.when(gap, pair)).over(same).alias("of_shorter"))
    near = F.when(gap, F.col("longer")).otherwise(F.col("replaced") - 1 + F.when(first, F.col("shorter")).otherwise(0))
    best = F.when(gap, F.col("of_longer")).otherwise(F.greatest("of_replaced", F.when(first, F.col("of_shorter"))))
    found = seen.select("rank", near.alias("near"), best.alias("best")).filter("near > 0").groupBy("rank").agg(
        F.sum("near").alias("n_near"), F.max("best").alias("best"))
    rows = known.df.select("word", "rank", "n").join(found, "rank", "left")
    usual = F.col("best.n") >= F.col("n") * ratio
    rows = Staged(rows.select("word", "rank", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                              F.when(usual, -F.col("best.back")).alias("form_rank"), F.when(usual, F.col("best.n")).alias("form_n")), "near-words")
    known.drop()

    formed = rows.df.filter("form_rank IS NOT NULL").select("rank", F.col("form_rank").alias("root"))
    paths = Staged(formed, "roots")
    for _ in range(DOUBLINGS):
        if paths.df.join(formed.select(F.col("rank").alias("root")), "root", "left_semi").isEmpty():
            break
        ahead = paths.df.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        longer = Staged(paths.df.join(ahead, "root", "left").select("rank", F.coalesce("further", "root").alias("root")), "roots")
        paths.drop()
        paths = longer
    names = rows.df.select(F.col("rank").alias("form_rank"), F.col("word").alias("form"))
    roots = paths.df.join(names.withColumnsRenamed({"form_rank": "root", "form": "root_word"}), "root").select("rank", "root_word")
    return rows.df.join(names, "form_rank", "left").join(roots, "rank", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
