"""Quality rules: counts for each text, and how far its characters and common words are from language.

Running text of any language uses letters, capitals, digits, punctuation and its most common words in
steady shares. The rules compare each document's histograms with those of every language in the
corpus by Jensen-Shannon distance; lists, tables, shouting and symbol noise lie far from all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from cradle.llm.staging import Staged

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"#*$%&|<>"

#: Frequent short words by language.
COMMON_WORDS = {
    "de": "der die das und in den von zu mit ist des im ein eine nicht auf für dem",
    "en": "the of and to in is a that for it on with as was by be are this",
    "es": "de la el que y en los del las un una por con para se no es al",
    "fr": "de la le les et des en un une du que qui dans pour au par est sur",
}
WORDS = sorted({w for line in COMMON_WORDS.values() for w in line.split()})

#: Texts with fewer characters or common words than these aren't judged by the histogram of them.
LEAST_CHARS, LEAST_COMMON = 200, 20
#: Largest Jensen-Shannon distance from the nearest language.
FAR_CHARS, FAR_WORDS = 0.2, 0.55


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur twice or more, the first one included."""
    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        again = let(pairs, lambda s: F.filter(s, lambda e, i: F.coalesce(e["x"] == F.get(s, i - 1)["x"], F.lit(False))
                                              | F.coalesce(e["x"] == F.get(s, i + 1)["x"], F.lit(False))))
        return let(F.sort_array(F.transform(again, lambda e: e["i"])), lambda p: F.aggregate(
            F.transform(p, lambda a, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - a, F.lit(3)))),
            F.lit(0), lambda total, x: total + x))

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))
    return let(windows, lambda t: F.when(F.size(F.array_distinct(t)) == F.size(t), 0).otherwise(covered(t)))


def text_counts(text: Column) -> Column:
    """All counts of a text as a struct; a null text counts as empty."""
    def only(kept: str) -> Column:
        return F.char_length(F.regexp_replace(text, f"[^{kept}]+", ""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        letters = F.char_length(F.array_join(words, ""))
        symbols, capitals, digits, marks = only(SYMBOLS), only(r"\p{Lu}"), only("0-9"), only(r".,;:!?'\"()-")
        common = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(WORDS)), "  "), F.lit(" "))
        found = let(common, lambda c: F.array(*[
            (F.octet_length(c) - F.octet_length(F.replace(c, F.lit(f" {w} "), F.lit("")))) / (len(w.encode()) + 2) for w in WORDS]))
        chars = let(F.struct(letters.alias("l"), symbols.alias("s"), capitals.alias("c"), digits.alias("d"), marks.alias("m")), lambda n: F.struct(
            n["l"].cast("long").alias("word_chars"), n["s"].cast("long").alias("n_symbols"),
            F.array(*[x.cast("double") for x in (n["l"] - n["s"] - n["c"] - n["d"] - n["m"], n["s"], n["c"], n["d"], n["m"],
                                                 F.char_length(text) - n["l"])]).alias("chars")))
        return F.struct(F.size(words).cast("long").alias("n_words"), chars.alias("char"),
                        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                        repeated_words(words).cast("long").alias("n_repeat_words"), found.alias("common"))

    text = F.coalesce(text, F.lit(""))
    return let(F.filter(F.split(text, f"{SPACE}+"), lambda w: w != ""), counts)


def distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 to 1, between counts and a reference's shares."""
    def part(own: Column, other: Column) -> Column:
        return F.when(own > 0, own * F.log2(2 * own / (own + other))).otherwise(0.0)

    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    q = F.array(*[F.lit(float(x)) for x in reference])
    return let(total(counts), lambda n: F.sqrt(F.greatest(F.lit(0.0), total(F.zip_with(
        counts, q, lambda c, b: let(c / n, lambda a: part(a, b) + part(b, a)))) / 2)))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", carry: bool = False) -> DataFrame:
    """Counts and verdict for every document.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    char_distance, word_distance, kept). The references are the mean histograms of the documents
    whose language is one of COMMON_WORDS; without any such document only the base rule counts. A
    distance is null where the text is too short for it, and then it never rejects. Null texts count
    as empty and fail the base rule. Repeated ids give a row each, and so do nulls. With ``carry``, ``row``
    holds the document's own columns, so that documents can be chosen without a join.
    """
    own = [F.struct("*").alias("row")] if carry else []
    staged = Staged(docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), text_counts(F.col(text)).alias("n"), *own), "counts").df
    n = F.col("n")
    chars, common = n["char"]["chars"], n["common"]
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    failed = (n["n_words"] < 50) | (100 * n["n_repeat_words"] > 50 * n["n_words"])
    means = [F.avg(F.get(a, F.lit(i)) / total(a)).alias(f"{name}{i}")
             for name, a, k in (("c", chars, 6), ("w", common, len(WORDS))) for i in range(k)]
    references = (staged.filter(F.col("lang").isin(list(COMMON_WORDS)) & ~failed & (total(common) >= LEAST_COMMON))
                  .groupBy("lang").agg(*means).collect())  # at most one row for each known language
    nearest = lambda a, name, k: F.array_min(F.array(*[distance(a, [r[f"{name}{i}"] for i in range(k)]) for r in references], F.lit(1.0)))
    far = [F.lit(None).cast("double")] * 2
    if references:
        far = [F.when(total(chars) >= LEAST_CHARS, nearest(chars, "c", 6)), F.when(total(common) >= LEAST_COMMON, nearest(common, "w", len(WORDS)))]
    rows = staged.select("doc_id", n["n_words"].alias("n_words"), n["char"]["word_chars"].alias("word_chars"), n["char"]["n_symbols"].alias("n_symbols"),
                         n["n_dup_lines"].alias("n_dup_lines"), n["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
                         far[0].alias("char_distance"), far[1].alias("word_distance"), *(["row"] if carry else []))
    off = (F.coalesce(F.col("char_distance"), F.lit(0.0)) > FAR_CHARS) | (F.coalesce(F.col("word_distance"), F.lit(0.0)) > FAR_WORDS)
    return rows.withColumn("kept", ~F.col("base_failed") & ~off)
