"""Languages of texts, found word by word.

Every word is scored under each language by the three-byte sequences in it. The script that a word is
written in leaves only languages that use this script. The best sequence of labels, where each change
of language costs a fixed penalty, then gives spans of mixed-language text and the main language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from cradle.llm.staging import small_batches
from cradle.llm.text import steps, words

BUCKETS = 1 << 16

#: ASCII letters in lower case, other ASCII bytes as a space, the rest as they are.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[:128] = 32
PLAIN[97:123] = np.arange(97, 123)
PLAIN[65:91] = np.arange(97, 123)
GAPS = PLAIN == 32

#: Script of a character by the first byte of its UTF-8 form, as ranges of such bytes:
#: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic, Indic and Thai, kana, Han, Hangul, others.
SCRIPT_RANGES = [(0x41, 0x5A, 1), (0x61, 0x7A, 1), (0xC3, 0xC9, 1), (0xCD, 0xCF, 2), (0xD0, 0xD3, 3),
                 (0xD4, 0xD7, 4), (0xD8, 0xDE, 5), (0xE0, 0xE0, 6), (0xE3, 0xE3, 7), (0xE4, 0xE9, 8),
                 (0xEA, 0xED, 9), (0xE1, 0xE2, 10), (0xEE, 0xF4, 10)]
SCRIPTS = np.zeros(256, np.uint8)
for _low, _high, _script in SCRIPT_RANGES:
    SCRIPTS[_low:_high + 1] = _script


@dataclass
class Model:
    """Log probability of each byte sequence, and the scripts in use, by language."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _sequences(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes around each byte; texts are cut off from each other."""
    x = PLAIN[raw].astype(np.uint32)
    left, right = np.empty_like(x), np.empty_like(x)
    left[1:], right[:-1] = x[:-1], x[1:]
    full = ends[:-1] < ends[1:]
    left[ends[:-1][full]] = right[ends[1:][full] - 1] = 32
    return ((left * np.uint32(2654435761) + x * np.uint32(2246822519) + right * np.uint32(3266489917))
            >> np.uint32(16)).astype(np.int64)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = 2000) -> Model:
    """Learn from about ``sample`` documents of each language, chosen by a hash of their text.

    Rows whose text or language is null are left out. With no labelled rows, the model is empty.
    """
    small_batches(docs.sparkSession)
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros((0, 11), bool))
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, sample / n).otherwise(share)
    chosen = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    size = BUCKETS + 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * size, np.int64)
        for batch in batches:
            label = np.array([languages.index(x) for x in batch["lang"].to_pylist()], np.int64)
            for first, last, raw, ends in steps(batch["text"]):
                own = np.repeat(label[first:last], np.diff(ends)) * size
                inner = ~GAPS[raw]
                total += np.bincount((own + _sequences(raw, ends))[inner], minlength=len(total))
                total += np.bincount((own + BUCKETS + SCRIPTS[raw])[inner], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    table = np.zeros(len(languages) * size)
    for r in chosen.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        table[r["at"]] = r["n"]
    table = table.reshape(-1, size)
    seen = table[:, :BUCKETS] + 0.1
    used = table[:, BUCKETS + 1:BUCKETS + 11]
    scripts = np.zeros((len(languages), 11), bool)
    scripts[:, 1:] = used > 0.001 * np.maximum(used.sum(1, keepdims=True), 1)
    return Model(languages, np.log(seen / seen.sum(1, keepdims=True)).T.astype(np.float32).copy(), scripts)


def word_scores(model: Model, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of the words, the words before each text, and each word's score by language."""
    starts, stops, marks = words(raw, ends, GAPS)
    if not len(starts):
        return starts, stops, marks, np.zeros((0, len(model.languages)), np.float32)
    at = _sequences(raw, ends)
    inner = ~GAPS[raw]
    first = np.cumsum(inner)[starts] - 1
    scores = np.add.reduceat(model.scores[at[inner]], first, axis=0)
    fits = model.scripts[:, np.maximum.reduceat(SCRIPTS[raw], starts)].T
    return starts, stops, marks, np.where(fits | ~fits.any(1, keepdims=True), scores, np.float32(-1e6))


def best_labels(scores: np.ndarray, marks: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word, where each change within a text costs ``penalty``.

    All texts advance together, word by word.
    """
    sizes = np.diff(marks)
    order = np.argsort(-sizes, kind="stable")
    order = order[:np.count_nonzero(sizes)]
    first, sizes = marks[:-1][order], sizes[order]
    labels = np.zeros(len(scores), np.uint8)
    if not len(order):
        return labels
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # texts longer than each position
    came = np.zeros(scores.shape, np.uint8)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    state = np.zeros((len(order), scores.shape[1]), np.float32)
    for t, n in enumerate(active.tolist()):
        at, s = first[:n] + t, state[:n]
        best = s.argmax(1)
        top = s[np.arange(n), best][:, None] - penalty
        came[at] = np.where(s >= top, own, best[:, None])
        state[:n] = np.maximum(s, top) + scores[at]
    now = state.argmax(1).astype(np.uint8)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        labels[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return labels


def label_languages(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text",
                    penalty: float = 12.0, carry: bool = False) -> DataFrame:
    """Main language, its share and all spans of every text: (doc_id, lang_pred, score, spans).

    Spans give a language and the first and last byte (exclusive) of consecutive words in it. The
    main language covers most bytes of words; its share of them is the score. A text that is null or
    has no letter, and every text under an empty model, gives ``und``, 0 and no spans. Repeated ids
    give a row each, and so do nulls. With ``carry``, ``row`` holds the document's own columns.
    """
    names = pa.array([*model.languages, "und"])
    span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(*word_scores(model, raw, ends), ends) for _, _, raw, ends in steps(batch["text"])]
            if not parts:
                continue
            sizes = np.concatenate([np.diff(p[2]) for p in parts])
            marks = np.concatenate([[0], np.cumsum(sizes)])
            starts, stops = (np.concatenate([p[i] - np.repeat(p[4][:-1], np.diff(p[2])) for p in parts]) for i in (0, 1))
            labels = best_labels(np.concatenate([p[3] for p in parts]), marks, penalty)
            row, count = np.repeat(np.arange(len(sizes)), sizes), len(model.languages)
            cover = np.bincount(row * count + labels, stops - starts, len(sizes) * count).reshape(-1, count)
            main, total = cover.argmax(1), cover.sum(1)
            score = cover.max(1) / np.maximum(total, 1)
            edge = np.ones(len(labels) + 1, bool)
            edge[1:-1] = labels[1:] != labels[:-1]
            edge[marks] = True
            at = np.flatnonzero(edge[:-1]) if len(labels) else np.zeros(0, np.int64)
            last = np.append(at[1:], len(labels))[:len(at)] - 1
            spans = pa.StructArray.from_arrays([names.take(pa.array(labels[at])), pa.array(starts[at].astype(np.int32)),
                                                pa.array(stops[last].astype(np.int32))], fields=list(span))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, marks).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], names.take(pa.array(np.where(total > 0, main, count))),
                                              pa.array(score), lists, *([batch["row"]] if carry else [])], out.names)

    own = [F.struct("*").alias("row")] if carry else []
    rows = docs.select(F.col(doc_id).alias("doc_id"),
                       F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"), *own)
    out = StructType([rows.schema["doc_id"], *StructType.fromDDL(
        "lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>"), *rows.schema[2:]])
    if not model.languages:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<struct<lang:string,start:int,end:int>>").alias("spans"), *rows.columns[2:])
    small_batches(docs.sparkSession)
    return rows.mapInArrow(label, out)
