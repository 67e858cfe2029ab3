"""Toxic spans and scores of texts by a linear-chain conditional random field.

Only whole documents are labelled. Words and beginnings of words that stand in toxic documents far more
often than chance allows mark single words of these documents; the field learns to tag those in
their sentences. A text's score follows from the marginal probabilities of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cradle.llm.staging import small_batches
from cradle.llm.text import hash_ranges, steps, words

#: About how many documents a model is fitted on at most, and the longest text among them in bytes.
FIT_DOCUMENTS, FIT_BYTES = 8_000, 1 << 15
#: Words after which a sentence is cut while fitting; sentences are scored whole.
FIT_SENTENCE = 50
#: Bytes of the word beginnings that are features, besides whole words.
BEGINNINGS = range(4, 9)
#: Least log-likelihood ratio of a feature, and the share of toxic documents that marks a word.
EVIDENCE, MARKED = 12.0, 0.7

GAPS = np.ones(256, bool)
GAPS[65:91] = GAPS[97:123] = GAPS[128:] = False
STOPS = np.isin(np.arange(256), list(b".!?\n"))


def lower(raw: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z and the capitals from U+00C0 to U+00DE in lower case."""
    out = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    at = np.flatnonzero(raw[:-1] == 0xC3) + 1
    at = at[(raw[at] < 0x9F) & (raw[at] != 0x97)]
    out[at] += 32
    return out


def tokens(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, the words before each row, and which words begin a sentence."""
    starts, stops, before = words(raw, ends, GAPS)
    breaks = np.concatenate([[0], np.cumsum(STOPS[raw])])
    new = np.ones(len(starts), bool)
    new[1:] = breaks[starts[1:]] > breaks[stops[:-1]]
    new[before[:-1][before[:-1] < before[1:]]] = True
    return starts, stops, before, new


def features(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of each word and of its beginnings that the word goes on after; 0 where there is none."""
    out = [hash_ranges(raw, starts, stops)]
    for n in BEGINNINGS:
        at = np.flatnonzero(stops - starts > n)
        column = np.zeros(len(starts), np.uint64)
        column[at] = hash_ranges(raw, starts[at], starts[at] + n) ^ np.uint64(n)
        out.append(column)
    return np.stack(out)


def messages(own: np.ndarray, new: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of the tag 1 from everything up to each word, and from everything after it.

    ``own`` is each word's evidence, ``new`` marks sentence starts, and ``links[a, b]`` is the weight of tag b
    after tag a. All sentences advance together, a word at a time.
    """
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(own)))
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    alive = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    ahead, back = own.copy(), np.zeros(len(own))
    for i in range(1, len(alive)):
        at = first[:alive[i]] + i
        before = ahead[at - 1]
        ahead[at] += np.logaddexp(links[0, 1], links[1, 1] + before) - np.logaddexp(links[0, 0], links[1, 0] + before)
    last = first + size - 1
    for i in range(1, len(alive)):
        at = last[:alive[i]] - i
        after = own[at + 1] + back[at + 1]
        back[at] = np.logaddexp(links[1, 0], links[1, 1] + after) - np.logaddexp(links[0, 0], links[0, 1] + after)
    return ahead, back


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Tagger:
    """Known features with their weights, weights of the tags' order, and of a text's summary."""

    known: np.ndarray
    weights: np.ndarray
    bias: float
    links: np.ndarray
    summary: np.ndarray

    def __post_init__(self) -> None:
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.known & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that have known features, and which ones."""
        _, word = at = np.nonzero(self.likely[hashes & np.uint64((1 << 20) - 1)])
        values = hashes[at]
        place = np.minimum(np.searchsorted(self.known, values), max(0, len(self.known) - 1))
        right = self.known[place] == values if len(self.known) else np.zeros(len(values), bool)
        return word[right], place[right]

    def marginals(self, raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Probability of every word to be toxic, given its whole sentence."""
        word, feature = self.find(features(raw, starts, stops))
        own = np.full(len(starts), self.bias)
        np.add.at(own, word, self.weights[feature])
        ahead, back = messages(own, new, self.links)
        return sigmoid(ahead + back)


def describe(chances: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A text's summary: a constant, and its expected toxic words in all and in a thousand."""
    sums = np.concatenate([[0], np.cumsum(chances)])
    total, n = sums[before[1:]] - sums[before[:-1]], np.diff(before)
    return np.stack([np.ones(len(n)), np.log1p(4 * total), np.log1p(1000 * total / np.maximum(n, 1))], 1)


class Sentences:
    """Tells sentences that were met before, so that copies of a text are learned from once."""

    def __init__(self) -> None:
        self.seen = np.zeros(0, np.uint64)

    def fresh(self, raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Which words stand in sentences that are met for the first time."""
        begin = np.flatnonzero(new)
        if not len(begin):
            return np.zeros(0, bool)
        hashes = hash_ranges(raw, starts[begin], stops[np.append(begin[1:], len(starts)) - 1])
        first = np.zeros(len(begin), bool)
        first[np.unique(hashes, return_index=True)[1]] = True
        first &= ~np.isin(hashes, self.seen)
        self.seen = np.concatenate([self.seen, hashes[first]])
        return np.repeat(first, np.diff(np.append(begin, len(starts))))


def associated(column: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features found in toxic documents far more often than elsewhere, and the share of toxic ones."""
    found, sentences = [], Sentences()
    for first, last, raw, ends in steps(column):
        raw = lower(raw)
        starts, stops, before, new = tokens(raw, ends)
        fresh = sentences.fresh(raw, starts, stops, new)
        doc = np.repeat(np.arange(first, last), np.diff(before))[fresh]
        for hashes in features(raw, starts[fresh], stops[fresh]):
            at = np.lexsort((doc, hashes))
            value, own = hashes[at], doc[at]
            once = np.ones(len(at), bool)
            once[1:] = (value[1:] != value[:-1]) | (own[1:] != own[:-1])
            value, own = value[once & (value != 0)], own[once & (value != 0)]
            kinds, where = np.unique(value, return_inverse=True)
            found.append((kinds, np.bincount(where), np.bincount(where, toxic[own])))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0)
    values, n, k = (np.concatenate(x) for x in zip(*found))
    values, where = np.unique(values, return_inverse=True)
    n, k, base = np.bincount(where, n), np.bincount(where, k), toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(k * np.log(k / (n * base))) + np.nan_to_num((n - k) * np.log((n - k) / (n * (1 - base))))
    chosen = (k > n * base) & (ratio > EVIDENCE)
    return values[chosen], ((k + base) / (n + 1))[chosen]


def fit_tagger(column: pa.Array, toxic: np.ndarray, rounds: int = 100, rate: float = 0.2, decay: float = 1e-3) -> Tagger:
    """Fit a tagger to texts and their 0/1 labels. Without both labels, every text scores the base rate."""
    base = toxic.mean() if len(toxic) else 0.0
    rest = np.array([np.log((base * len(toxic) + 0.5) / ((1 - base) * len(toxic) + 0.5)), 0.0, 0.0])
    known, share = associated(column, toxic) if 0 < base < 1 else (np.zeros(0, np.uint64), np.zeros(0))
    tagger = Tagger(known, np.zeros(len(known)), -6.0, np.zeros((2, 2)), rest)
    if not len(known):
        return tagger

    # Sentences without known features differ in length only, so one of each length stands for all.
    word, feature, tags, sizes, plain = [], [], [], [], np.zeros(0, np.int64)
    offset, sentences = 0, Sentences()
    for first, last, raw, ends in steps(column):
        raw = lower(raw)
        starts, stops, before, new = tokens(raw, ends)
        fresh = sentences.fresh(raw, starts, stops, new)
        doc = np.repeat(np.arange(first, last), np.diff(before))[fresh]
        starts, stops, new = starts[fresh], stops[fresh], new[fresh]
        w, f = tagger.find(features(raw, starts, stops))
        at = np.arange(len(new))
        new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % FIT_SENTENCE == 0
        sentence, begin = np.cumsum(new) - 1, np.flatnonzero(new)
        size = np.diff(np.append(begin, len(starts)))
        rich = np.unique(sentence[w])
        counts = np.bincount(np.delete(size, rich))
        plain = np.pad(plain, (0, max(0, len(counts) - len(plain))))
        plain[:len(counts)] += counts
        shift = offset + np.cumsum(size[rich]) - size[rich] - begin[rich]
        moved = w + shift[np.searchsorted(rich, sentence[w])]
        word.append(moved)
        feature.append(f)
        sizes.append(size[rich])
        tag = np.zeros(int(size[rich].sum()))
        tag[moved[(toxic[doc[w]] > 0) & (share[f] >= MARKED)] - offset] = 1
        tags.append(tag)
        offset += len(tag)
    lengths = np.flatnonzero(plain)
    word, feature = np.concatenate(word), np.concatenate(feature)
    size = np.concatenate([*sizes, lengths])
    tag = np.concatenate([*tags, np.zeros(int(lengths.sum()))])
    weight = np.repeat(np.concatenate([np.ones(sum(map(len, sizes))), plain[lengths]]), size)
    new = np.zeros(len(tag), bool)
    new[np.cumsum(size) - size] = True
    follows = np.flatnonzero(~new)
    pair = (tag[follows - 1] * 2 + tag[follows]).astype(int)
    seen = np.bincount(pair, weight[follows], 4).reshape(2, 2)

    # Adam on the log-likelihood; its gradient is what was seen less what the field expects.
    values = np.concatenate([np.zeros(len(known)), [-6.0], np.zeros(4)])
    mean, square = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, rounds + 1):
        own = np.full(len(tag), values[-5])
        np.add.at(own, word, values[feature])
        links = values[-4:].reshape(2, 2)
        ahead, back = messages(own, new, links)
        rest = weight * (tag - sigmoid(ahead + back))
        before, after = ahead[follows - 1], own[follows] + back[follows]
        joint = np.stack([links[0, 0] + 0 * before, links[0, 1] + after, links[1, 0] + before, links[1, 1] + before + after])
        joint = np.exp(joint - joint.max(0))
        expected = (joint / joint.sum(0) * weight[follows]).sum(1).reshape(2, 2)
        gradient = np.concatenate([np.bincount(feature, rest[word], len(known)), [rest.sum()], (seen - expected).ravel()])
        gradient = gradient / max(1.0, tag.sum()) - decay * np.append(values[:-5], [0] * 5)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values = values + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    tagger = Tagger(known, values[:-5], float(values[-5]), values[-4:].reshape(2, 2), rest)

    rows = []
    for _, _, raw, ends in steps(column):
        raw = lower(raw)
        starts, stops, before, new = tokens(raw, ends)
        rows.append(describe(tagger.marginals(raw, starts, stops, new), before))
    tagger.summary = logistic(np.concatenate(rows), toxic)
    return tagger


def logistic(rows: np.ndarray, labels: np.ndarray, rounds: int = 50, decay: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the first column is the constant."""
    values = np.zeros(rows.shape[1])
    ridge = np.diag([1e-6] + [decay] * (rows.shape[1] - 1))
    for _ in range(rounds):
        p = sigmoid(rows @ values)
        values += np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + ridge, rows.T @ (labels - p) - ridge @ values)
    return values


def fit(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Fit a tagger to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) names.

    A hash of the id picks about FIT_DOCUMENTS labelled rows, so only they are joined and sent to the
    one task that fits. Rows without id or label, null texts and texts above FIT_BYTES are not learned from.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")).dropna()
    part = min(1.0, FIT_DOCUMENTS / max(1, labels.count()))
    picked = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(part * (1 << 30)))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter(F.octet_length("text") <= FIT_BYTES)
    rows = rows.join(F.broadcast(picked), "doc_id").select("text", "toxic")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.binary()), ("toxic", pa.float64())]))
        tagger = fit_tagger(table["text"].combine_chunks(), table["toxic"].to_numpy())
        values = [tagger.known.view(np.int64), tagger.weights, [tagger.bias], tagger.links.ravel(), tagger.summary]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in values], ["known", "weights", "bias", "links", "summary"])

    small_batches(docs.sparkSession)
    found = rows.repartition(1).mapInArrow(fitted, "known array<long>, weights array<double>, bias array<double>, links array<double>, summary array<double>")
    row = found.first()
    if row is None:
        return fit_tagger(pa.array([], pa.binary()), np.zeros(0))
    return Tagger(np.array(row.known, np.int64).view(np.uint64), np.array(row.weights), row.bias[0], np.reshape(row.links, (2, 2)), np.array(row.summary))


def score_texts(docs: DataFrame, tagger: Tagger, limit: float = 0.7) -> DataFrame:
    """Toxicity of every whole text: (doc_id, score, predicted, spans).

    ``score`` is from 0 to 1, and ``predicted`` is 1 from ``limit`` on. ``spans`` lists runs of words that are more
    likely toxic than not: first and last character (from 0, the end exclusive) and the highest probability. A null
    text counts as empty and gets the score of a text without toxic words. Repeated ids give a row each; other
    columns are ignored. A long text takes time in proportion to its length.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw, ends in steps(batch["text"]):
                text = lower(raw)
                starts, stops, before, new = tokens(text, ends)
                chances = tagger.marginals(text, starts, stops, new)
                score = sigmoid(describe(chances, before) @ tagger.summary)
                spans: list[list] = [[] for _ in range(last - first)]
                marked = np.flatnonzero(chances >= 0.5)
                if len(marked):
                    letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                    run = np.flatnonzero(np.concatenate([[True], (np.diff(marked) > 1) | new[marked[1:]]]))
                    tails = np.append(run[1:], len(marked)) - 1
                    own = np.searchsorted(before, marked[run], "right") - 1
                    origin = letters[ends[own]]
                    for row, a, b, p in zip(own.tolist(), (letters[starts[marked[run]]] - origin).tolist(),
                                            (letters[stops[marked[tails]]] - origin).tolist(), np.maximum.reduceat(chances[marked], run).tolist()):
                        spans[row].append({"start": a, "end": b, "chance": p})
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(score), pa.array((score >= limit).astype(np.int32)),
                     pa.array(spans, pa.list_(span))], ["doc_id", "score", "predicted", "spans"])

    small_batches(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scored, f"doc_id {dict(rows.dtypes)['doc_id']}, score double, predicted int, "
                                   "spans array<struct<start: long, end: long, chance: double>>")
