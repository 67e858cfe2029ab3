"""Removal of byte strings that an earlier document already has.

Every window of LENGTH bytes has an anchor, the smallest hash of the ANCHOR-byte strings in it, so
equal windows have equal anchors. Anchors that only one document has are dropped; around the others
the text is cut out and dealt by anchor. There, the cut-outs are sorted by suffix, and intervals of
their Burrows-Wheeler transform are extended backwards, byte by byte and all at once, until the
suffixes in an interval share LENGTH bytes. The smallest document in an interval keeps its string.

What repeats within a batch of documents is settled in the batch, so each anchor and each cut-out
leaves it once, however many documents share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cradle.llm.groups import map_groups, ragged
from cradle.llm.staging import Staged, small_batches
from cradle.llm.text import flat, hash_ranges, steps

LENGTH, ANCHOR = 50, 20
#: Text whose anchors one group compares.
GROUP_BYTES = 8 << 20


def anchored_runs(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first window, number of windows and anchor of each run of windows with one anchor."""
    none = np.zeros(0, np.int64)
    if len(raw) < LENGTH:
        return none, none, none, np.zeros(0, np.uint64)
    at = np.arange(len(raw) - ANCHOR + 1)
    low = hash_ranges(raw, at, at + ANCHOR)
    for step in (1, 2, 4, 8):
        low = np.minimum(low[:-step], low[step:])
    width = LENGTH - ANCHOR + 1
    low = np.minimum(low[:-(width - 16)], low[width - 16:])
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(low)]
    valid = np.arange(len(low)) + LENGTH <= ends[1:][row]
    first = np.ones(len(low), bool)
    first[1:] = (low[1:] != low[:-1]) | (row[1:] != row[:-1]) | (valid[1:] != valid[:-1])
    start = np.flatnonzero(first)
    count = np.diff(np.append(start, len(low)))
    keep = valid[start]
    start, count = start[keep], count[keep]
    return row[start], start - ends[:-1][row[start]], count, low[start]


def _several(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each key, and for each group whether it spans several documents."""
    _, group = np.unique(key, return_inverse=True)
    low = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    high = np.full(len(low), np.iinfo(np.int64).min)
    np.minimum.at(low, group, doc)
    np.maximum.at(high, group, doc)
    return group, low != high


def _batch(**columns: list | np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def _deal(bucket: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[list[bytes]]]:
    """Each bucket's part of the columns as bytes."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    last = np.append(first[1:], len(bucket))
    return found, [[c[order[a:b]].tobytes() for a, b in zip(first, last)] for c in columns]


ASKED, PROBE, KNOWN = 0, 1, 2


def _anchor_rows(buckets: int):
    """Anchors of each batch by bucket; ones that several of its documents have need no answer."""
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(batches):
            parts = [(first + row, start, anchor) for first, _, raw, ends in steps(batch["text"])
                     for row, start, _, anchor in [anchored_runs(raw, ends)]]
            if not parts:
                continue
            row, start, anchor = (np.concatenate(x) for x in zip(*parts))
            doc = batch["doc_id"].to_numpy()[row]
            group, several = _several(anchor, doc)
            known = several[group]
            _, one = np.unique(np.where(known, group, -1), return_index=True)
            one = one[known[one]]
            kind = np.where(known, KNOWN, ASKED).astype(np.uint8)
            bucket = (anchor % np.uint64(buckets)).astype(np.int64)
            bucket[known] = (doc[known] + turn) % buckets
            add = lambda a, b: np.concatenate([a, b])
            found, (kinds, anchors, docs, starts) = _deal(
                add(bucket, (anchor[one] % np.uint64(buckets)).astype(np.int64)),
                [add(kind, np.full(len(one), PROBE, np.uint8)), add(anchor, anchor[one]), add(doc, doc[one]), add(start, start[one]).astype(np.int32)])
            yield _batch(bucket=found, kinds=pa.array(kinds, pa.binary()), anchors=pa.array(anchors, pa.binary()),
                         docs=pa.array(docs, pa.binary()), starts=pa.array(starts, pa.binary()))

    return dealt


def _join(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return flat(column)[0].view(kind)


def _shared_anchors(table: pa.Table, _: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Starts of the runs whose anchor another document has too."""
    kind, anchor = _join(table["kinds"], np.uint8), _join(table["anchors"].combine_chunks(), np.uint64)
    doc, start = _join(table["docs"], np.int64), _join(table["starts"], np.int32)
    open_ = kind != KNOWN
    group, several = _several(anchor[open_], doc[open_])
    several[group[kind[open_] == PROBE]] = True
    keep = kind == KNOWN
    keep[open_] = several[group] & (kind[open_] == ASKED)
    yield _batch(doc_id=doc[keep], start=start[keep])


def _cut_outs(buckets: int):
    """The text around shared anchors by bucket; copies within the batch are settled at once."""
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw, ends in steps(batch["text"]):
                row, start, count, anchor = anchored_runs(raw, ends)
                chosen = batch["starts"].slice(first, last - first)
                wanted = (np.repeat(np.arange(last - first), chosen.value_lengths().to_numpy()) << 40) + chosen.flatten().to_numpy()
                keep = np.isin((row << 40) + start, wanted)
                row, start, count, anchor = row[keep], start[keep], count[keep], anchor[keep]
                doc = batch["doc_id"].to_numpy()[first:last][row]
                at = ends[:-1][row] + start
                same = hash_ranges(raw, at, at + count + LENGTH - 1)
                order = np.lexsort((doc, same))
                lead = np.ones(len(order), bool)
                lead[1:] = same[order][1:] != same[order][:-1]
                owner = order[np.flatnonzero(lead)][np.cumsum(lead) - 1]
                copy = np.zeros(len(order), bool)
                copy[order] = doc[order] != doc[owner]
                yield from _spans(doc[copy], start[copy], count[copy], buckets)
                # All places of the smallest document go out, as each needs its own answer.
                ask = ~copy
                at, count, doc, start, anchor = at[ask], count[ask], doc[ask], start[ask], anchor[ask]
                bucket = (anchor % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                found, cuts = np.unique(bucket[order], return_index=True)
                if not len(order):
                    continue
                sizes = count + LENGTH - 1
                texts = [raw[ragged(at[o], sizes[o])].tobytes() for o in np.split(order, cuts[1:])]
                _, packed = _deal(bucket, [anchor, doc, start.astype(np.int32), count.astype(np.int32)])
                yield _rows(found, *(pa.array(x, pa.binary()) for x in (*packed, texts)))

    return dealt


_CUT_OUT = "bucket long, anchors binary, docs binary, starts binary, counts binary, texts binary"


def _rows(bucket: np.ndarray, anchors: pa.Array, docs: pa.Array, starts: pa.Array, counts: pa.Array,
          texts: pa.Array) -> pa.RecordBatch:
    return _batch(bucket=bucket, anchors=anchors, docs=docs, starts=starts, counts=counts, texts=texts)


def _spans(doc: np.ndarray, start: np.ndarray, count: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Settled windows, neighbouring runs joined, as a row with a negative bucket."""
    if len(doc):
        order = np.lexsort((start, doc))
        doc, start, stop = doc[order], start[order], (start + count)[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > stop[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(doc)) - 1
        none = pa.array([b""], pa.binary())
        one = lambda a: pa.array([a.tobytes()], pa.binary())
        yield _rows(np.array([-1 - doc[0] % buckets]), none, one(doc[first]), one(start[first].astype(np.int32)), one((stop[last] - start[first]).astype(np.int32)), none)


def suffix_order(raw: np.ndarray, least: int) -> np.ndarray:
    """Positions sorted by the ``least`` values or more, of 0 to 256, that start there.

    Values missing at the end count as 0.
    """
    padded = np.concatenate([raw, np.zeros(7, raw.dtype)]).astype(np.uint64)
    key = np.zeros(len(raw), np.uint64)
    for i in range(7):
        key = (key << np.uint64(9)) | padded[i:i + len(raw)]
    known = 7
    while True:
        order = np.argsort(key)
        ranked = key[order]
        new = np.ones(len(raw), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        if known >= least or new.all():
            return order
        rank = np.empty(len(raw), np.uint64)
        rank[order] = np.cumsum(new)
        later = np.zeros(len(raw), np.uint64)
        later[:-known] = rank[known:]
        key = (rank << np.uint64(32)) | later
        known *= 2


def prefix_groups(raw: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """First of each group, in suffix order, of suffixes that share ``length`` bytes.

    Breadth-first: after round n, two neighbours are apart if their common prefix is shorter than n.
    A suffix and its neighbour share n + 1 bytes if they begin with the same byte and the suffixes
    behind those bytes lie in one interval of round n; the transform leads from one to the other.
    """
    transform = raw[order - 1]
    behind = np.argsort(transform, kind="stable")
    begin = transform[behind]
    apart = np.ones(len(raw), bool)
    apart[1:] = begin[1:] != begin[:-1]
    open_ = np.flatnonzero(~apart)
    for _ in range(length - 1):
        interval = np.cumsum(apart, dtype=np.int32)
        split = interval[behind[open_]] != interval[behind[open_ - 1]]
        if not split.any():
            # No interval was split, and so none will be.
            break
        apart[open_[split]] = True
        open_ = open_[~split]
    return apart


def _places(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _join(table["docs"], np.int64), *(_join(table[c], np.int32).astype(np.int64) for c in ("starts", "counts"))


def _earlier(table: pa.Table, _: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows of the buckets' cut-outs that a smaller document has too: (doc_id, start, count)."""
    # Rows come sorted by bucket, so settled windows are the first ones.
    settled = int(np.searchsorted(table["bucket"].to_numpy(), 0))
    if settled:
        doc, start, count = _places(table.slice(0, settled))
        yield _batch(doc_id=doc, start=start, count=count)
        table = table.slice(settled)
    if not table.num_rows:
        return
    doc, start, count = _places(table)
    anchor, raw = _join(table["anchors"], np.uint64), flat(table["texts"])[0]
    sizes = count + LENGTH - 1
    at = np.cumsum(sizes) - sizes
    same = hash_ranges(raw, at, at + sizes)
    order = np.lexsort((doc, same))
    lead = np.ones(len(order), bool)
    lead[1:] = same[order][1:] != same[order][:-1]
    owner = np.empty(len(order), np.int64)
    owner[order] = order[np.flatnonzero(lead)][np.cumsum(lead) - 1]
    copy = doc != doc[owner]
    yield _batch(doc_id=doc[copy], start=start[copy], count=count[copy])
    # An anchor with a single cut-out has nothing left to compare.
    chosen = order[lead]
    _, group, number = np.unique(anchor[chosen], return_inverse=True, return_counts=True)
    chosen = chosen[number[group] > 1]
    chosen = chosen[np.argsort(anchor[chosen], kind="stable")]
    place = np.full(len(order), -1)
    limit, i = 1 << 21, 0
    while i < len(chosen):
        # Whole anchors, about ``limit`` bytes at a time.
        j = i + max(1, int(np.searchsorted(np.cumsum(sizes[chosen[i:]]), limit)))
        while j < len(chosen) and anchor[chosen[j]] == anchor[chosen[j - 1]]:
            j += 1
        part = chosen[i:j]
        i = j
        lost, before = _compare(raw, at[part], sizes[part], count[part], doc[part])
        place[part] = np.arange(len(part))
        every = np.flatnonzero((place[owner] >= 0) & ~copy)
        own = place[owner[every]]
        place[part] = -1
        windows = ragged(before[own], count[every])
        hit = lost[windows]
        row = np.repeat(every, count[every])[hit]
        yield from _runs(doc[row], start[row] + (windows - np.repeat(before[own], count[every]))[hit])


def _compare(raw: np.ndarray, at: np.ndarray, sizes: np.ndarray, count: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a smaller document has each window of these cut-outs, and the windows before each."""
    first = np.cumsum(sizes + 1) - sizes - 1
    # A 0 ends each cut-out, and bytes count from 1, so a string with zeros isn't taken for an end.
    joined = np.zeros(int((sizes + 1).sum()), np.uint16)
    joined[ragged(first, sizes)] = raw[ragged(at, sizes)].astype(np.uint16) + 1
    order = suffix_order(joined, LENGTH)
    apart = prefix_groups(joined, order, LENGTH)
    owner = np.full(len(joined), np.iinfo(np.int64).max)
    windows = ragged(first, count)
    owner[windows] = np.repeat(doc, count)
    least = np.minimum.reduceat(owner[order], np.flatnonzero(apart))[np.cumsum(apart) - 1]
    found = np.empty_like(owner)
    found[order] = least
    return found[windows] < owner[windows], np.cumsum(count) - count


def _runs(doc: np.ndarray, window: np.ndarray) -> Iterator[pa.RecordBatch]:
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (window[1:] != window[:-1] + 1)
    first = np.flatnonzero(new)
    yield _batch(doc_id=doc[first], start=window[first], count=np.diff(np.append(first, len(doc))))


def _removed(with_text: bool):
    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, at, gone, number = [], 0, 0, 0
                for start, count in sorted((s["start"], s["count"]) for s in spans or []):
                    stop = min(start + count + LENGTH - 1, len(text))
                    if start > at or not number:
                        kept.append(text[at:start])
                        number += 1
                        at = start
                    gone += max(0, stop - at)
                    at = max(at, stop)
                rest = b"".join([*kept, text[at:]])
                out.append((len(text), gone, number, hashlib.sha256(rest).hexdigest(),
                            rest.decode("utf-8", "ignore") if with_text else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return removed


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept); the digest is of all
    remaining bytes, and ``kept``, if asked for, holds the whole characters among them. Texts are compared as they came, as UTF-8 bytes; a null text counts as empty.
    A document without id stays whole. An id must name one text: where several rows share an id,
    nothing in them removes the others, and places found in one are removed from all.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    known = rows.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // GROUP_BYTES) + 1
    anchors = known.mapInArrow(_anchor_rows(buckets), "bucket long, kinds binary, anchors binary, docs binary, starts binary")
    shared = Staged(map_groups(anchors, "bucket", _shared_anchors, "doc_id long, start int", 1), "anchors")
    starts = shared.df.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    cut = known.join(starts, "doc_id").mapInArrow(_cut_outs(buckets), _CUT_OUT)
    spans = Staged(map_groups(cut, "bucket", _earlier, "doc_id long, start long, count long", 1), "spans")
    shared.drop()
    spans = spans.df.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    small_batches(spark)
    return rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _removed(with_text), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
