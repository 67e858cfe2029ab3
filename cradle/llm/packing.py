"""Token sequences that mix the sources in target proportions.

Each source is a queue of its documents' tokens. A sequence visits the queues in turn and takes what
each is due: its target part of the sequence plus what earlier sequences left it short of. The credit that
a queue has had after any sequence follows from totals and targets alone, so tasks fill their own parts of
the sequences without waiting for each other.

A source that is due only a few tokens a sequence waits until a whole stretch of them is due. Such
stretches follow each other in one queue, each source's evenly spread over its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from cradle.llm.groups import ragged
from cradle.llm.staging import Staged, small_batches
from cradle.llm.text import SPACES, steps
from cradle.llm.vocabulary import PartIds, cut, side_by_side

#: A source below this share of all tokens gives stretches of this share of a sequence.
LEAST_SHARE = 1 / 64
#: Tokens of small sources that one group puts in order.
GROUP_TOKENS = 1 << 22

PIECES = ("doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

_encoders: dict[str, tuple[PartIds, Callable[[np.ndarray], np.ndarray]]] = {}

LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = True
#: Signs that these tokenizers never join with a letter before them.
SIGNS = np.isin(np.arange(256), list(b".,;:!?)#$%&*"))
#: Second bytes of the letters from U+00C0 to U+00FF, whose first byte is 0xC3; two signs stand among them.
ACCENTED = np.isin(np.arange(256), [b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7)])


def lower_case(raw: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Texts with small ASCII letters, or as they are if one of the ``special`` tokens stands in them in any case.

    A letter before another kind of character stays: an accent may join a small letter, but not a capital.
    """
    data = raw.tobytes().lower()
    if any(token in data for token in special):
        return raw
    out = np.frombuffer(data, np.uint8).copy()
    before = np.flatnonzero(raw[1:] >= 0x80)
    out[before] = raw[before]
    return out


def word_encoder(path: str) -> tuple[PartIds, Callable[[np.ndarray], np.ndarray]]:
    """Encoder for a tokenizer file whose tokenizer drops white space, and what makes more words of a text alike.

    Both are kept between batches.
    """
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        full, plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # ASCII words skip the normaliser where all it does to them is to lower their case.
        ascii_text = "".join(map(chr, range(33, 127)))
        lowers = full.normalizer is not None and full.normalizer.normalize_str(ascii_text) == ascii_text.lower()
        # Words of letters go in by the hundred where the last piece of each word can be told.
        spec = json.loads(full.to_str())
        suffix = spec["model"].get("end_of_word_suffix")
        last = np.zeros(full.get_vocab_size(), bool)
        last[[i for p, i in full.get_vocab().items() if suffix and p.endswith(suffix)]] = True
        # A tokenizer that works on bytes has pieces for the letters of every script.
        every_script = bool(suffix) and "ByteLevel" in json.dumps(spec["pre_tokenizer"])
        if lowers:
            plain.normalizer = None

        def letters(word: bytes) -> bool:
            text = word.decode()
            return text.isalpha() and text.lower().isalpha()

        def apart(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            return side_by_side(full.encode_batch_fast([w.decode() for w in words], add_special_tokens=False))

        def together(words: list[bytes], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
            texts = [b" ".join(words[i:i + 100]).decode() for i in range(0, len(words), 100)]
            ids, _ = side_by_side(tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            ends = np.flatnonzero(last[ids]) + 1
            whole = len(ends) == len(words) and (not words or ends[-1] == len(ids))
            return (ids, np.diff(ends, prepend=0)) if whole else apart(words)

        def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            kinds: tuple[list[int], ...] = ([], [], [])
            for i, w in enumerate(words):
                kinds[0 if lowers and suffix and w.isalpha() else 1 if every_script and letters(w) else 2].append(i)
            simple, foreign, rest = ([words[i] for i in kind] for kind in kinds)
            found = together([w.lower() for w in simple], plain), together(foreign, full), apart(rest)
            ids, counts = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(np.concatenate([np.array(kind, np.int64) for kind in kinds]))
            return ids[ragged((np.cumsum(counts) - counts)[order], counts[order])], counts[order]

        special = [x["content"].encode().lower() for x in spec["added_tokens"]]
        _encoders[path] = PartIds(encode), (lambda raw: lower_case(raw, special)) if lowers else (lambda raw: raw)
    return _encoders[path]


def word_ids(encoder: tuple[PartIds, Callable[[np.ndarray], np.ndarray]], raw: np.ndarray,
             ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts that lie one after the other, and how many each has."""
    encode, alike = encoder
    raw = alike(raw)
    solid = ~SPACES[raw]
    letter = LETTERS[raw]
    letter[1:] |= (raw[:-1] == 0xC3) & ACCENTED[raw[1:]]
    new = solid.copy()
    new[1:] &= ~solid[:-1] | (SIGNS[raw[1:]] & letter[:-1])
    # Without the spaces, parts lie side by side and words look the same whatever follows them.
    parts, before = cut(raw[solid], np.concatenate([[0], np.cumsum(solid)])[ends], new[solid])
    ids, sizes, _ = encode(parts)
    return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[before])


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of every document, followed by ``end_id``, and its place in its source within its part.

    White space separates words for these tokenizers, so encoding words one by one gives the ids of
    the whole text. Ids are little-endian unsigned 32-bit numbers.
    """
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("source", pa.string()),
                        ("before", pa.int64()), ("n", pa.int64()), ("ids", pa.binary())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, encoder = TaskContext.get().partitionId(), {}, word_encoder(tokenizer)
        for batch in batches:
            found = [word_ids(encoder, raw, ends) for _, _, raw, ends in steps(batch["text"])]
            ids, counts = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            stops = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * 4
            sources, before = batch["source"].to_pylist(), []
            for source, n in zip(sources, (counts + 1).tolist()):
                before.append(seen.get(source, 0))
                seen[source] = before[-1] + n
            data = pa.Array.from_buffers(pa.large_binary(), len(ends), [
                None, pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ends), part, np.int32)), batch["doc_id"], pa.array(sources, pa.string()),
                pa.array(before, pa.int64()), pa.array(counts + 1, pa.int64()), data], schema=schema)

    small_batches(docs.sparkSession, 4)
    return docs.mapInArrow(encoded, "part int, doc_id long, source string, before long, n long, ids binary")


class Stage:
    """How the tokens of one stage of the mixture are dealt to sequences, in queue order.

    A stage follows ``base`` tokens of earlier ones and holds ``totals`` tokens of each queue. Every
    sequence gets the same proportions of them. Whole numbers only, so every task finds the same
    limits, and a queue's takings never miss its due by more than a token. Only the first queue may
    be due less than two tokens a sequence.
    """

    def __init__(self, totals: list[int], base: int, size: int, short: int):
        self.size, self.base, self.short, self.total = size, base, short, sum(totals)
        self.sums = [0]
        for n in totals:
            self.sums.append(self.sums[-1] + n)

    def begin(self, sequence: int) -> int:
        """Tokens of all stages in the sequences before this one."""
        full = self.size * sequence
        return full if not self.short else max(0, full - self.size + self.short)

    def taken(self, queue: int, sequence: int) -> tuple[int, int]:
        """What this queue, and all queues before it, have given to the sequences before this one."""
        done = min(max(self.begin(sequence) - self.base, 0), self.total)
        low, high = (done * self.sums[queue + i] // self.total for i in (0, 1))
        return high - low, low

    def near(self, queue: int, at: int) -> int:
        """A sequence shortly before the one that takes this token of a queue, or that one."""
        done = (at + 1) * self.total // (self.sums[queue + 1] - self.sums[queue])
        return max(0, (self.base + done) // self.size - 2)

    def pieces(self, queue: int, start: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut n tokens from ``start`` of a queue: first token, length, sequence and offset there."""
        sequence = self.near(queue, start)
        at = start
        while at < start + n:
            last, later = self.taken(queue, sequence + 1)
            if last > at:
                first, ahead = self.taken(queue, sequence)
                length = min(last, start + n) - at
                # Earlier stages may hold the beginning of the sequence.
                held = max(0, self.base - self.begin(sequence))
                yield at - start, length, sequence, held + later - ahead + at - first
                at += length
                sequence = max(sequence, self.near(queue, at) - 1)
            sequence += 1


class Plan:
    """How sequences of ``size`` tokens are filled from queues with these totals.

    ``weights`` are the queues' target proportions; their own totals by default. When a queue runs out,
    a new stage begins, in which the others share its part in proportion to their weights. Queues with
    weight 0 wait until all others have run out. The first sequence takes what doesn't fill a whole one.
    """

    def __init__(self, totals: list[int], size: int, weights: list[Fraction] | None = None):
        weights = [Fraction(n) for n in totals] if weights is None else weights
        given, base, self.stages = [0] * len(totals), 0, []
        # When each queue runs out, if a unit of time takes its weight in tokens.
        ends = sorted({n / w for n, w in zip(totals, weights) if n and w})
        for end in [*ends, None]:
            upto = [n if end is None or (w and n / w <= end) else int(w * end) for n, w in zip(totals, weights)]
            parts = [b - a for a, b in zip(given, upto)]
            if any(parts):
                self.stages.append((given, upto, Stage(parts, base, size, sum(totals) % size)))
            given, base = upto, base + sum(parts)

    def pieces(self, queue: int, start: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut n tokens from ``start`` of a queue: first token, length, sequence and offset there."""
        for given, upto, stage in self.stages:
            low, high = max(start, given[queue]), min(start + n, upto[queue])
            if low < high:
                for first, *rest in stage.pieces(queue, low - given[queue], high - low):
                    yield (first + low - start, *rest)


def queues(totals: DataFrame, share: float, targets: dict[str | None, float]) -> tuple[list[int], list[Fraction], dict[str | None, int]]:
    """Queue totals and weights, the first for all small sources, and the queue of each other source.

    ``totals`` has (source, n). Sources with a target have queues of their own. Of the others, those
    from ``share`` of a sequence on do too, so at most 1 / share of them reach the driver.
    """
    if any(t < share for t in targets.values()) or sum(targets.values()) > 1 + 1e-9:
        raise ValueError(f"targets must be at least {share} each and 1 at most together")
    rest = max(Fraction(0), 1 - sum((Fraction(str(t)) for t in targets.values()), Fraction(0)))
    named = F.lit(False)
    for name in targets:
        named = named | F.col("source").eqNullSafe(F.lit(name))
    free = totals.filter(~named)
    total = free.agg(F.sum("n")).first()[0] or 0
    large = free.filter(F.col("n") >= total * share / float(rest or 1)).orderBy("source").collect()
    wanted = totals.filter(named).orderBy("source").collect()
    sizes = [r.n for r in large]
    sizes = [total - sum(sizes), *sizes]
    weights = [rest * n / total if total else Fraction(0) for n in sizes] + [Fraction(str(targets[r.source])) for r in wanted]
    return sizes + [r.n for r in wanted], weights, {r.source: i + 1 for i, r in enumerate(large + wanted)}


def _take_turns(rows: DataFrame, stretch: int, total: int) -> DataFrame:
    """Cut small sources' documents into stretches and give each its place in the common queue.

    The stretches of a source are equally far apart, from a start that depends on its name.
    """
    turn, count = F.col("turn"), F.ceil(F.col("own") / stretch)
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    groups = total // GROUP_TOKENS + 1
    cut = rows.withColumn("turn", F.explode(F.sequence(F.expr(f"first div {stretch}"), F.expr(f"(first + n - 1) div {stretch}"))))
    cut = (cut.withColumn("start", F.greatest(turn * stretch - F.col("first"), F.lit(0)))
           .withColumn("length", F.least((turn + 1) * stretch - F.col("first"), F.col("n")) - F.col("start"))
           .withColumn("time", (turn + phase) / count).withColumn("group", F.floor(F.col("time") * groups)))
    # A row for each group: the tokens of earlier groups come first.
    sums = cut.groupBy("group").agg(F.sum("length").alias("n"))
    starts = sums.select("group", F.coalesce(F.sum("n").over(Window.orderBy("group").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    before = Window.partitionBy("group").orderBy("time", "source", F.col("first") + F.col("start")).rowsBetween(Window.unboundedPreceding, -1)
    ids = F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    placed = cut.withColumn("ids", ids).withColumn("place", F.coalesce(F.sum("length").over(before), F.lit(0)))
    return placed.join(starts, "group").withColumn("first", F.col("place") + F.col("ahead"))


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, with_ids: bool = False,
         targets: dict[str | None, float] | None = None) -> DataFrame:
    """Pack all documents (doc_id, text, source) into sequences of ``size`` tokens.

    Returns a row for each piece of a document. Only the first sequence can hold fewer tokens.
    ``targets`` gives sources their parts of every sequence, such as {"books": 0.3}; the other sources
    share the rest in the corpus' own proportions, or follow at the end if nothing is left for them.
    When a source runs out, the others share its part. Without targets, every source lasts to the end.
    A source without target that is due less than LEAST_SHARE of a sequence takes its turn whenever a
    stretch of its tokens is due.

    A null text counts as empty and still gives its end token; a null source is a source. Very long
    texts are cut like any other, rows with the same doc_id are packed one by one, and other columns
    are ignored. An empty table gives no pieces.
    """
    staged = Staged(tokenize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"),
                                         F.col("source").cast("string")), tokenizer, end_id), "ids")
    parts = staged.df.groupBy("source", "part").agg(F.sum("n").alias("n"))
    share = max(LEAST_SHARE, 2 / size)
    sizes, weights, names = queues(parts.groupBy("source").agg(F.sum("n").alias("n")), share, targets or {})
    queue = F.lit(0)
    for name, i in names.items():
        queue = F.when(F.col("source").eqNullSafe(F.lit(name)), i).otherwise(queue)
    # A row for each source and part: the source's tokens in earlier parts come first.
    whole = Window.partitionBy("source")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"), queue.alias("queue"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead_in_source"), F.sum("n").over(whole).alias("own"))
    rows = staged.df.join(firsts, (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.select("doc_id", "source", "queue", "own", (F.col("ahead_in_source") + F.col("before")).alias("first"), "n", "ids")
    columns = ["doc_id", "queue", "first", "start", "length", "n", "ids"]
    dealt = rows.filter("queue > 0").withColumn("start", F.lit(0).cast("long")).withColumn("length", F.col("n")).select(columns)
    if sizes[0]:
        dealt = dealt.unionByName(_take_turns(rows.filter("queue = 0"), int(size * share), sizes[0]).select(columns))
    return dealt.mapInArrow(_cutter(Plan(sizes, size, weights), with_ids), PIECES)


def _cutter(plan: Plan, with_ids: bool) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, queue, first, begin, held, n, ids in zip(*(c.to_pylist() for c in batch.columns[:6]), batch["ids"]):
                ids = memoryview(ids.as_buffer())
                for start, length, sequence, offset in plan.pieces(queue, first, held):
                    piece = ids[4 * start:4 * (start + length)]
                    out.append((doc, begin + start, length, bytes(piece) if with_ids else None, zlib.crc32(piece), n,
                                sequence, offset))
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(8)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 8, kinds)],
                [x.split()[0] for x in PIECES.split(", ")])

    return cut
