"""Near-duplicate texts, found by a chosen-path join on their word shingles.

Each run splits all texts by shingles that they share: a node of the run's tree samples one position
of the texts' minimum hashes, and texts that agree there go on together. Small nodes are compared
pair by pair. A pair of similarity s stays together through a split with probability s, so the depth
of a text's nodes tells how likely a partner was missed; runs are repeated for the texts that haven't
reached the target recall yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cradle.llm.components import components
from cradle.llm.groups import map_groups, pairs, ragged
from cradle.llm.staging import Staged, small_batches
from cradle.llm.text import SPACES, hash_ranges, mix, steps, words

#: Minimum hashes for each text.
HASHES = 64
RUNS, LEVELS = 6, 4
#: Bits of the map that tells which texts may have a partner: 8 MB.
MARKS = 1 << 26
#: Bytes between words: white space and ASCII punctuation.
GAPS = SPACES.copy()
GAPS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(raw: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, the shingles before each text, and 128 bits for each text's words.

    A text with fewer words, but one at least, has a single shingle of all its words.
    """
    starts, stops, marks = words(raw, ends, GAPS)
    own = hash_ranges(raw, starts, stops)
    counts = np.diff(marks)
    turn = np.arange(len(own), dtype=np.uint64) - np.repeat(marks[:-1], counts).astype(np.uint64)
    placed = mix(own + turn * np.uint64(0x9E3779B97F4A7C15))
    whole = np.empty((len(counts), 2), np.uint64)
    for i, part in enumerate((placed, mix(placed ^ np.uint64(0xD6E8FEB86659FD93)))):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part)])
        whole[:, i] = sums[marks[1:]] - sums[marks[:-1]]
    number = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    at = ragged(marks[:-1], number)
    length = np.repeat(np.minimum(counts, size), number)
    out = length.astype(np.uint64)
    for i in range(size):
        inside = length > i
        out[inside] = mix(out[inside] * np.uint64(31) + own[at[inside] + i])
    return out, np.concatenate([[0], np.cumsum(number)]), whole


def _signatures(size: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw, ends in steps(batch["text"]):
                found, marks, whole = shingles(raw, ends, size)
                full = np.flatnonzero(np.diff(marks))
                signs = np.empty((len(full), HASHES), np.uint32)
                for i, factor in enumerate(_FACTORS if len(full) else ()):
                    signs[:, i] = np.minimum.reduceat((found * factor) >> np.uint64(32), marks[:-1][full])
                ids = batch["doc_id"].slice(first, last - first).take(pa.array(full))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([x.tobytes() for x in a], pa.binary()) for a in (whole[full], signs, signs.astype(np.uint8)))],
                    ["doc_id", "whole", "signs", "short"])

    return signed


def _paths(first_run: int):
    """The nodes of each text in each run, level by level."""
    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = np.frombuffer(b"".join(batch["signs"].to_pylist()), np.uint32).reshape(-1, HASHES)
            rows = np.arange(len(signs))
            out = np.empty((len(signs), RUNS, LEVELS), np.uint64)
            for run in range(RUNS):
                node = np.full(len(signs), mix(np.array([first_run + run + 1], np.uint64))[0])
                for level in range(LEVELS):
                    position = (mix(node) % np.uint64(HASHES)).astype(np.int64)
                    node = out[:, run, level] = mix(node * np.uint64(3) + signs[rows, position])
            lists = pa.ListArray.from_arrays(np.arange(0, out.size + 1, LEVELS, dtype=np.int32), pa.array(out.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(np.repeat(rows, RUNS))), pa.array(np.tile(
                np.arange(first_run, first_run + RUNS, dtype=np.int32), len(signs))), lists], ["doc_id", "run", "nodes"])

    return walked


def _leaves(texts: DataFrame, first_run: int, most: int) -> DataFrame:
    """Nodes of at most ``most`` texts, or of the last level: (doc_id, run, depth, node, n).

    Texts that are alone in a node of the first level have no row.
    """
    rest = Staged(texts.mapInArrow(_paths(first_run), "doc_id long, run int, nodes array<long>"), "paths").df
    out = None
    for level in range(LEVELS):
        rest = rest.withColumn("node", F.get("nodes", F.lit(level)))
        sizes = rest.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
        met = rest.join(sizes, "node", "left" if level else "inner").withColumn("n", F.coalesce("n", F.lit(1)))
        met = Staged(met, "nodes").df
        done = met if level == LEVELS - 1 else met.filter(F.col("n") <= most)
        done = done.select("doc_id", "run", F.lit(level + 1).alias("depth"), "node", "n")
        out = done if out is None else out.unionByName(done)
        rest = met.filter(F.col("n") > most).drop("node", "n")
        if rest.isEmpty():
            break
    return out


def _cells(leaves: DataFrame, most: int) -> DataFrame:
    """Deal large nodes into blocks, and send each text to every pair of blocks with its own."""
    blocks = F.ceil(F.col("n") / most).cast("int")
    leaves = leaves.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    leaves = leaves.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other"))
    return leaves.withColumn("cell", cell).withColumn("alike", F.col("block") == F.col("other"))


def _meeting(table: pa.Table, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs in a cell that no earlier run has brought together."""
    block, run = table["block"].to_numpy(), table["run"].to_numpy()
    alike = table["alike"].to_numpy()
    signs = np.frombuffer(b"".join(table["short"].to_pylist()), np.uint8).reshape(-1, HASHES)
    met = table["met"].combine_chunks()
    met = met.flatten().to_numpy().reshape(len(run), -1)
    # A text's two rows in a cell of one block would pair up twice; such a cell gets each text once.
    for a, b in pairs(firsts, len(run)):
        keep = (block[a] != block[b]) | (alike[a] & alike[b])
        a, b = a[keep], b[keep]
        # 0.8 less four standard deviations of the estimate
        keep = (signs[a] == signs[b]).sum(1) >= 0.6 * HASHES
        a, b = a[keep], b[keep]
        same = (met[a] == met[b]) & (met[a] != 0)
        keep = same.argmax(1) == run[a]
        yield a[keep], b[keep]


def _candidates(table: pa.Table, firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of a cell that have a likely partner there."""
    found = np.zeros(table.num_rows, bool)
    for a, b in _meeting(table, firsts):
        found[a] = found[b] = True
    yield from table.filter(pa.array(found)).combine_chunks().to_batches()


def _linker(size: int, least: float):
    def linked(table: pa.Table, firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links and the smallest id met, for each row of a cell, from exact similarities."""
        found = [np.unique(s[m[i]:m[i + 1]]) for _, last, raw, ends in steps(table["text"])
                 for s, m, _ in [shingles(raw, ends, size)] for i in range(len(ends) - 1)]
        sizes = np.array([len(x) for x in found])
        _, terms = np.unique(np.concatenate(found), return_inverse=True)
        before = np.concatenate([[0], np.cumsum(sizes)])
        held = np.zeros(len(terms) + 1, bool)
        ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        joined: list[tuple[np.ndarray, np.ndarray]] = []
        for a, b in _meeting(table, firsts):
            cuts = np.flatnonzero(np.diff(a, prepend=-1))
            for first, last in zip(cuts, np.append(cuts[1:], len(a))):
                own, others = a[first], b[first:last]
                mine = terms[before[own]:before[own + 1]]
                held[mine] = True
                for i in range(0, len(others), 512):
                    part = others[i:i + 512]
                    hits = held[terms[ragged(before[part], sizes[part])]]
                    common = np.add.reduceat(hits, np.concatenate([[0], np.cumsum(sizes[part])[:-1]]), dtype=np.int64)
                    part = part[common >= least * (sizes[own] + sizes[part] - common) - 1e-9]
                    if len(part):
                        links[own] += copies[part].sum()
                        links[part] += copies[own]
                        joined.append((np.full(len(part), own), part))
                held[mine] = False
        if joined:
            a, b = (np.concatenate(x) for x in zip(*joined))
            while True:  # the smallest id reached within this chunk stands for the links
                low = root.copy()
                np.minimum.at(low, a, root[b])
                np.minimum.at(low, b, root[a])
                if (low == root).all():
                    break
                root = low
        keep = links > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(root[keep]), pa.array(links[keep])], ["doc_id", "root", "links"])

    return linked


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, least: float = 0.8,
                    recall: float = 0.999, most: int = 1000) -> DataFrame:
    """Class and number of links of every document: (doc_id, class_id, n_links).

    Two documents are linked if the Jaccard similarity of their sets of ``size``-word shingles is at
    least ``least``; case and ASCII punctuation don't count. A class holds all documents connected by
    links and is named by its smallest id. Texts with equal words stand for each other, so copies are
    never compared. Each link is found with probability ``recall`` or more. Nodes that stay above
    ``most`` texts are compared block by block in separate tasks. A null text or one without words has
    no links and is its own class; a repeated id gives a row each, and its texts share their links.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.lower(F.col(text)).alias("text"))
    signed = Staged(rows.mapInArrow(_signatures(size), "doc_id long, whole binary, signs binary, short binary"), "signatures").df
    # Nulls sort first, but a text without id can't stand for its copies.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "signs", "short")).alias("first")
    texts = Staged(signed.groupBy("whole").agg(first, F.count("*").alias("copies"))
                   .select("whole", "first.doc_id", "first.signs", "first.short", "copies"), "texts").df
    distinct = texts.dropDuplicates(["doc_id"])
    leaves, first_run = None, 0
    open_ = distinct
    while True:
        found = Staged(_leaves(open_, first_run, most), "leaves").df
        leaves = found if leaves is None else leaves.unionByName(found)
        first_run += RUNS
        # Runs without a row here had depth 1; ln(1 - s^depth) sums up the chance to miss a partner.
        miss = F.log(1 - F.pow(F.lit(least), F.col("depth")))
        short = (leaves.groupBy("doc_id").agg(F.sum(miss).alias("miss"), F.count("*").alias("n"))
                 .filter(F.col("miss") + (first_run - F.col("n")) * float(np.log(1 - least)) > float(np.log(1 - recall))))
        open_ = Staged(distinct.join(short.select("doc_id"), "doc_id", "left_semi"), "open").df
        if open_.isEmpty():
            break
    links = _links(rows, distinct, leaves, first_run, size, least, most)
    roots = components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (texts.join(counts, "doc_id", "left").join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
               .select("whole", F.coalesce("root", "doc_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    known = signed.select("doc_id", "whole").join(classes, "whole").select("doc_id", "class_id", "n_links")
    empty = rows.select("doc_id").join(signed.select("doc_id"), "doc_id", "left_anti")
    return known.unionByName(empty.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def _sift(rows: DataFrame, likely: DataFrame) -> DataFrame:
    """Drop most rows whose id isn't among the likely ones before texts are shuffled.

    A bitmap of hashed ids has MARKS bits however many ids there are, so every task can hold it.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    marks = likely.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    near = rows.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "part")
    return near.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)


def _links(rows: DataFrame, distinct: DataFrame, leaves: DataFrame, runs: int, size: int, least: float, most: int) -> DataFrame:
    """Exact links among texts that meet in a node: (doc_id, root, links)."""
    met = leaves.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("run", "node"))).alias("m"))
    met = met.select("doc_id", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.try_element_at("m", r), F.lit(0).cast("long"))).alias("met"))
    short = distinct.select("doc_id", "copies", "short")
    cells = _cells(leaves.filter("n > 1"), most).select("cell", "doc_id", "run", "block", "alike")
    cells = cells.join(met.join(short, "doc_id"), "doc_id")
    kinds = "cell long, doc_id long, run int, block int, alike boolean, met array<long>, copies long, short binary"
    likely = Staged(map_groups(cells.select(*(x.split()[0] for x in kinds.split(", "))), "cell", _candidates, kinds), "likely").df
    # No semi-join with the ids here: the optimizer would move it, and its shuffle, below the bitmap.
    texts = _sift(rows, likely).dropDuplicates(["doc_id"])
    full = likely.join(texts, "doc_id")
    return Staged(map_groups(full, "cell", _linker(size, least), "doc_id long, root long, links long", 2000), "links").df

