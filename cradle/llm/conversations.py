"""The trie of conversation beginnings: which conversations start alike, and what sharing that saves.

Conversations lose their last turn again and again. Starting from the greatest depth, those that have
just ended there join the nodes that are left from below; then every node is shortened by a turn, and
equal ones are merged. Counts, leaves and savings are added up on the way, so each node is made once.

Beginnings shared by few conversations are peeled inside tasks, many at a time. Only nodes above
those, which may hold any share of all conversations, are merged by Spark, depth by depth.

Turns are known by two 64-bit hashes and never compared as texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cradle.llm.groups import map_groups
from cradle.llm.staging import Staged, small_batches
from cradle.llm.text import mix

#: Different conversations below a node that one task peels at most.
GROUP = 2_000
#: Conversations that a task peels together, where groups are smaller.
CHUNK = 4_000

EMPTY = hashlib.sha256(b"").hexdigest()
PATHS = "conv_id long, k1 array<long>, k2 array<long>, sizes array<long>, e1 long, e2 long"
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For every conversation the hashes of its beginnings, one for each depth from 1."""
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    turn = F.struct("turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn")).unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["ends"].to_numpy().cumsum()
            ends = np.concatenate([[0], ends])
            at = (np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))).astype(np.uint64)
            columns = []
            for name, odd in (("h1", 0x9E3779B97F4A7C15), ("h2", 0xC2B2AE3D27D4EB4F)):
                turn = mix(batch[name].flatten().to_numpy().view(np.uint64) + (at + np.uint64(1)) * np.uint64(odd))
                run = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(turn)])
                columns.append((run[1:] ^ np.repeat(run[ends[:-1]], np.diff(ends))).view(np.int64))
                columns.append((run[ends[1:]] ^ run[ends[:-1]]).view(np.int64))
            lists = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(x)) for x in (columns[0], columns[2])]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *lists, batch["sizes"], pa.array(columns[1]), pa.array(columns[3])],
                                             ["conv_id", "k1", "k2", "sizes", "e1", "e2"])

    flat = rows.select("conv_id", F.size("turns").cast("long").alias("ends"), F.col("turns.h1").alias("h1"),
                       F.col("turns.h2").alias("h2"), F.col("turns.size").alias("sizes"))
    return flat.mapInArrow(hashed, PATHS)


def _ends(paths: DataFrame) -> DataFrame:
    """Per distinct conversation: its smallest id, the number of copies and the hash of all their ids.

    Ids are joined to long pieces in sorted ranges first, so the task that hashes a node with very
    many copies only reads a few pieces.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch["e1"].to_numpy(), batch["e2"].to_numpy()])
            new = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1]) if batch.num_rows else np.zeros(0, int)
            ids = batch["conv_id"].to_pylist()
            pieces = [",".join(map(str, ids[a:b])) for a, b in zip(new, [*new[1:], len(ids)])]
            counts = np.diff([*new, len(ids)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys[0][new]), pa.array(keys[1][new]), batch["conv_id"].take(pa.array(new)),
                                              pa.array(counts), pa.array(pieces, pa.string())], ["e1", "e2", "conv_id", "n", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha, out = None, None, []
        for batch in batches:
            for e1, e2, conv, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (e1, e2) != now:
                    if now:
                        out.append((first, total, sha.hexdigest()))
                    now, first, total, sha = (e1, e2), conv, 0, hashlib.sha256()
                sha.update((("," if total else "") + ids).encode())
                total += n
            yield table(out)
            out = []
        yield table([(first, total, sha.hexdigest())] if now else [])

    def table(rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          ["conv_id", "ended", "ends_sha256"])

    ids = paths.select("conv_id", "e1", "e2").repartitionByRange("e1", "e2", "conv_id").sortWithinPartitions("e1", "e2", "conv_id")
    pieces = ids.mapInArrow(joined, "e1 long, e2 long, conv_id long, n long, ids string")
    return pieces.repartition("e1", "e2").sortWithinPartitions("e1", "e2", "conv_id").mapInArrow(hashed, "conv_id long, ended long, ends_sha256 string")


def _peel(table: pa.Table, _: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All nodes deeper than ``top`` of complete groups. The topmost ones have no parent yet."""
    paths, sizes = table["k1"].combine_chunks(), table["sizes"].combine_chunks().flatten().to_numpy()
    keys, length = paths.flatten().to_numpy(), np.diff(paths.offsets.to_numpy()).astype(np.int64)
    start = np.cumsum(length) - length
    conv, top, ended = (table[c].to_numpy() for c in ("conv_id", "top", "ended"))
    order = np.argsort(-length, kind="stable")
    reached = np.searchsorted(-length[order], -np.arange(length.max() + 2), "right")

    out: list[tuple] = []
    # Of the nodes one turn deeper: a member, smallest id, members, leaves, savings; and their finished columns.
    member, least, convs, leaves, saved = (np.zeros(0, np.int64) for _ in range(5))
    below: list[np.ndarray] = []
    for depth in range(int(length.max()), 0, -1):
        new = order[reached[depth + 1]:reached[depth]]
        member, deeper = np.concatenate([member, new]), len(member)
        if not len(member):
            continue
        _, lead, node = np.unique(keys[start[member] + depth - 1], return_index=True, return_inverse=True)
        old, fresh = node[:deeper], node[deeper:]
        parent = np.full(len(lead), np.iinfo(np.int64).max)
        np.minimum.at(parent, node, np.concatenate([least, conv[new]]))
        if deeper:
            out.append((*below, parent[old], np.zeros(deeper, bool)))
        totals = []
        for child in (convs, leaves, saved):
            totals.append(np.zeros(len(lead), np.int64))
            np.add.at(totals[-1], old, child)
        convs, leaves, saved = totals
        np.add.at(convs, fresh, ended[new])
        children, ends = np.bincount(old, minlength=len(lead)), np.full(len(lead), -1)
        ends[fresh] = new
        leaves[children == 0] = 1
        member, least = member[lead], parent
        saved += (convs - 1) * sizes[start[member] + depth - 1]
        below = [least, np.full(len(lead), depth), convs, children, leaves, saved, ends]
        last = top[member] == depth - 1
        out.append((*(x[last] for x in below), np.zeros(int(last.sum()), np.int64), np.ones(int(last.sum()), bool)))
        below = [x[~last] for x in below]
        member, least, convs, leaves, saved = (x[~last] for x in (member, least, convs, leaves, saved))
    conv_id, depths, convs, children, leaves, saved, ends, parent, last = (np.concatenate(c) for c in zip(*out))
    shas = table["ends_sha256"].take(pa.array(ends, mask=ends < 0)).fill_null(EMPTY).combine_chunks()
    yield pa.RecordBatch.from_arrays([
        *map(pa.array, (conv_id, depths)), pa.array(parent, mask=last), *map(pa.array, (convs, children, leaves, saved)), shas],
        [x.split()[0] for x in NODES.split(", ")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, with what lies below it.

    ``turns`` has (conv_id, turn, role, text); turns are ordered by ``turn``, nulls first, and then by their
    content's hash, so repeated turns count as often as they come. Null roles and texts count as empty. The
    optional ``conversations`` names (conv_id) further conversations, which may have no turns. Rows without
    conv_id take no part, other columns are ignored, and an empty table gives no nodes.

    Returns a row per node: conv_id, the smallest member; depth; parent_conv_id; n_convs, members; n_children;
    n_leaves, childless nodes at or below it; saved_tokens, over the same nodes the UTF-8 bytes of the last text
    times all members but one; ends_sha256, over the ids of members that end there, in order and joined by commas.

    A text of any length is hashed where it is read. A conversation's hashes, 24 bytes a turn, lie in one row.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    small_batches(turns.sparkSession)
    paths = Staged(_paths(turns, ids.distinct()), "conversation-paths")
    own = Staged(paths.df.drop("e1", "e2").join(_ends(paths.df), "conv_id"), "distinct-conversations")
    paths.drop()

    # Nodes with many different conversations; ``top`` is the deepest of them on a conversation's way.
    steps = own.df.select("conv_id", F.posexplode(F.arrays_zip("k1", "k2")))
    large = Staged(steps.groupBy("col").agg(F.count("*").alias("n")).filter(F.col("n") > GROUP), "large-nodes")
    tops = steps.join(large.df.select("col"), "col").groupBy("conv_id").agg((F.max("pos") + 1).cast("long").alias("top"))
    rows = own.df.join(tops, "conv_id", "left").fillna(0, ["top"])
    way = F.slice(F.arrays_zip("k1", "k2", "sizes"), 1, F.col("top").cast("int")).alias("way")
    rows = Staged(rows.select("*", way), "topped-conversations")
    large.drop()
    own.drop()

    low = rows.df.filter(F.size("k1") > F.col("top")).withColumn("group", F.get("k1", F.col("top").cast("int")))
    nodes = Staged(map_groups(low.select("group", "conv_id", "k1", "sizes", "top", "ended", "ends_sha256"), "group", _peel, NODES, CHUNK), "low-nodes")
    result = nodes.df.filter("parent_conv_id IS NOT NULL")
    entering = nodes.df.filter("parent_conv_id IS NULL").join(rows.df.select("conv_id", "way"), "conv_id")
    ended = rows.df.filter(F.size("k1") == F.col("top"))

    columns = result.columns
    above: DataFrame | None = None
    for depth in range(rows.df.agg(F.max("top")).first()[0] or 0, -1, -1):
        step = F.get("way", F.lit(depth - 1)) if depth else F.lit(None).cast("struct<k1: long, k2: long, sizes: long>")
        below = entering.filter(F.col("depth") == depth + 1)
        if above is not None:
            below = below.unionByName(above)
        below = below.withColumn("step", step)
        here = ended.filter(F.col("top") == depth).withColumn("step", step)
        none = F.lit(0).cast("long")
        parts = below.select("step", "way", "conv_id", "n_convs", none.alias("ended"), F.lit(1).alias("child"), "n_leaves", "saved_tokens",
                             F.lit(None).cast("string").alias("ends_sha256")).unionByName(
            here.select("step", "way", "conv_id", F.col("ended").alias("n_convs"), "ended", F.lit(0).alias("child"), none.alias("n_leaves"),
                        none.alias("saved_tokens"), "ends_sha256"))
        merged = parts.groupBy("step").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved"),
            F.coalesce(F.max("ends_sha256"), F.lit(EMPTY)).alias("ends_sha256"), F.first("way").alias("way"))
        saved = F.col("saved") + (F.col("n_convs") - 1) * F.coalesce("step.sizes", F.lit(0))
        merged = Staged(merged.withColumn("saved_tokens", saved).withColumn("depth", F.lit(depth).cast("long"))
                        .withColumn("parent_conv_id", F.lit(None).cast("long")), "high-nodes").df
        parents = merged.select("step", F.col("conv_id").alias("parent"))
        known = below.join(parents, below.step.eqNullSafe(parents.step)).withColumn("parent_conv_id", F.col("parent"))
        result = result.unionByName(known.select(columns))
        above = merged.select(*columns, "way")
    return result.unionByName(above.select(columns))
