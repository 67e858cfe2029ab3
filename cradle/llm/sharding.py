"""Shards of near equal size that keep equal texts together.

Groups of equal texts are ordered by the hash of their text. The smallest capacity that lets a
greedy pass fit all groups into the shards is found by binary search, and the shards are cut there.
A group above the capacity has a shard to itself, so the others still share the rest evenly. The search runs on sums over hash ranges, of which the driver holds a few thousand; only ranges in
which a cut can fall are looked at more closely, until they are single groups.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window, functions as F

from cradle.llm.staging import Staged

FIRST_BITS, MORE_BITS = 12, 6
#: A group is heavy from this part of an even shard on.
HEAVY = 4
SLOT_BUCKETS = 1024


def greedy_cuts(ends: list[int], whole: list[bool], capacity: int, shards: int,
                split: bool) -> list[int] | None:
    """Ends of the shards that a greedy pass fills up to ``capacity``; None if they don't suffice.

    ``ends`` are running sums from 0. A ``whole`` part above the capacity has a shard to itself. With
    ``split``, any other part may be cut anywhere.
    """
    at, cuts = 0, []
    for _ in range(shards):
        limit = at + capacity
        if limit < ends[-1]:
            part = bisect_right(ends, limit) - 1
            limit = limit if split and not whole[part] else ends[part]
            if limit <= at:
                if not whole[part]:
                    return None
                limit = ends[part + 1]
        if limit >= ends[-1]:
            return cuts
        at = limit
        cuts.append(at)
    return None


def least_capacity(ends: list[int], whole: list[bool], shards: int, split: bool, low: int = 1) -> int:
    """Binary search, from ``low`` on, for the smallest capacity with which the greedy pass succeeds."""
    high = max(low, ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, whole, middle, shards, split) is None:
            low = middle + 1
        else:
            high = middle
    return low


def heavy_groups(groups: DataFrame, shards: int) -> tuple[list[int], int]:
    """Keys of the groups that need not fit an even share of the rest, and the bytes of that rest.

    The driver gets at most HEAVY * shards groups for each halving of the rest.
    """
    rest, found = groups.agg(F.sum("bytes")).first()[0] or 0, {}
    while rest:
        new = groups.filter(F.col("bytes") * (HEAVY * shards) > rest).filter(~F.col("key").isin(list(found))).collect()
        if not new:
            break
        found |= {r.key: r.bytes for r in new}
        rest -= sum(r.bytes for r in new)
    return sorted(found), rest


def _parts(groups: DataFrame, bits: int, inside: list[tuple[int, int]] | None, heavy: list[int]) -> list[tuple]:
    """First key, last key and bytes of each hash range that holds groups, in key order.

    Heavy groups are parts of their own and divide the ranges that they lie in.
    """
    if inside is not None:
        where = F.lit(False)
        for low, high in inside:
            where |= F.col("key").between(low, high)
        groups = groups.filter(where)
    near = F.lit(0)
    if heavy:
        keys = F.array(*map(F.lit, heavy))
        near = F.size(F.filter(keys, lambda k: k <= F.col("key"))) + F.size(F.filter(keys, lambda k: k < F.col("key")))
    rows = (groups.groupBy(F.shiftright("key", 64 - bits).alias("range"), near.alias("near"))
            .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("bytes").alias("bytes")).collect())
    return sorted((r.low, r.high, r.bytes) for r in rows)


def find_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First key of every shard but the first, for groups (key, bytes) with distinct keys."""
    heavy, rest = heavy_groups(groups, shards)
    low = max(1, -(-rest // shards))
    bits, parts = FIRST_BITS, _parts(groups, FIRST_BITS, None, heavy)
    while parts:
        ends = [0, *accumulate(p[2] for p in parts)]
        whole = [p[0] == p[1] for p in parts]
        least = least_capacity(ends, whole, shards, True, low)
        most = least_capacity(ends, whole, shards, False, low)
        cuts = greedy_cuts(ends, whole, most, shards, False)
        near = sorted({i for a, b in zip(greedy_cuts(ends, whole, least, shards, True), [*cuts, *[ends[-1]] * shards])
                       for i in range(bisect_right(ends, min(a, b)) - 1, min(bisect_right(ends, max(a, b)), len(parts)))
                       if not whole[i]})
        if not near:
            return [parts[bisect_right(ends, c) - 1][0] for c in cuts]
        spans: list[list[int]] = []
        for i in near:
            if spans and spans[-1][1] == i - 1:
                spans[-1][1] = i
            else:
                spans.append([i, i])
        bits = min(64, bits + MORE_BITS)
        finer = _parts(groups, bits, [(parts[a][0], parts[b][1]) for a, b in spans], heavy)
        parts = sorted([p for i, p in enumerate(parts) if i not in set(near)] + finer)
    return []


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document a shard and a slot: (doc_id, size, text_crc32, shard, slot).

    Size is the text's bytes plus 1. The largest shard is as small as any cut of the ordered groups
    allows, and so are the others beside groups that fill a shard. A text of any length is only measured and hashed. Null texts form one group, of size 1 each, and empty texts another; repeated ids get slots of their own. An
    empty table gives an empty result. Slots count from 0 within a shard without gaps; they are
    numbered in parts, so that neither a shard nor a large group of copies meets in one task.
    """
    raw = F.col(text).cast("binary")
    rows = Staged(docs.select(
        F.col(doc_id).alias("doc_id"), (F.coalesce(F.octet_length(raw), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(raw, F.lit(b""))).alias("text_crc32"),
        F.when(raw.isNull(), F.lit(0)).otherwise(F.xxhash64(raw)).cast("long").alias("key"),
        F.pmod(F.xxhash64(F.col(doc_id)), F.lit(SLOT_BUCKETS)).cast("int").alias("bucket")), "sizes").df
    groups = Staged(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "groups")
    cuts = find_cuts(groups.df, shards)
    groups.drop()
    shard = F.lit(0)
    for cut in cuts:
        shard += (F.col("key") >= F.lit(cut)).cast("int")
    rows = rows.withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
              .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "key"))
    # One row for each shard and bucket, whatever the number of documents.
    return (rows.withColumn("place", place).join(F.broadcast(firsts), ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot")))
