"""Exact nearest neighbours by inner product, joined by Voronoi cells.

Adding one coordinate turns the largest inner product into the smallest distance: every data vector
is lifted onto a sphere, queries are not. Pivots divide queries and data into cells. The cells'
summaries (count, radius, smallest distances) bound how far a query group's neighbours can be, and
each data vector goes only to the groups whose bound reaches it. Groups are then solved as blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cradle.llm.staging import Staged, small_batches

#: Pivots are drawn from this many of the query vectors.
PIVOT_SAMPLE = 4096
#: Whole-number components must stay below this.
LARGEST = 1 << 31

_MATCH = "query_id long, vec_id long, score long"


def scaled_vectors(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """Whole-number vectors (vec_id, v): floor(scale * x) for every component.

    Vectors that are null or hold a null or non-finite component are left out. A component that doesn't
    fit 32 bits is an error.
    """
    def scaled(x: Column) -> Column:
        value = F.floor(x.cast("double") * scale)
        wide = F.raise_error(F.lit("a vector component is too large for exact scores")).cast("int")
        return F.when((value >= -LARGEST) & (value < LARGEST), value.cast("int")).otherwise(wide)

    fit = F.forall(F.col(embedding), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(F.col(embedding).isNotNull() & F.coalesce(fit, F.lit(False)))
    return kept.select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(F.col(embedding), scaled).alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros."""
    ends = column.offsets.to_numpy()
    out = np.zeros((len(column), width), np.int32)
    sizes = np.diff(ends)
    rows = np.repeat(np.arange(len(column)), sizes)
    out[rows, np.arange(ends[0], ends[-1]) - np.repeat(ends[:-1], sizes)] = column.values.to_numpy()[ends[0]:ends[-1]]
    return out


def _distances(a: np.ndarray, pivots: np.ndarray, lift: np.ndarray | float = 0.0) -> np.ndarray:
    """Distances to pivots, which have 0 as their added coordinate."""
    square = (a * a).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * a @ pivots.T + np.reshape(lift, (-1, 1)) ** 2
    return np.sqrt(np.maximum(square, 0))


def _pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen."""
    chosen = [0]
    near = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(count, len(sample)) and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def nearest(queries: DataFrame, data: DataFrame, k: int, cells: int | None = None, group_rows: int = 2048,
            block_rows: int = 4096) -> DataFrame:
    """The k data vectors with the largest inner product for every query: (query_id, rank, vec_id, score).

    Both tables have (vec_id, v) as ``scaled_vectors`` gives them; shorter vectors count as filled up
    with zeros. Scores are exact whole numbers, an error where one doesn't fit a long; ties go to the smaller id, and a query never finds
    its own id. Fewer candidates give fewer rows; an empty side gives none.
    """
    small_batches(data.sparkSession, 4)
    size = data.agg(F.max(F.size("v")), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    asked = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    if size[0] is None or not asked[0]:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, reach = max(size[0], asked[1], 1), float(size[1])
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE).toArrow()["v"].combine_chunks()
    # As many cells as groups of queries are wanted, within limits.
    cells = cells or min(1024, max(64, asked[0] // group_rows))
    pivots = _pivots(_matrix(sample, width).astype(float), cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_matrix(batch["v"], width).astype(float), pivots)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(far.argmin(1).astype(np.int32)),
                                              pa.array(far.min(1))], ["vec_id", "v", "cell", "far"])

    placed = Staged(queries.mapInArrow(place, "vec_id long, v array<int>, cell int, far double"), "queries").df
    count = len(pivots)
    radius, held = np.zeros(count), np.zeros(count, int)
    for r in placed.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect():
        radius[r.cell], held[r.cell] = r.far, r.n

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k + 1 smallest distances to each pivot; one may belong to the query itself."""
        best = np.full((count, k + 1), np.inf)
        for batch in batches:
            x = _matrix(batch["v"], width).astype(float)
            far = _distances(x, pivots, np.sqrt(np.maximum(reach - (x * x).sum(1), 0)))
            best = np.sort(np.concatenate([best, far.T], 1), 1)[:, :k + 1]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(count, dtype=np.int32), k + 1)),
                                          pa.array(best.ravel())], ["cell", "far"])

    order = Window.partitionBy("cell").orderBy("far")
    near = (data.mapInArrow(summary, "cell int, far double").withColumn("n", F.row_number().over(order))
            .filter(F.col("n") == k + 1).collect())  # one row for each pivot
    # A query lies within its cell's radius of the pivot, so its k neighbours lie within this:
    bound = np.full(count, np.inf)
    for r in near:
        bound[r.cell] = r.far + 2 * radius[r.cell]
    bound = np.where(held > 0, bound * (1 + 1e-9) + 1e-6 + 1e-7 * np.sqrt(reach), -1.0)
    # Neighbouring cells share a group until it has enough queries.
    groups = np.zeros(count, np.int32)
    free, group = set(np.flatnonzero(held).tolist()), 0
    while free:
        seed = min(free)
        rows = 0
        for i in np.argsort(_distances(pivots[seed:seed + 1], pivots)[0], kind="stable").tolist():
            if i in free and (not rows or rows + held[i] <= group_rows):
                groups[i], rows = group, rows + int(held[i])
                free.remove(i)
        group += 1

    def blocks(ids: np.ndarray, x: np.ndarray, group: int) -> Iterator[tuple]:
        for i in range(0, len(ids), block_rows):
            yield group, ids[i:i + block_rows].tobytes(), x[i:i + block_rows].tobytes()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, x = batch["vec_id"].to_numpy(), _matrix(batch["v"], width)
            y = x.astype(float)
            wanted = _distances(y, pivots, np.sqrt(np.maximum(reach - (y * y).sum(1), 0))) <= bound
            out = [b for g in range(group) for take in [wanted[:, (groups == g) & (held > 0)].any(1)]
                   if take.any() for b in blocks(ids[take], x[take], g)]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["group", "ids", "x"]),
                                             pa.schema([("group", pa.int32()), ("ids", pa.binary()), ("x", pa.binary())]))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x, own = batch["vec_id"].to_numpy(), _matrix(batch["v"], width), groups[batch["cell"].to_numpy()]
            out = [b for g in np.unique(own) for b in blocks(ids[own == g], x[own == g], int(g))]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["group", "asked", "q"]),
                                             pa.schema([("group", pa.int32()), ("asked", pa.binary()), ("q", pa.binary())]))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x, asked, q in zip(*(batch[c].to_pylist() for c in ("ids", "x", "asked", "q"))):
                ids, asked = np.frombuffer(ids, np.int64), np.frombuffer(asked, np.int64)
                x, q = (np.frombuffer(a, np.int32).reshape(-1, width) for a in (x, q))
                yield _best(ids, x, asked, q, k)

    found = (placed.mapInArrow(gather, "group int, asked binary, q binary")
             .join(data.mapInArrow(deal, "group int, ids binary, x binary"), "group")
             .mapInArrow(solve, _MATCH))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _best(ids: np.ndarray, x: np.ndarray, asked: np.ndarray, q: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best of a block for each of its queries, in exact whole numbers."""
    exact = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * x.shape[1] < 2 ** 53
    order = np.argsort(ids, kind="stable")  # so that the first of equal scores has the smaller id
    ids, x = ids[order], x[order]
    out = []
    for i in range(0, len(asked), 256):
        part = q[i:i + 256]
        scores = part.astype(float) @ x.T.astype(float)
        if not exact:
            if np.abs(scores).max(initial=0) > 2 ** 63 * (1 - 1e-9):
                raise OverflowError("a score doesn't fit 64 bits")
            # Sums that fit are right even where a part of them has wrapped around.
            scores = part.astype(np.int64) @ x.T.astype(np.int64)
        own = ids[None, :] == asked[i:i + 256, None]
        if len(ids) > k + 1:
            scores = np.where(own, -np.inf if exact else np.iinfo(np.int64).min, scores)
            edge = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
            row, at = np.nonzero((scores >= edge[:, None]) & ~own)
        else:
            row, at = np.nonzero(~own)
        score = scores[row, at].astype(np.int64)
        best = np.lexsort((ids[at], -score, row))
        row, at, score = row[best], at[best], score[best]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < k
        out.append((asked[i:i + 256][row[keep]], ids[at[keep]], score[keep]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])
