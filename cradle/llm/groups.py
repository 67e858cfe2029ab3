"""Array work on many complete key groups at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows that are collected before the complete groups among them are worked on.
CHUNK_ROWS = 20_000


def map_groups(df: DataFrame, key: str, work: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]],
               schema: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Call ``work`` with rows sorted by a non-null long key and the first row of every group.

    Groups arrive whole, many at a time, so the caller must bound their size.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if rows >= chunk_rows and batch[key][0] != held[-1][key][held[-1].num_rows - 1]:
                yield from call(pa.Table.from_batches(held))
                held, rows = [], 0
            keys = batch[key].to_numpy()
            if rows + len(keys) >= chunk_rows and keys[0] != keys[-1]:
                cut = int(np.searchsorted(keys, keys[-1]))
                yield from call(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                batch, held, rows = batch.slice(cut), [], 0
            held.append(batch)
            rows += batch.num_rows
        if held:
            yield from call(pa.Table.from_batches(held))

    def call(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = table[key].to_numpy()
        return work(table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1]))

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(chunks, schema)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers start, start + 1, ... of ranges with these sizes, one range after the other."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(before[-1]) + np.repeat(starts - before[:-1], sizes)


def pairs(firsts: np.ndarray, rows: int, limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within a group, about ``limit`` at a time."""
    ends = np.repeat(np.append(firsts[1:], rows), np.diff(np.append(firsts, rows)))
    partners = ends - np.arange(rows) - 1
    before = np.concatenate([[0], np.cumsum(partners)])
    at = 0
    while at < rows:
        last = max(at + 1, int(np.searchsorted(before, before[at] + limit, "right")) - 1)
        own = np.arange(at, last)
        if before[last] > before[at]:
            yield np.repeat(own, partners[at:last]), ragged(own + 1, partners[at:last])
        at = last
