"""Array helpers over the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one array step handles; a longer single text is handled alone.
STEP_BYTES = 1 << 21

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary or string column, and each row's offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def steps(column: pa.Array, limit: int = STEP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of at most ``limit`` bytes: first row, end row, bytes, offsets."""
    raw, ends = flat(column)
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, last, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words(raw: np.ndarray, ends: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes outside ``gaps``, and the words before each row.

    Runs never cross rows. The third array has one entry more than there are rows.
    """
    solid = ~gaps[raw]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    rows = ends[:-1][ends[:-1] < ends[1:]]
    first[rows] = solid[rows]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    tails = ends[1:][ends[:-1] < ends[1:]] - 1
    last[tails] = solid[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, ends)


_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, kept for the next call."""
    held = _powers.get(name)
    if held is None or len(held) < size:
        held = np.full(max(size, STEP_BYTES + 1), base, np.uint64)
        held[0] = 1
        _powers[name] = held = np.cumprod(held)
    return held[:size]


def hash_ranges(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes hash alike wherever they stand."""
    if len(raw) > 2 * STEP_BYTES and len(starts) > 1:
        # In parts, to bound the arrays below; ``starts`` must ascend then.
        out, first = np.empty(len(starts), np.uint64), 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + STEP_BYTES)))
            low, high = starts[first], int(stops[first:last].max())
            out[first:last] = hash_ranges(raw[low:high], starts[first:last] - low, stops[first:last] - low)
            first = last
        return out
    base = 0x5851F42D4C957F2D
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + _ODD) * _power("up", base, len(raw)), out=total[1:])
    back = _power("down", pow(base, -1, 1 << 64), len(raw) + 1)
    return mix((total[stops] - total[starts]) * back[starts] + (stops - starts).astype(np.uint64))
