"""FarmHash Fingerprint64 (the ``farmhashna`` 64-bit hash), vectorised with NumPy.

Spark SQL has no FarmHash, yet the data split must reproduce the warehouse's
``FARM_FINGERPRINT`` so that a record lands in the same split everywhere. The hash
runs inside an Arrow-batched pandas UDF: each batch is deduplicated first (split keys
repeat heavily), the distinct keys are grouped by byte length and every length group
is hashed with whole-array uint64 arithmetic, so no Python loop runs per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# The three 64-bit multipliers of FarmHash / CityHash.
K0 = np.uint64(0xC3A5C85C97CB3127)
K1 = np.uint64(0xB492B66FBE98F273)
K2 = np.uint64(0x9AE16A3B2F90404F)

_U = np.uint64


def _rot(v, shift: int):
    return (v >> _U(shift)) | (v << _U(64 - shift))


def _shift_mix(v):
    return v ^ (v >> _U(47))


def _hash16(u, v, mul):
    a = (u ^ v) * mul
    a = a ^ (a >> _U(47))
    b = (v ^ a) * mul
    b = b ^ (b >> _U(47))
    return b * mul


def _fetch64(m: np.ndarray, offset: int):
    return np.ascontiguousarray(m[:, offset:offset + 8]).view("<u8")[:, 0]


def _fetch32(m: np.ndarray, offset: int):
    return np.ascontiguousarray(m[:, offset:offset + 4]).view("<u4")[:, 0].astype(np.uint64)


def _len0to16(m: np.ndarray, n: int):
    rows = m.shape[0]
    if n >= 8:
        mul = K2 + _U(n * 2)
        a = _fetch64(m, 0) + K2
        b = _fetch64(m, n - 8)
        c = _rot(b, 37) * mul + a
        d = (_rot(a, 25) + b) * mul
        return _hash16(c, d, mul)
    if n >= 4:
        mul = K2 + _U(n * 2)
        a = _fetch32(m, 0)
        return _hash16(_U(n) + (a << _U(3)), _fetch32(m, n - 4), mul)
    if n > 0:
        a = m[:, 0].astype(np.uint64)
        b = m[:, n >> 1].astype(np.uint64)
        c = m[:, n - 1].astype(np.uint64)
        y = a + (b << _U(8))
        z = _U(n) + (c << _U(2))
        return _shift_mix((y * K2) ^ (z * K0)) * K2
    return np.full(rows, K2, dtype=np.uint64)


def _len17to32(m: np.ndarray, n: int):
    mul = K2 + _U(n * 2)
    a = _fetch64(m, 0) * K1
    b = _fetch64(m, 8)
    c = _fetch64(m, n - 8) * mul
    d = _fetch64(m, n - 16) * K2
    return _hash16(_rot(a + b, 43) + _rot(c, 30) + d, a + _rot(b + K2, 18) + c, mul)


def _len33to64(m: np.ndarray, n: int):
    mul = K2 + _U(n * 2)
    a = _fetch64(m, 0) * K2
    b = _fetch64(m, 8)
    c = _fetch64(m, n - 8) * mul
    d = _fetch64(m, n - 16) * K2
    y = _rot(a + b, 43) + _rot(c, 30) + d
    z = _hash16(y, a + _rot(b + K2, 18) + c, mul)
    e = _fetch64(m, 16) * mul
    f = _fetch64(m, 24)
    g = (y + _fetch64(m, n - 32)) * mul
    h = (z + _fetch64(m, n - 24)) * mul
    return _hash16(_rot(e + f, 43) + _rot(g, 30) + h, e + _rot(f + a, 18) + g, mul)


def _weak32(m: np.ndarray, offset: int, a, b):
    w = _fetch64(m, offset)
    x = _fetch64(m, offset + 8)
    y = _fetch64(m, offset + 16)
    z = _fetch64(m, offset + 24)
    a = a + w
    b = _rot(b + a + z, 21)
    c = a
    a = a + x
    a = a + y
    b = b + _rot(a, 44)
    return a + z, b + c


def _len65plus(m: np.ndarray, n: int):
    rows = m.shape[0]
    seed = _U(81)
    x = np.full(rows, seed, dtype=np.uint64)
    y = np.full(rows, seed * K1 + _U(113), dtype=np.uint64)
    z = _shift_mix(y * K2 + _U(113)) * K2
    v0 = np.zeros(rows, dtype=np.uint64)
    v1 = np.zeros(rows, dtype=np.uint64)
    w0 = np.zeros(rows, dtype=np.uint64)
    w1 = np.zeros(rows, dtype=np.uint64)
    x = x * K2 + _fetch64(m, 0)
    end = ((n - 1) // 64) * 64
    last64 = end + ((n - 1) & 63) - 63
    s = 0
    while True:
        x = _rot(x + y + v0 + _fetch64(m, s + 8), 37) * K1
        y = _rot(y + v1 + _fetch64(m, s + 48), 42) * K1
        x = x ^ w1
        y = y + v0 + _fetch64(m, s + 40)
        z = _rot(z + w0, 33) * K1
        v0, v1 = _weak32(m, s, v1 * K1, x + w0)
        w0, w1 = _weak32(m, s + 32, z + w1, y + _fetch64(m, s + 16))
        x, z = z, x
        s += 64
        if s == end:
            break
    mul = K1 + ((z & _U(0xFF)) << _U(1))
    s = last64
    w0 = w0 + _U((n - 1) & 63)
    v0 = v0 + w0
    w0 = w0 + v0
    x = _rot(x + y + v0 + _fetch64(m, s + 8), 37) * mul
    y = _rot(y + v1 + _fetch64(m, s + 48), 42) * mul
    x = x ^ (w1 * _U(9))
    y = y + v0 * _U(9) + _fetch64(m, s + 40)
    z = _rot(z + w0, 33) * mul
    v0, v1 = _weak32(m, s, v1 * mul, x + w0)
    w0, w1 = _weak32(m, s + 32, z + w1, y + _fetch64(m, s + 16))
    x, z = z, x
    return _hash16(
        _hash16(v0, w0, mul) + _shift_mix(y) * K0 + z,
        _hash16(v1, w1, mul) + x,
        mul,
    )


def _hash_same_length(m: np.ndarray, n: int):
    if n <= 16:
        return _len0to16(m, n)
    if n <= 32:
        return _len17to32(m, n)
    if n <= 64:
        return _len33to64(m, n)
    return _len65plus(m, n)


def fingerprint64_bytes(values: list[bytes]) -> np.ndarray:
    """Signed Fingerprint64 of each byte string, as an int64 array."""
    out = np.zeros(len(values), dtype=np.uint64)
    if not values:
        return out.view(np.int64)
    lengths = np.fromiter((len(v) for v in values), dtype=np.int64, count=len(values))
    with np.errstate(over="ignore"):
        for n in np.unique(lengths):
            idx = np.flatnonzero(lengths == n)
            n = int(n)
            if n:
                buf = b"".join(values[i] for i in idx)
                m = np.frombuffer(buf, dtype=np.uint8).reshape(len(idx), n)
            else:
                m = np.zeros((len(idx), 0), dtype=np.uint8)
            out[idx] = _hash_same_length(m, n)
    return out.view(np.int64)


def fingerprint64_series(keys: pd.Series) -> pd.Series:
    """Fingerprint64 of the UTF-8 bytes of each string; null stays null."""
    codes, uniques = pd.factorize(keys, use_na_sentinel=True)
    hashed = fingerprint64_bytes([str(u).encode("utf-8") for u in uniques])
    result = np.zeros(len(codes), dtype=np.int64)
    present = codes >= 0
    result[present] = hashed[codes[present]]
    return pd.Series(pd.arrays.IntegerArray(result, ~present), index=keys.index)


@F.pandas_udf(LongType())
def _fingerprint64_udf(keys: pd.Series) -> pd.Series:
    return fingerprint64_series(keys)


def fingerprint64(col: Column | str) -> Column:
    """Column of FarmHash Fingerprint64 values (signed bigint) of a string column."""
    return _fingerprint64_udf(F.col(col) if isinstance(col, str) else col)
