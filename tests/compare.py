"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import numpy as np
import pandas as pd

TABLES = ("natality", "prediction_requests", "prediction_responses", "birth_outcomes", "explanations",
          "request_log", "metric_log", "deployments", "model_registry")


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows(pdf: pd.DataFrame, columns: list[str], digits: int) -> Counter:
    pdf = pdf[columns]
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm_value(None if (not isinstance(v, (list, tuple, np.ndarray))
                                       and pd.isna(v)) else v, digits) for v in rec)] += 1
    return out


def _split(row: tuple) -> tuple[tuple, tuple]:
    key = tuple(v for v in row if not isinstance(v, float))
    nums = tuple(v for v in row if isinstance(v, float))
    return key, nums


def differences(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6):
    """(rows only in Spark, rows only in DuckDB), compared on Spark's columns.

    Non-float values must be equal; float values must agree within ``rel``
    (relative, with an absolute floor of ``rel``)."""
    columns = list(spark_pdf.columns)
    duck_pdf = duck_pdf.copy()
    for c in columns:
        sample = spark_pdf[c].dropna()
        if len(sample) and type(sample.iloc[0]) is date:
            duck_pdf[c] = pd.to_datetime(duck_pdf[c]).dt.date
    a, b = rows(spark_pdf, columns, 12), rows(duck_pdf, columns, 12)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return only_a, only_b
    pending: dict[tuple, list] = {}
    for row, n in only_b.items():
        key, nums = _split(row)
        pending.setdefault(key, []).extend([(nums, row)] * n)
    left = Counter()
    for row, n in only_a.items():
        key, nums = _split(row)
        for _ in range(n):
            cands = pending.get(key, [])
            hit = next((i for i, (other, _) in enumerate(cands) if len(other) == len(nums)
                        and all(math.isclose(x, y, rel_tol=rel, abs_tol=rel)
                                for x, y in zip(nums, other))), None)
            if hit is None:
                left[row] += 1
            else:
                cands.pop(hit)
    right = Counter()
    for cands in pending.values():
        for _, row in cands:
            right[row] += 1
    return left, right
