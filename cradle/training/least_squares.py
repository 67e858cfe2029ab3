"""Ordinary least squares as the linear reference model.

The normal equations are accumulated in one distributed pass: every task forms X'X
and X'y of its rows in NumPy and emits them as (cell, value) rows, which a Spark
aggregate sums (partially, before the shuffle). Only the p x p system, p being the
design width, reaches the driver, where the minimum-norm solution is taken; collinear
indicators (each feature's indicators sum to the intercept) are handled exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradle.training.encoding import CATEGORICAL, LABEL, NUMERIC


def indicator_levels(train: DataFrame, categorical: Sequence[str] = CATEGORICAL) -> dict[str, list]:
    """Distinct values, as text, of each categorical feature; null is a value too."""
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in categorical)
    rows = (train.selectExpr(f"stack({len(categorical)}, {stacked}) AS (feature, value)")
            .distinct().collect())
    levels: dict[str, list] = {c: [] for c in categorical}
    for r in rows:
        levels[r["feature"]].append(r["value"])
    return {k: sorted(v, key=lambda s: (s is not None, s or "")) for k, v in levels.items()}


def design_columns(levels: dict[str, list],
                   numeric: Sequence[str] = NUMERIC) -> list[tuple[str, object]]:
    cols: list[tuple[str, object]] = [("intercept", None)]
    cols += [(c, None) for c in numeric]
    for name in levels:
        cols += [(name, v) for v in levels[name]]
    return cols


def design_matrix(pdf: pd.DataFrame, levels: dict[str, list],
                  numeric: Sequence[str] = NUMERIC) -> np.ndarray:
    parts = [np.ones((len(pdf), 1))]
    for c in numeric:
        parts.append(pd.to_numeric(pdf[c]).astype("float64").to_numpy()[:, None])
    for name in levels:
        col = pdf[name]
        for v in levels[name]:
            hit = col.isna().to_numpy() if v is None else (col == v).fillna(False).to_numpy()
            parts.append(hit.astype("float64")[:, None])
    return np.hstack(parts)


def normal_equations(train: DataFrame, levels: dict[str, list]) -> tuple[np.ndarray, np.ndarray]:
    """Summed X'X and X'y over the TRAIN rows."""
    p = len(design_columns(levels))
    none = np.zeros((p, p)), np.zeros(p)
    return equations_by(train, levels, F.lit(0)).get(0, none)


def equations_by(rows: DataFrame, levels: dict[str, list], by: Column,
                 numeric: Sequence[str] = NUMERIC) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """X'X and X'y of each group of rows, for a whole-number ``by`` with few values."""
    p = len(design_columns(levels, numeric))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for pdf in batches:
            x = design_matrix(pdf, levels, numeric)
            y = pdf[LABEL].astype("float64").to_numpy()
            group = pdf["__by"].to_numpy()
            for g in np.unique(group).tolist():
                own = x[group == g]
                cells = np.concatenate([(own.T @ own).ravel(), own.T @ y[group == g]])
                sums[g] = sums.get(g, 0) + cells
        for g, cells in sums.items():
            at = np.flatnonzero(cells)
            yield pd.DataFrame({"by": np.full(len(at), g), "cell": at, "value": cells[at]})

    sums = (rows.select(LABEL, *numeric, *[F.col(c).cast("string").alias(c) for c in levels],
                        by.cast("long").alias("__by"))
            .mapInPandas(partial, "by long, cell long, value double")
            .groupBy("by", "cell").agg(F.sum("value").alias("value")).collect())
    flat: dict[int, np.ndarray] = {}
    for r in sums:
        flat.setdefault(r["by"], np.zeros(p * p + p))[r["cell"]] = r["value"]
    return {g: (x[:p * p].reshape(p, p), x[p * p:]) for g, x in flat.items()}


def solve_min_norm(columns: list[tuple[str, object]], gram: np.ndarray,
                   xty: np.ndarray, numeric: Sequence[str] = NUMERIC) -> np.ndarray:
    """Minimum-norm least-squares solution, whatever the number of rows behind it.

    Each category's most frequent level is left out and columns are scaled to length 1, so
    a level with few rows keeps its weight beside columns with billions. What the data
    can't tell apart is then taken out of the solution, which makes its norm minimal.
    """
    size = np.diag(gram)
    names = dict.fromkeys(n for n, _ in columns if n != "intercept" and n not in numeric)
    groups = [[i for i, (n, _) in enumerate(columns) if n == name] for name in names]
    left_out = {max(g, key=lambda i: size[i]) for g in groups}
    kept = np.array([i for i in range(len(columns)) if i not in left_out])
    scale = 1 / np.sqrt(np.where(size[kept] > 0, size[kept], 1.0))
    values, vectors = np.linalg.eigh(gram[np.ix_(kept, kept)] * scale[:, None] * scale)
    sure = values > 1e-12 * values.max(initial=0)
    coef = np.zeros(len(columns))
    coef[kept] = scale * (vectors[:, sure] @ ((vectors[:, sure].T @ (scale * xty[kept])) / values[sure]))
    # Directions that change no prediction: intercept against all levels of a category,
    # and those found above.
    free = np.zeros((len(columns), len(groups) + int((~sure).sum())))
    for k, g in enumerate(groups):
        free[0, k], free[g, k] = 1.0, -1.0
    free[kept, len(groups):] = scale[:, None] * vectors[:, ~sure]
    return coef - free @ np.linalg.lstsq(free, coef, rcond=None)[0]


def fit(train: DataFrame) -> tuple[list[tuple[str, object]], np.ndarray]:
    levels = indicator_levels(train)
    gram, xty = normal_equations(train, levels)
    columns = design_columns(levels)
    return columns, solve_min_norm(columns, gram, xty)


def prediction(columns: list[tuple[str, object]], coef: np.ndarray) -> Column:
    """The fitted model as a Catalyst expression (no Python at scoring time)."""
    out = F.lit(0.0)
    for (name, level), b in zip(columns, coef):
        b = float(b)
        if name == "intercept":
            term = F.lit(b)
        elif level is None and name in NUMERIC:
            term = F.col(name).cast("double") * F.lit(b)
        elif level is None:
            term = F.when(F.col(name).isNull(), F.lit(b)).otherwise(F.lit(0.0))
        else:
            term = F.when(F.col(name) == level, F.lit(b)).otherwise(F.lit(0.0))
        out = out + term
    return out
