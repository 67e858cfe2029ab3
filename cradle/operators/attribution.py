"""Feature attributions against a baseline taken from TRAIN rows.

The baseline is computed once, in one aggregate pass over TRAIN rows (medians of the
numeric features, modes of the categorical ones); it is a handful of scalars, which
then enter the scoring plan as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ("mother_age", "gestation_weeks")
CATEGORICAL = ("is_male", "plurality_category", "cigarette_use_str", "alcohol_use_str")
# Request feature names of the explanation output, in report order.
OUTPUT_NAMES = {"is_male": "is_male", "mother_age": "mother_age",
                "plurality_category": "plurality", "gestation_weeks": "gestation_weeks",
                "cigarette_use_str": "cigarette_use", "alcohol_use_str": "alcohol_use"}


def baseline_values(train: DataFrame, numeric: Sequence[str] = NUMERIC,
                    categorical: Sequence[str] = CATEGORICAL) -> dict[str, object]:
    """Median of each numeric feature (mean of the two middle values) and most
    frequent non-null value of each categorical one, ties to the smallest value."""
    # One pass, since the rows may be costly to make.
    return train.agg(*[F.median(c).alias(c) for c in numeric],
                     *[F.mode(F.col(c).cast("string"), True).alias(c) for c in categorical]).first().asDict()


def additive_contributions(df: DataFrame, terms: dict, baseline: dict[str, object],
                           intercept: float, keep: Sequence[str] = ("request_id",),
                           names: dict[str, str] = OUTPUT_NAMES) -> DataFrame:
    """Exact Shapley values of an additive model: each feature's term at the row's
    value minus its term at the baseline value."""
    cols = []
    base_out = F.lit(float(intercept))
    for feature, term in terms.items():
        at_base = term(F.lit(baseline.get(feature)))
        base_out = base_out + at_base
        cols.append((term(F.col(feature)) - at_base).alias(f"c_{names[feature]}"))
    contribs = df.select(*keep, base_out.alias("baseline_output"), *cols)
    total = None
    for f in terms:
        c = F.col(f"c_{names[f]}")
        total = c if total is None else total + c
    return contribs.select(*keep, "baseline_output",
                           (F.col("baseline_output") + total).alias("prediction"),
                           *[f"c_{names[f]}" for f in terms])


def exact_weights(n: int) -> dict[int, list[float]]:
    """Shapley coefficients: phi_i = sum over coalitions S of v(S) * coef_i(S)."""
    from math import factorial

    w = [factorial(s) * factorial(n - s - 1) / factorial(n) for s in range(n)]
    out = {}
    for mask in range(1 << n):
        size = bin(mask).count("1")
        out[mask] = [w[size - 1] if mask >> i & 1 else -w[size] if size < n else 0.0
                     for i in range(n)]
    return out


def permutation_weights(n: int, paths: int = 10, seed: int = 17) -> dict[int, list[float]]:
    """Coefficients of sampled Shapley values over ``paths`` seeded feature orderings:
    each ordering credits every feature with its marginal gain when added."""
    import random

    rng = random.Random(seed)
    out: dict[int, list[float]] = {0: [0.0] * n, (1 << n) - 1: [0.0] * n}
    for _ in range(paths):
        order = list(range(n))
        rng.shuffle(order)
        before = 0
        for i in order:
            after = before | (1 << i)
            out.setdefault(after, [0.0] * n)[i] += 1.0 / paths
            out.setdefault(before, [0.0] * n)[i] -= 1.0 / paths
            before = after
    return out


def coalition_attributions(rows: DataFrame, features: Sequence[str],
                           baseline: dict[str, object], predict,
                           weights: dict[int, list[float]],
                           names: dict[str, str] = OUTPUT_NAMES) -> DataFrame:
    """Attributions of any model from its predictions on coalition rows.

    Distinct feature tuples are expanded to one row per coalition (features outside
    the coalition set to their baseline), scored in one pass with ``predict`` (a
    function adding ``prediction``), and reduced per tuple with the coalition
    coefficients. The expansion is a bounded explode (2^n rows at most per tuple),
    and only distinct tuples are scored. Returns the tuple columns, baseline_output,
    prediction and one ``c_<feature>`` column per feature.
    """
    n = len(features)
    full = (1 << n) - 1
    tuples = rows.select(*features).distinct()
    keyed = tuples.select(*[F.col(f).alias(f"__k_{f}") for f in features], *features)
    table = F.array(*[F.struct(F.lit(m).alias("mask"),
                               F.array(*[F.lit(float(c)) for c in coefs]).alias("coef"))
                      for m, coefs in sorted(weights.items())])
    expanded = keyed.select(*[f"__k_{f}" for f in features], *features,
                            F.inline(table))
    types = dict(rows.dtypes)
    hybrid = expanded.select(
        *[f"__k_{f}" for f in features], "mask", "coef",
        *[F.when((F.col("mask").bitwiseAND(1 << i)) != 0, F.col(f))
          .otherwise(F.lit(baseline.get(f)).cast(types[f])).alias(f)
          for i, f in enumerate(features)])
    scored = predict(hybrid)
    v = F.col("prediction")
    agg = scored.groupBy(*[f"__k_{f}" for f in features]).agg(
        F.max(F.when(F.col("mask") == 0, v)).alias("baseline_output"),
        F.max(F.when(F.col("mask") == full, v)).alias("prediction"),
        *[F.sum(v * F.col("coef")[i]).alias(f"c_{names[f]}") for i, f in enumerate(features)])
    return agg.select(*[F.col(f"__k_{f}").alias(f) for f in features], "baseline_output",
                      "prediction", *[f"c_{names[f]}" for f in features])


def attribute_rows(rows: DataFrame, features: Sequence[str], baseline: dict[str, object],
                   predict, weights: dict[int, list[float]],
                   keep: Sequence[str] = ("request_id",),
                   names: dict[str, str] = OUTPUT_NAMES) -> DataFrame:
    """Per-row attributions: tuple attributions joined back on the feature values
    (null-safe), so equal tuples get equal rows."""
    per_tuple = coalition_attributions(rows, features, baseline, predict, weights, names)
    cond = None
    for f in features:
        c = rows[f].eqNullSafe(per_tuple[f])
        cond = c if cond is None else cond & c
    joined = rows.select(*keep, *features).join(per_tuple, cond, "inner")
    return joined.select(*[rows[k] for k in keep], "baseline_output", "prediction",
                         *[f"c_{names[f]}" for f in features])
