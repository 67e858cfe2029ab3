"""A weighted sum of several model families, with weights from predictions on rows a member hasn't seen."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cradle.training.auto import SparkModel, estimator, feature_stages
from cradle.training.encoding import FEATURES, LABEL
from cradle.training.merging import PAIRS, WEIGHT, merged

MEMBERS = {
    "linear": {"regParam": 0.001},
    "random_forest": {"numTrees": 20, "maxDepth": 5},
    "gradient_boosted_trees": {"maxIter": 20, "maxDepth": 3, "stepSize": 0.2},
}


@dataclass
class Stack:
    """``model`` adds the weighted sum as ``prediction``; its pipeline also leaves one column per member."""

    model: SparkModel
    weights: dict[str, float]
    fold_rmse: dict[str, float]


def member_column(family: str) -> str:
    return f"by_{family}"


def _fit_members(rows: DataFrame, seed: int) -> list:
    """Fitted stages: shared features, then one regressor per family."""
    features = Pipeline(stages=feature_stages()).fit(rows)
    encoded = features.transform(rows).select(LABEL, WEIGHT, "features").persist()
    try:
        return [*features.stages, *[estimator(f, s, seed).setPredictionCol(member_column(f)).fit(encoded)
                                    for f, s in MEMBERS.items()]]
    finally:
        encoded.unpersist()


def non_negative_weights(products: np.ndarray, with_label: np.ndarray) -> np.ndarray:
    """Weights of 0 or more with the least squared error, from sums of products.

    The best weights are the free solution for those members that they don't leave out, so trying
    every choice of members finds them.
    """
    best, least = np.zeros(len(with_label)), 0.0
    for size in range(1, len(with_label) + 1):
        for chosen in map(list, combinations(range(len(with_label)), size)):
            w = np.zeros(len(with_label))
            w[chosen] = np.linalg.lstsq(products[np.ix_(chosen, chosen)], with_label[chosen], rcond=None)[0]
            error = w @ products @ w - 2 * w @ with_label
            if (w >= 0).all() and error < least:
                best, least = w, error
    return best


def fit(train: DataFrame, folds: int = 5, seed: int = 11, parallelism: int = 4) -> Stack:
    """Fit the stack on ``train``, whose rows with equal ``record_id`` share a fold.

    Records with equal features and fold are merged once, for all fits. Only sums of products reach
    the driver. Needs records in at least two folds.
    """
    fold = F.pmod(F.xxhash64(F.col("record_id").cast("string"), F.lit(seed)), F.lit(folds))
    train = merged(train.select(LABEL, *FEATURES, fold.alias("fold")), "fold", pairs=max(1, PAIRS // folds)).persist()
    try:
        present = sorted(r.fold for r in train.select("fold").distinct().collect())
        if len(present) < 2:
            raise ValueError("the rows lie in fewer than two folds")
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            whole = pool.submit(_fit_members, train, seed)
            others = list(pool.map(lambda k: _fit_members(train.where(F.col("fold") != k), seed), present))
            whole = whole.result()
        columns = [member_column(f) for f in MEMBERS]
        unseen = reduce(DataFrame.unionByName, [
            PipelineModel(stages).transform(train.where(F.col("fold") == k)).select(LABEL, WEIGHT, *columns) for k, stages in zip(present, others)])
        names = [*columns, LABEL]
        sums = unseen.agg(F.sum(WEIGHT), *[F.sum(F.col(WEIGHT) * F.col(a) * F.col(b)) for a in names for b in names]).first()
    finally:
        train.unpersist()
    n, products = sums[0], np.array(sums[1:], float).reshape(len(names), len(names))
    weights = non_negative_weights(products[:-1, :-1], products[:-1, -1])

    def rmse(w: np.ndarray) -> float:
        error = np.append(w, -1.0)
        return float(np.sqrt(max(0.0, error @ products @ error) / n))

    total = " + ".join(f"{w!r}D * `{c}`" for w, c in zip(weights.tolist(), columns))
    added = SQLTransformer(statement=f"SELECT *, {total} AS prediction FROM __THIS__")
    errors = {f: rmse(unit) for f, unit in zip(MEMBERS, np.eye(len(MEMBERS)))}
    return Stack(SparkModel(PipelineModel([*whole, added])), dict(zip(MEMBERS, weights.tolist())),
                 {**errors, "stack": rmse(weights)})
