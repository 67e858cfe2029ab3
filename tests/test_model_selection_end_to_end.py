"""Training and selection end to end on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from cradle.operators import evaluate as ev
from cradle.plans import evaluation
from cradle.plans.preparation import prepared_rows


def test_metrics_agree_with_regression_evaluator(spark, sf001):
    scored = evaluation.scored_rows(spark, sf001).where("data_split = 'TEST'")
    ours = ev.regression_metrics(scored).first()
    for metric, col in [("mae", "mean_absolute_error"), ("mse", "mean_squared_error"),
                        ("rmse", "root_mean_squared_error"), ("r2", "r2_score")]:
        theirs = RegressionEvaluator(labelCol="weight_pounds", predictionCol="prediction",
                                     metricName=metric).evaluate(scored)
        assert ours[col] == pytest.approx(theirs, rel=1e-9)
