"""The stack's weights, its errors against its members', and the saved model."""

from __future__ import annotations

import numpy as np
from cradle.plans.preparation import prepared_rows
from cradle.training.stacking import non_negative_weights


def test_weights_are_the_best_non_negative_ones():
    """Made-up predictions; one member is worse than useless."""
    rng = np.random.default_rng(3)
    y = rng.normal(7, 1, 500)
    p = np.stack([y + rng.normal(0, 0.5, 500), y + rng.normal(0.2, 0.7, 500), 14 - y], axis=1)
    w = non_negative_weights(p.T @ p, p.T @ y)
    error = lambda w: ((p @ w - y) ** 2).sum()
    assert (w >= 0).all()
    for _ in range(3000):
        assert error(w) <= error(np.maximum(0, w + rng.normal(0, 0.05, 3))) + 1e-9
