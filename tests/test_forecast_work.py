"""Tests that a forecast evaluates the trees only for rows that have not converged."""

import numpy as np

from tillcast.models.ensemble import NODE_TYPES, TreeEnsemble


def test_forecast_skips_prediction_for_converged_rows(monkeypatch):
    nodes = [
        (*node, False, 0.0)
        for node in [(0, 1, "lag", 5.0), (0, 2, None, 10.0), (0, 3, None, 20.0)]
    ]
    model = TreeEnsemble(
        ["lag"], 0.0, dict(zip(NODE_TYPES, zip(*nodes, strict=True), strict=True))
    )
    predict, batch_sizes = model.predict, []
    monkeypatch.setattr(
        model,
        "predict",
        lambda matrix: batch_sizes.append(len(matrix)) or predict(matrix),
    )
    predictions = model.forecast(np.array([[0.0], [20.0], [np.nan]]), 30, {"lag": 1})
    assert predictions.tolist() == [[10] + [20] * 29, [20] * 30, [20] * 30]
    assert sum(batch_sizes) == 6
