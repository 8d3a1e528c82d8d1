"""Test that models trained on the same rows share computation and that large datasets converge in fewer passes."""

import numpy as np

from matchframe.ml import linear, newton
from matchframe.ml.dataset import Block, Dataset


def test_batched_derivatives_share_loss_evaluations_and_match_individual_results():
    rng, calls = np.random.default_rng(0), []
    block = Block(np.arange(200) % 2, rng.integers(0, 3, 200), rng.random((4, 200)))
    view = newton.View((0,), (0, 1, 2, 3), (0.0,) * 4, (1.0,) * 4)
    loss = linear._LOG_LOSS._replace(
        measure=lambda *args: calls.append(1) or linear._LOG_LOSS.measure(*args)
    )
    initial_coefficients = [np.zeros((2, 5))] * 5 + [rng.normal(size=(2, 5))]
    points = [
        (loss, rng.random(3), coefficients) for coefficients in initial_coefficients
    ]
    batched = dict(newton._derivatives(block, [view] * len(points), points))
    assert len(calls) == 2
    for i, point in enumerate(points):
        ((_, individual),) = newton._derivatives(block, [view], [point])
        np.testing.assert_allclose(batched[i], individual, rtol=1e-12)


def test_large_dataset_converges_to_same_fit_in_fewer_passes(
    spark, limit_tasks, monkeypatch
):
    label_expr = "int(x + pmod(hash(id, 1), 60) > 50) + int(y + pmod(hash(id, 2), 60) > 70) AS label"
    with Dataset(
        spark.range(40_000).selectExpr(
            "id % 80 AS x", "pmod(hash(id), 70) AS y", label_expr
        ),
        ["x", "y"],
    ) as dataset:
        passes, original_total = [], dataset.total
        monkeypatch.setattr(
            dataset,
            "total",
            lambda measure: passes.append(1) or original_total(measure),
        )
        expected = linear.LogisticRegression().fit(dataset, dataset.columns)
        cold_start_passes = len(passes)
        limit_tasks(39_000)
        actual = linear.LogisticRegression().fit(dataset, dataset.columns)
    assert len(passes) - cold_start_passes <= cold_start_passes - 2
    np.testing.assert_allclose(actual.coefficients, expected.coefficients, atol=1e-6)


def test_models_with_nested_feature_sets_share_second_moments(monkeypatch):
    rng = np.random.default_rng(0)
    calls = []
    original_second_moments = newton._second_moments
    block = Block(np.zeros(200), rng.integers(0, 3, 200), rng.random((4, 200)))
    feature_sets = [(3, 1), (0, 1, 2, 3), (0, 2, 3), (2,)]
    views = [
        newton.View(
            None,
            features,
            tuple(i / 9 for i in features),
            tuple(i + 1.0 for i in features),
        )
        for features in feature_sets
    ]
    points = [
        (linear._LOG_LOSS, rng.random(3), rng.normal(size=(2, len(features) + 1)))
        for features in feature_sets
    ]
    individual = [
        next(newton._derivatives(block, [view], [point]))[1]
        for view, point in zip(views, points, strict=True)
    ]
    monkeypatch.setattr(
        newton,
        "_second_moments",
        lambda *args: calls.append(1) or original_second_moments(*args),
    )
    batched = dict(newton._derivatives(block, views, points))
    assert len(calls) == 1
    for i, expected in enumerate(individual):
        np.testing.assert_allclose(batched[i], expected, rtol=1e-10)
    np.testing.assert_allclose(
        dict(newton._derivatives(block, views, points, known={0}))[0],
        individual[0][:7],
        rtol=1e-10,
    )
