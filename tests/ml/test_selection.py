from itertools import pairwise

import numpy as np
import pytest

from matchframe.ml.prepare import FORECAST_PREDICTORS, PREDICTORS
from matchframe.queries import models
from tests.support import exact_models as exact
from tests.support.rows import collect_by_key


def compute_feature_importance(train, columns):
    return dict(
        zip(
            columns,
            (exact.logistic_weights(train, columns)[:-1] ** 2).sum(axis=1),
            strict=True,
        )
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_rfe_always_drops_least_important_feature(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train, _ = exact.load_train_test_split(data_dir)
    actual = models.rfe_select(spark, data_dir).collect()
    assert [(row.position, row.feature) for row in actual] == list(
        enumerate(PREDICTORS, start=1)
    )
    assert sorted(row.ranking for row in actual) == [1] * 15 + list(range(2, 24))
    for dropped in (row for row in actual if not row.selected):
        importances = compute_feature_importance(
            train, [row.feature for row in actual if row.ranking <= dropped.ranking]
        )
        assert importances[dropped.feature] <= min(importances.values()) + 1e-5


def test_rfe_sweep_matches_independent_runs(spark, small_dir):
    train, _ = exact.load_train_test_split(small_dir)
    actual = collect_by_key(models.rfe_sweep(spark, small_dir), "n_features")
    assert [(size, row.kept) for size, row in actual.items()] == [
        (size, min(size, 37)) for size in range(5, 40)
    ]
    assert all(
        set(smaller.features) <= set(larger.features)
        for smaller, larger in pairwise(actual.values())
    )
    for size in (5, 12, 20, 39):
        selected = list(PREDICTORS)
        while len(selected) > size:
            least_important = sorted(
                selected, key=compute_feature_importance(train, selected).get
            )[: min(5, len(selected) - size)]
            selected = [name for name in selected if name not in least_important]
        assert actual[size].features == selected
        assert actual[size].mean_accuracy == pytest.approx(
            exact.mean_accuracy(train, 5, exact.logistic_picks, selected)
        )


def test_grid_search_matches_independent_fits_and_flags_first_best_result(
    spark, odd_dir
):
    train, _ = exact.load_train_test_split(odd_dir)
    selected = [
        row.feature
        for row in models.rfe_select(spark, odd_dir).collect()
        if row.selected
    ]
    actual = collect_by_key(
        models.grid_search(spark, odd_dir), "c", "fit_intercept", "class_weight"
    )
    assert len(actual) == 28
    for (c, fit_intercept, class_weight), row in actual.items():
        params = {"c": c, "fit_intercept": fit_intercept, "class_weight": class_weight}
        expected = exact.mean_accuracy(
            train, 3, exact.logistic_picks, selected, **params
        )
        assert row.mean_accuracy == pytest.approx(expected)
    best = max(
        actual.values(),
        key=lambda row: (
            row.mean_accuracy,
            -row.c,
            row.class_weight,
            row.fit_intercept,
        ),
    )
    assert [row for row in actual.values() if row.best] == [best]


def test_model_comparison_scores_match_reference(spark, small_dir):
    train, _ = exact.load_train_test_split(small_dir)
    actual = collect_by_key(models.compare_models(spark, small_dir), "model", "fold")
    assert len(actual) == 20
    assert [actual["forest", fold].fold_rows for fold in range(5)] == [
        len(validation) for _, validation in exact.split_folds(train, 5)
    ]
    forest_accuracies = [actual["forest", fold].accuracy for fold in range(5)]
    assert actual["forest", 0][-2:] == pytest.approx(
        (np.mean(forest_accuracies), np.std(forest_accuracies))
    )
    mean_accuracies = {model: row.mean_accuracy for (model, _), row in actual.items()}
    assert mean_accuracies["logistic"] == pytest.approx(
        exact.mean_accuracy(train, 5, exact.logistic_picks, PREDICTORS)
    )
    assert mean_accuracies["knn"] == pytest.approx(
        exact.mean_accuracy(train, 5, exact.knn_picks, PREDICTORS, 20)
    )
    assert mean_accuracies["svm"] == pytest.approx(
        exact.mean_accuracy(train, 5, exact.svm_picks, PREDICTORS), abs=0.01
    )


def test_cross_validation_matches_reference_on_edge_case_rows(spark, odd_dir):
    expected = exact.mean_accuracy(
        exact.load_train_test_split(odd_dir)[0],
        5,
        exact.logistic_picks,
        FORECAST_PREDICTORS,
    )
    assert models.cross_validate(spark, odd_dir).first().mean_accuracy == pytest.approx(
        expected
    )
