import numpy as np
import pytest

from matchframe.ml.prepare import FORECAST_PREDICTORS
from matchframe.ml.studies import FEATURE_SETS
from matchframe.queries import models
from tests.support import exact_models as exact
from tests.support.rows import collect_by_key


def get_odds_matrix(matches):
    return matches[["d_odd", "a_odd", "h_odd"]].clip(lower=0).to_numpy()


def test_walk_forward_backtest_trains_only_on_earlier_seasons(spark, odd_dir):
    matches = exact.model_rows(odd_dir)
    actual = collect_by_key(models.walk_forward_backtest(spark, odd_dir), "season")
    assert sorted(actual) == sorted(set(matches["season"]))[1:]
    for season, row in actual.items():
        train = matches[matches["season"] < season]
        test = matches[matches["season"] == season]
        probabilities = exact.logistic_probabilities(train, test, FORECAST_PREDICTORS)
        is_correct = probabilities.argmax(axis=1) == test["label"]
        net_return = (
            100
            * is_correct
            * get_odds_matrix(test)[np.arange(len(test)), test["label"]]
            - 100
        ).sum()
        expected = (
            season,
            len(train),
            len(test),
            is_correct.mean(),
            exact.log_loss(probabilities, test),
            net_return,
        )
        assert tuple(row) == pytest.approx(expected, rel=1e-4)


def test_ablation_scores_each_feature_set_on_the_same_split(spark, odd_dir):
    train, test = exact.load_train_test_split(odd_dir)
    actual = collect_by_key(models.feature_ablation(spark, odd_dir), "feature_set")
    assert [row.predictors for row in actual.values()] == [37, 35, 32, 3]
    for name, columns in FEATURE_SETS.items():
        probabilities = exact.logistic_probabilities(train, test, columns)
        expected = (
            len(test),
            exact.log_loss(probabilities, test),
            (probabilities.argmax(axis=1) == test["label"]).mean(),
        )
        assert actual[name][2:] == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_value_bets_require_positive_expected_value(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train, test = exact.load_train_test_split(data_dir)
    valid_matches = test[(get_odds_matrix(test) > 1).all(axis=1)]
    expected_payout = exact.logistic_probabilities(
        train, valid_matches, FORECAST_PREDICTORS
    ) * get_odds_matrix(valid_matches)
    pick = np.where(expected_payout.max(axis=1) > 1, expected_payout.argmax(axis=1), -1)
    payout = (
        100
        * (pick == valid_matches["label"])
        * get_odds_matrix(valid_matches)[
            np.arange(len(valid_matches)), valid_matches["label"]
        ]
    )
    actual = exact.to_pandas_sorted_by_id(models.value_bets(spark, data_dir))
    np.testing.assert_allclose(
        actual["best_worth"], expected_payout.max(axis=1), rtol=1e-4
    )
    np.testing.assert_array_equal(actual["pick"].fillna(-1), pick)
    np.testing.assert_allclose(actual["net"], np.where(pick >= 0, payout - 100, 0))
