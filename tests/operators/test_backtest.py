import numpy as np
import pytest

from matchframe.operators import backtest, evaluation, quality
from matchframe.queries import betting
from matchframe.queries.inputs import load_forecasts
from matchframe.runtime import small_table
from tests.support.compare import run_sql
from tests.support.rows import collect_by_key, frame, make_match, collect_sorted_tuples

PICKS_SCHEMA = "model string, label bigint, prediction bigint, h_odd double, d_odd double, a_odd double"


@pytest.fixture(scope="module")
def five_bets(spark):
    bets = [
        (2, 2, 1.80, 3.40, 4.50),
        (0, 0, 2.50, 3.10, 2.90),
        (1, 1, 3.60, 3.30, 2.05),
        (1, 2, 4.00, 3.50, 1.90),
        (0, 2, 1.70, 3.60, 5.00),
    ]
    return small_table(spark, [("tipster", *bet) for bet in bets], PICKS_SCHEMA)


@pytest.mark.parametrize(
    "compat, net_return, return_pct", [(False, 195, 39), (True, 300, 60)]
)
def test_returns_match_hand_computed_values(five_bets, compat, net_return, return_pct):
    summary_df = backtest.backtest_summary(
        backtest.bet_payouts(five_bets, compat=compat)
    )
    assert collect_sorted_tuples(summary_df) == [
        ("tipster", 5, 3, 500, net_return, return_pct)
    ]


def test_stake_scales_amounts_but_not_percentages(five_bets):
    summary_df = backtest.backtest_summary(
        backtest.bet_payouts(five_bets, stake=2.5), stake=2.5
    )
    assert collect_sorted_tuples(
        summary_df, "investment", "net_return", "return_pct"
    ) == [(12.5, 4.88, 39)]


def test_summary_rounds_half_to_even(spark):
    picks_df = small_table(
        spark,
        [("down", 2, 2, 1.00125, 0, 0), ("up", 2, 2, 1.00135, 0, 0)],
        PICKS_SCHEMA,
    )
    summary_df = backtest.backtest_summary(backtest.bet_payouts(picks_df))
    assert collect_sorted_tuples(summary_df, "model", "net_return", "return_pct") == [
        ("down", 0.12, 0.12),
        ("up", 0.14, 0.14),
    ]


def test_classification_metrics_match_hand_computed_values(five_bets):
    assert collect_sorted_tuples(
        evaluation.classification_report(five_bets, digits=3).drop("model")
    ) == [
        ("0", 1.0, 0.5, 0.667, 2),
        ("1", 1.0, 0.5, 0.667, 2),
        ("2", 0.333, 1.0, 0.5, 1),
        ("accuracy", 0.6, 0.6, 0.6, 5),
        ("macro avg", 0.778, 0.667, 0.611, 5),
        ("weighted avg", 0.867, 0.6, 0.633, 5),
    ]
    assert [
        cell[-1]
        for cell in collect_sorted_tuples(evaluation.confusion_matrix(five_bets))
    ] == [1, 0, 1, 0, 1, 1, 0, 0, 1]


def test_model_agreement_scales_to_thousands_of_models(spark):
    picks_df = spark.range(6000).selectExpr(
        "id DIV 2 AS match_id",
        "string(10000 + id) AS model",
        "2L AS prediction",
        "localtimestamp() AS issued_at",
    )
    matches_df = spark.range(1000).selectExpr("id AS match_id", "'DRAW' AS winner")
    totals_df = evaluation.model_agreement(picks_df, matches_df).selectExpr(
        "count(*)", "sum(agreed)", "sum(settled)"
    )
    assert tuple(totals_df.first()) == (3000, 3000, 1000)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_bootstrap_intervals_are_deterministic_and_match_numpy_resampling(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = collect_by_key(betting.bootstrap_returns(spark, data_dir), "model")
    assert actual == collect_by_key(
        backtest.bootstrap_returns(load_forecasts(spark, data_dir).repartition(3)),
        "model",
    )
    payouts_by_model = (
        run_sql(data_dir, betting.BET_PAYOUTS_SQL)
        .to_pandas()
        .groupby("model")["payout"]
    )
    assert set(actual) == set(payouts_by_model.groups)
    for model, payouts in payouts_by_model:
        row = actual[model]
        assert (row.bets, row.return_pct) == (
            len(payouts),
            pytest.approx(payouts.mean() - 100),
        )
        if row.bets < 100:
            assert (row.low_pct, row.high_pct) == (None, None)
            continue
        returns = (
            np.random.default_rng(0).choice(payouts, size=(5000, row.bets)).mean(axis=1)
            - 100
        )
        assert np.percentile(returns, 0.5) <= row.low_pct <= np.percentile(returns, 6)
        assert (
            np.percentile(returns, 94) <= row.high_pct <= np.percentile(returns, 99.5)
        )


def test_duplicate_picks_on_hot_join_key_are_all_counted(spark, limit_tasks, five_bets):
    limit_tasks(100)
    issued_at_expr = "IF(copy <= 100, TIMESTAMP_NTZ '2020-08-02', TIMESTAMP_NTZ '2020-07-31') AS issued_at"
    duplicates_df = five_bets.selectExpr(
        "*", "explode(sequence(1, 1000)) AS copy"
    ).selectExpr("*", "1L AS match_id", issued_at_expr)
    matches_df = frame(spark, [make_match(1, "2020-08-01", "Ash", "Elm", 1, 0)])
    assert collect_sorted_tuples(
        quality.audit_forecasts(duplicates_df, matches_df, matches_df)
    ) == [("tipster", 5000, 4999, 0, 0, 500, 4000)]
    assert collect_sorted_tuples(
        backtest.bankroll_curve(duplicates_df, matches_df), "bets", "balance"
    ) == [(5000, 195_000)]
    overall = collect_by_key(
        backtest.backtest_breakdown(duplicates_df, matches_df),
        "model",
        "season",
        "price_band",
    )[(backtest.ALL,) * 3]
    assert (overall.bets, overall.correct, overall.net_return) == (5000, 3000, 195_000)
