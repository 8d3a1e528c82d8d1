"""Model evaluation: holdout predictions, walk-forward backtesting, feature ablation and value bets."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from matchframe.functions.betting import STAKE, calculate_payout, outcome_odds
from matchframe.functions.outcomes import argmax_label_sql
from matchframe.ml.classifier import Model
from matchframe.ml.dataset import Block, Dataset, Sums
from matchframe.ml.linear import LogisticRegression, fit_logistic_models, score_models
from matchframe.ml.newton import View, design_matrices
from matchframe.ml.prepare import FORECAST_PREDICTORS, PREDICTORS, model_input
from matchframe.operators.sampling import train_test_split
from matchframe.runtime import run_concurrently, small_table
from matchframe.schemas import (
    LABELS,
    ODDS_COLUMNS,
    ODDS_COLUMNS_BY_LABEL,
    PROBABILITY_COLUMNS,
)

# Predictor sets that isolate the effects of final rank leakage, the odds and team form.
FEATURE_SETS = {
    "all": PREDICTORS,
    "no_rank": FORECAST_PREDICTORS,
    "form_only": tuple(
        name for name in FORECAST_PREDICTORS if name not in ODDS_COLUMNS
    ),
    "odds_only": ODDS_COLUMNS,
}


def holdout(
    features_df: DataFrame, predictors: Sequence[str] = PREDICTORS
) -> tuple[DataFrame, DataFrame]:
    """Build the model input from a feature table and split it into training and test DataFrames."""
    split_df = train_test_split(model_input(features_df, predictors))
    return split_df.filter("split = 'train'").drop("split"), split_df.filter(
        "split = 'test'"
    ).drop("split")


def predict(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Return one ``prediction`` per input row and named model."""

    def run_model(name: str) -> DataFrame:
        return (
            models[name]
            .transform(df)
            .select("match_id", lit(name).alias("model"), "label", "prediction")
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            df.sparkSession, [partial(run_model, name) for name in models]
        ),
    )


def feature_ablation(
    features_df: DataFrame, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Return the logistic model's holdout log loss and accuracy for each named feature set."""
    train, test = (0,), (1,)
    with Dataset(
        train_test_split(model_input(features_df)), PREDICTORS, part="split = 'test'"
    ) as data:
        specs = [
            (LogisticRegression(), data.scaler(columns, train), train)
            for columns in feature_sets.values()
        ]
        scores = score_models(
            data, fit_logistic_models(data, specs), [test] * len(specs)
        )
    return small_table(
        features_df.sparkSession,
        [
            (name, len(columns), score.rows, score.log_loss, score.accuracy)
            for (name, columns), score in zip(feature_sets.items(), scores, strict=True)
        ],
        "feature_set string, predictors bigint, test_rows bigint, log_loss double, accuracy double",
    )


def _sum_winning_odds(
    block: Block,
    views: Sequence[View],
    weights: Sequence[np.ndarray],
    odds: Sequence[int],
) -> Sums:
    """Sum the odds of the correctly predicted outcomes for each model."""
    winning_odds = np.maximum(
        block.values[np.array(odds)[block.label], np.arange(len(block.label))], 0
    )
    for model_ids, design, labels in design_matrices(block, views):
        for model_id in model_ids:
            is_correct = (weights[model_id] @ design).argmax(axis=0) == labels
            yield model_id, winning_odds[np.isin(block.part, views[model_id].parts)][
                is_correct
            ].sum(keepdims=True)


def walk_forward_backtest(features_df: DataFrame, stake: float = STAKE) -> DataFrame:
    """Backtest betting on each season with a model trained only on earlier seasons, excluding the final rank."""
    columns = FORECAST_PREDICTORS
    with Dataset(
        model_input(features_df, columns, keep=["season"]), columns, part="season"
    ) as data:
        train_windows = {season: data.parts[:i] for i, season in enumerate(data.parts)}
        train_windows = {
            season: train
            for season, train in train_windows.items()
            if data.label_counts(train).all()
        }
        specs = [
            (LogisticRegression(), data.scaler(columns, train), train)
            for train in train_windows.values()
        ]
        models = fit_logistic_models(data, specs)
        scores = score_models(data, models, [[season] for season in train_windows])
        views = [
            View.of(data, model.scaler, [season])
            for model, season in zip(models, train_windows, strict=True)
        ]
        weights = [model.coefficients for model in models]
        payouts = data.total(
            partial(
                _sum_winning_odds,
                views=views,
                weights=weights,
                odds=data.places(ODDS_COLUMNS_BY_LABEL),
            )
        )
        report = [
            (
                season,
                data.count(train),
                score.rows,
                score.accuracy,
                score.log_loss,
                stake * (payouts[i][0] - score.rows),
            )
            for i, ((season, train), score) in enumerate(
                zip(train_windows.items(), scores, strict=True)
            )
        ]
    schema = "season bigint, train_rows bigint, test_rows bigint, accuracy double, log_loss double, net_return double"
    return small_table(features_df.sparkSession, report, schema)


def value_bets(scored_df: DataFrame, stake: float = STAKE) -> DataFrame:
    """Bet only where the expected payout (probability x odds) exceeds 1, given probabilities, a label and valid odds.

    Adds the highest expected payout as ``best_worth``, the ``pick`` (null for no bet) and its ``net`` return.
    """
    expected_payouts = {
        f"worth_{label}": col(PROBABILITY_COLUMNS[label]) * outcome_odds(lit(label))
        for label in LABELS
    }
    pick = col("pick")
    return (
        scored_df.filter(" AND ".join(f"{name} > 1" for name in ODDS_COLUMNS))
        .withColumns(expected_payouts)
        .withColumn("best_worth", greatest(*expected_payouts))
        .selectExpr(
            "*",
            f"IF(best_worth > 1, {argmax_label_sql(*expected_payouts)}, NULL) AS pick",
        )
        .withColumn(
            "net",
            when(pick.isNull(), 0.0).otherwise(
                calculate_payout(col("label"), pick, stake) - stake
            ),
        )
        .drop(*expected_payouts)
    )
