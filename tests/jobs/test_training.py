from dataclasses import asdict

import numpy as np
import pytest
from pyspark.sql.functions import expr
from matchframe.operators.sampling import train_test_split
from matchframe.plans.analysis import run_analysis
from matchframe.plans.training import Training, run_description, run_training
from matchframe.queries import models
from matchframe.queries.inputs import export_table_to_csv, load_feature_table
from matchframe.schemas import ODDS_COLUMNS
from tests.support import exact_models as exact
from tests.support.rows import collect_by_key, read_rows

MODELS = ["forest", "knn", "logistic", "svm"]


@pytest.fixture(scope="module")
def output(spark, medium_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("training"))
    run_training(
        spark, export_table_to_csv(spark, medium_dir, "match_features"), output_dir
    )
    return output_dir


def test_all_reports_are_written(spark, output):
    expected_counts = {
        "comparison": 20,
        "sweep": 35,
        "selection": 37,
        "grid": 28,
        "confusion": 36,
        "class_scores": 24,
    }
    expected_counts["timings"] = len(MODELS)
    assert {
        name: spark.read.parquet(f"{output}/{name}").count() for name in expected_counts
    } == expected_counts


def test_summary_matches_written_predictions(spark, medium_dir, output):
    _, test = exact.load_train_test_split(medium_dir)
    summary = collect_by_key(spark.read.parquet(f"{output}/summary"), "model")
    assert sorted(summary) == MODELS
    for model, predictions in exact.to_pandas_sorted_by_id(
        spark.read.parquet(f"{output}/predictions")
    ).groupby("model"):
        assert list(predictions["match_id"]) == list(test["match_id"])
        assert (summary[model].test_rows, summary[model].investment) == (
            len(test),
            100 * len(test),
        )
        assert summary[model].accuracy == pytest.approx(
            (predictions["label"] == predictions["prediction"]).mean()
        )
        assert summary[model].net_return == pytest.approx(
            (predictions["payout"] - 100).sum(), abs=0.01
        )
        assert summary[model].return_pct == pytest.approx(
            predictions["payout"].mean() - 100, abs=0.0051
        )
        y_true, y_pred = (
            np.eye(3)[predictions[name]] for name in ("label", "prediction")
        )
        f1 = 2 * (y_true * y_pred).sum(axis=0) / (y_true + y_pred).sum(axis=0)
        assert (summary[model].macro_f1, summary[model].weighted_f1) == pytest.approx(
            (f1.mean(), (y_true @ f1).mean())
        )
    majority_baseline = test["label"].value_counts(normalize=True).max()
    assert all(
        summary[model].accuracy > majority_baseline
        for model in ("logistic", "forest", "svm")
    )


def test_holdout_rows_do_not_leak_into_feature_selection_or_tuning(spark, odd_dir):
    def select_and_tune(df):
        with Training.on(df) as training:
            return (
                training.selected,
                training.tuning.accuracy,
                training.tuning.model.scaler,
            )

    original = load_feature_table(spark, odd_dir)
    overrides = {
        "winner": "IF(split = 'test', 'DRAW', winner)",
        "ht_points": "IF(split = 'test', 9999, ht_points)",
    }
    modified = train_test_split(original).withColumns(
        {name: expr(sql) for name, sql in overrides.items()}
    )
    assert select_and_tune(modified.drop("split")) == select_and_tune(original)


def test_excluding_unknown_predictor_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="ht_luck"), Training.on(
        load_feature_table(spark, odd_dir), exclude=["ht_luck"]
    ):
        pass


def test_training_on_empty_input_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="no rows"), Training.on(
        load_feature_table(spark, odd_dir).limit(0)
    ) as training:
        training.refit()


def test_payouts_use_original_odds(spark, odd_dir):
    features_by_id = {
        row["match_id"]: row for row in read_rows(odd_dir, "match_features")
    }
    predictions = collect_by_key(
        models.holdout_predictions(spark, odd_dir), "match_id", "model"
    )
    assert sorted(predictions) == [
        (match_id, model)
        for match_id in exact.load_train_test_split(odd_dir)[1]["match_id"]
        for model in MODELS
    ]
    for row in predictions.values():
        assert [row[name] for name in ODDS_COLUMNS] == [
            features_by_id[row.match_id][name] for name in ODDS_COLUMNS
        ]
        odds = max((row.d_odd, row.a_odd, row.h_odd)[row.label] or 0, 0)
        assert row.payout == (100 * odds if row.prediction == row.label else 0)


def test_compat_mode_selects_features_on_all_unscaled_rows_and_rescales_test_set(
    spark, small_dir, monkeypatch
):
    with Training.on(load_feature_table(spark, small_dir), compat=True) as training:
        ranking = training.selected.ranking
        selected = training.selected.features
        best_params = training.tuning.best
        predictions = exact.to_pandas_sorted_by_id(training.predictions(rivals={}))[
            "prediction"
        ]
    train, test = exact.load_train_test_split(small_dir)
    weights = exact.logistic_weights(train, selected, **asdict(best_params))
    assert list(predictions) == list(
        (exact.scaled(test, test, selected) @ weights[:-1] + weights[-1]).argmax(axis=1)
    )
    assert list(predictions) != list(
        exact.logistic_picks(train, test, selected, **asdict(best_params))
    )

    monkeypatch.setattr(
        exact, "scaled", lambda _, df, columns: df[list(columns)].to_numpy()
    )
    for eliminated in set(ranking) - set(selected):
        remaining = [name for name in ranking if ranking[name] <= ranking[eliminated]]
        importance = (
            exact.logistic_weights(exact.model_rows(small_dir), remaining)[:-1] ** 2
        ).sum(axis=1)
        assert importance[remaining.index(eliminated)] <= 1.01 * importance.min()
