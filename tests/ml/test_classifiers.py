from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.ml import classification

from matchframe.ml import studies
from matchframe.ml.dataset import FAN_IN, Dataset
from matchframe.ml.linear import LinearSvm, LogisticRegression
from matchframe.ml.prepare import PREDICTORS, assemble_features
from matchframe.queries import models
from matchframe.queries.inputs import load_feature_table
from matchframe.schemas import ODDS_COLUMNS, PROBABILITY_COLUMNS
from tests.support import exact_models as exact

PROBABILITY_COLUMN_LIST = list(PROBABILITY_COLUMNS)


@pytest.fixture(scope="module")
def odd_holdout(spark, odd_dir):
    train_df, test_df = studies.holdout(load_feature_table(spark, odd_dir))
    with Dataset(train_df, PREDICTORS) as dataset:
        yield dataset, test_df


def test_logistic_probabilities_match_exact_solver(spark, medium_dir):
    train, test = exact.load_train_test_split(medium_dir)
    actual = exact.to_pandas_sorted_by_id(models.logistic_outcomes(spark, medium_dir))
    assert list(actual["match_id"]) == list(test["match_id"])
    np.testing.assert_allclose(
        actual[PROBABILITY_COLUMN_LIST],
        exact.logistic_probabilities(train, test, PREDICTORS),
        rtol=1e-4,
    )
    assert list(actual["prediction"]) == list(
        actual[PROBABILITY_COLUMN_LIST].to_numpy().argmax(axis=1)
    )


@pytest.mark.parametrize(
    "setting",
    [LogisticRegression(1000.0, False), LogisticRegression(0.001, True, "balanced")],
)
def test_logistic_hyperparameters_on_edge_case_rows(odd_dir, odd_holdout, setting):
    dataset, test_df = odd_holdout
    actual = exact.to_pandas_sorted_by_id(
        setting.fit(dataset, PREDICTORS).transform(test_df)
    )
    expected = exact.logistic_probabilities(
        *exact.load_train_test_split(odd_dir), PREDICTORS, **asdict(setting)
    )
    np.testing.assert_allclose(actual[PROBABILITY_COLUMN_LIST], expected, rtol=1e-3)


def test_logistic_coefficients_match_mllib(odd_holdout):
    dataset, _ = odd_holdout
    model = LogisticRegression().fit(dataset, ODDS_COLUMNS)
    scaled_df = assemble_features(model.scaler.transform(dataset.rows), ODDS_COLUMNS)
    mllib_model = classification.LogisticRegression(
        regParam=1 / dataset.count(), standardization=False, tol=1e-10
    ).fit(scaled_df)
    np.testing.assert_allclose(
        model.coefficients[:, :-1], mllib_model.coefficientMatrix.toArray(), atol=1e-3
    )


def test_merges_partial_aggregates_when_partitions_exceed_fan_in(spark):
    df = spark.range(0, 1000, 1, FAN_IN + 8).selectExpr(
        "id % 3 AS label", "double(id) AS x"
    )
    with Dataset(df, ["x"]) as dataset:
        assert list(dataset.label_counts()) == [334, 333, 333]
        assert dataset.scaler(["x"]).span == (999.0,)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_svm_predictions_match_exact_solver(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = exact.to_pandas_sorted_by_id(models.svm_outcomes(spark, data_dir))
    assert (
        actual["prediction"]
        == exact.svm_picks(*exact.load_train_test_split(data_dir), PREDICTORS)
    ).mean() >= 0.97


def test_random_forest_beats_majority_class_baseline_on_holdout(spark, medium_dir):
    actual = exact.to_pandas_sorted_by_id(models.forest_outcomes(spark, medium_dir))
    np.testing.assert_allclose(actual[PROBABILITY_COLUMN_LIST].sum(axis=1), 1)
    assert list(actual["prediction"]) == list(
        actual[PROBABILITY_COLUMN_LIST].to_numpy().argmax(axis=1)
    )
    assert (actual["prediction"] == actual["label"]).mean() >= actual[
        "label"
    ].value_counts(normalize=True).max() + 0.02


@pytest.mark.parametrize("classifier", [LogisticRegression(), LinearSvm()])
def test_prediction_filter_is_not_pushed_down_through_model(odd_holdout, classifier):
    dataset, test_df = odd_holdout
    predictions_df = (
        classifier.fit(dataset, PREDICTORS)
        .transform(test_df)
        .where("prediction IN (0, 1, 2)")
    )
    assert (
        predictions_df.join(test_df.select("match_id"), "match_id").count()
        == test_df.count()
    )


@pytest.mark.parametrize("classifier", [LogisticRegression(), LinearSvm()])
def test_unseen_label_is_never_predicted(spark, classifier):
    df = spark.range(200).selectExpr(
        "id AS match_id", "1 + id % 2 AS label", "id % 2 + id / 1000 AS x"
    )
    with Dataset(df, ["x"]) as dataset:
        assert (
            classifier.fit(dataset, ["x"])
            .transform(df)
            .where("prediction = label")
            .count()
            == 200
        )
