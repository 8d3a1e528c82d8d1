"""Queries for feature preparation, classifier training, model selection and evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchframe.ml import prepare, selection, studies
from matchframe.ml.bundle import load_model, save_model
from matchframe.ml.classifier import Classifier, Model
from matchframe.ml.dataset import Dataset
from matchframe.ml.forest import RandomForest
from matchframe.ml.linear import LinearSvm, LogisticRegression
from matchframe.ml.neighbours import NearestNeighbours
from matchframe.ml.prepare import FORECAST_PREDICTORS, PREDICTORS
from matchframe.ml.scaling import Scaler
from matchframe.operators import sampling
from matchframe.plans import stages
from matchframe.plans.encoding import run_encoder_fit, run_encoding
from matchframe.plans.training import (
    Training,
    run_description,
    run_fixture_forecast,
    run_training,
)
from matchframe.queries.inputs import (
    export_table_to_csv,
    load_feature_table,
    table_path,
)
from matchframe.runtime import scratch_folder
from matchframe.schemas import NUMERIC_FEATURES, ODDS_COLUMNS, PROBABILITY_COLUMNS
from matchframe.sources.tables import write_table

FIRST_NEW_SEASON = 2023

LABEL_SQL = (
    "CASE winner WHEN 'HOME_TEAM' THEN 2 WHEN 'AWAY_TEAM' THEN 1 ELSE 0 END::BIGINT"
)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the 37 numeric predictors for each match."""
    return prepare.model_input(load_feature_table(spark, data_dir))


MODEL_INPUT_SQL = f"""
SELECT match_id, {LABEL_SQL} AS label,
    {", ".join(f"coalesce({column}, -33)::DOUBLE AS {column}" for column in NUMERIC_FEATURES)},
    if(ls_winner <> '-33', 0, 1)::DOUBLE AS ls_winner_none, if(ls_winner = 'AWAY_TEAM', 1, 0)::DOUBLE AS ls_winner_away,
    if(ls_winner = 'DRAW', 1, 0)::DOUBLE AS ls_winner_draw, if(ls_winner = 'HOME_TEAM', 1, 0)::DOUBLE AS ls_winner_home
FROM match_features"""


def encode_new_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the latest matches' teams and previous winner with a saved encoder fitted on earlier seasons."""
    features_path = table_path(data_dir, "match_features")
    scratch_dir = scratch_folder(spark, "encoding")
    run_encoder_fit(
        spark, features_path, f"{scratch_dir}/encoder", last_season=FIRST_NEW_SEASON - 1
    )
    encoded_df = run_encoding(
        spark,
        features_path,
        f"{scratch_dir}/encoder",
        f"{scratch_dir}/encoded",
        FIRST_NEW_SEASON,
    )
    return encoded_df.withColumnsRenamed(
        {"home_team_index": "home_index", "away_team_index": "away_index"}
    )


ENCODE_NEW_MATCHES_SQL = f"""
WITH cells AS (
    SELECT match_id, season, unnest([0, 1, 2]) AS place,
           unnest([coalesce(home_team, '-33'), coalesce(away_team, '-33'), coalesce(ls_winner, '-33')]) AS value
    FROM match_features
), learned AS (
    SELECT *, row_number() OVER (ORDER BY place, value) - 1 AS number
    FROM (SELECT DISTINCT place, value FROM cells WHERE season < {FIRST_NEW_SEASON})
)
SELECT match_id, (SELECT count(*) FROM learned) AS width, max(number) FILTER (place = 0) AS home_index,
       max(number) FILTER (place = 1) AS away_index, max(number) FILTER (place = 2) AS ls_winner_index
FROM cells LEFT JOIN learned USING (place, value) WHERE season >= {FIRST_NEW_SEASON} GROUP BY match_id"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign matches to a deterministic 80/20 train/test split."""
    return sampling.train_test_split(
        model_input(spark, data_dir).select("match_id", "label")
    )


HOLDOUT_SPLIT_SQL = f"""
SELECT match_id, {LABEL_SQL} AS label,
    if(row_number() OVER (ORDER BY md5('101:' || match_id), match_id) <= ceil(count(*) OVER () / 5),
        'test', 'train') AS split
FROM match_features"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the predictors by their training range, and add the inverse-transformed odds."""
    split_df = sampling.train_test_split(model_input(spark, data_dir)).select(
        "match_id", "split", *PREDICTORS
    )
    scaler = Scaler.fit(split_df.filter("split = 'train'"), PREDICTORS)
    inverse_exprs = dict(zip(PREDICTORS, scaler.restored_sql(), strict=True))
    return scaler.transform(split_df).selectExpr(
        "*",
        *[
            f"round({inverse_exprs[column]}, 6) AS {column}_restored"
            for column in ODDS_COLUMNS
        ],
    )


def _scaled_sql(name: str) -> str:
    min_sql, max_sql = (
        f"{agg_func}({name}) FILTER (split = 'train') OVER ()"
        for agg_func in ("min", "max")
    )
    return f"({name} - {min_sql}) / coalesce(nullif({max_sql} - {min_sql}, 0), 1) AS {name}"


MINMAX_SCALE_SQL = f"""
SELECT match_id, split, {", ".join(map(_scaled_sql, PREDICTORS))},
    {", ".join(f"round({column}, 6) AS {column}_restored" for column in ODDS_COLUMNS)}
FROM ({MODEL_INPUT_SQL}) JOIN ({HOLDOUT_SPLIT_SQL}) USING (match_id)"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stratified cross-validation folds and a balanced class weight to each training row."""
    train_df = holdout_split(spark, data_dir).filter("split = 'train'").drop("split")
    fold_counts = [selection.COMPARISON_FOLDS, selection.TUNING_FOLDS]
    folds_df = sampling.stratified_folds(
        prepare.add_balanced_weights(train_df), fold_counts
    )
    return folds_df.selectExpr("* EXCEPT (weight)", "weight")


STRATIFIED_FOLDS_SQL = f"""
SELECT match_id, label, (row_number() OVER deal - 1) % 5 AS fold_of_5, (row_number() OVER deal - 1) % 3 AS fold_of_3,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM ({HOLDOUT_SPLIT_SQL}) WHERE split = 'train'
WINDOW deal AS (PARTITION BY label ORDER BY md5('101:' || match_id), match_id)"""


def _fit_on_holdout(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier,
    predictors: Sequence[str] = PREDICTORS,
) -> tuple[Model, DataFrame]:
    train_df, test_df = studies.holdout(load_feature_table(spark, data_dir), predictors)
    with Dataset(train_df, predictors) as dataset:
        return classifier.fit(dataset, predictors), test_df


def logistic_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for the holdout matches with multinomial logistic regression."""
    model, test_df = _fit_on_holdout(spark, data_dir, LogisticRegression())
    return model.transform(test_df).select(
        "match_id", "label", "prediction", *PROBABILITY_COLUMNS
    )


def forest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for the holdout matches with a random forest."""
    model, test_df = _fit_on_holdout(spark, data_dir, RandomForest())
    return model.transform(test_df).select(
        "match_id", "label", "prediction", *PROBABILITY_COLUMNS
    )


def svm_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcomes for the holdout matches with a linear SVM."""
    model, test_df = _fit_on_holdout(spark, data_dir, LinearSvm())
    return model.transform(test_df).select("match_id", "label", "prediction")


def knn_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcomes for the holdout matches with exact k-nearest neighbours (k=5)."""
    model, test_df = _fit_on_holdout(spark, data_dir, NearestNeighbours(k=5))
    return model.transform(test_df).selectExpr(
        "match_id", "label", "prediction", "votes", "farthest AS fifth_distance"
    )


KNN_OUTCOMES_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT match_id, label, s.split, [{", ".join(PREDICTORS)}] AS point
    FROM ({MINMAX_SCALE_SQL}) s JOIN ({HOLDOUT_SPLIT_SQL}) USING (match_id)),
nearest AS (
    SELECT q.match_id, q.label, t.label AS prediction, list_distance(q.point, t.point) AS distance
    FROM points q, points t WHERE q.split = 'test' AND t.split = 'train'
    QUALIFY row_number() OVER (PARTITION BY q.match_id ORDER BY round(distance, 9), t.match_id) <= 5)
SELECT match_id, label, prediction, count(*) AS votes, max(max(distance)) OVER (PARTITION BY match_id) AS fifth_distance
FROM nearest GROUP BY match_id, label, prediction
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY votes DESC, prediction) = 1"""


def approx_similar_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each holdout match's 20 approximate nearest training neighbours by probing the closest index cells."""
    model, test_df = _fit_on_holdout(
        spark, data_dir, NearestNeighbours(k=20).approximate()
    )
    position_sql = "bigint(row_number() OVER (PARTITION BY match_id ORDER BY distance, neighbour_id)) AS position"
    return model.neighbours(test_df).selectExpr(
        "match_id", position_sql, "neighbour_id", "distance"
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's five-fold accuracy, excluding final ranks to avoid target leakage."""
    with Training.on(
        load_feature_table(spark, data_dir), exclude=prepare.FINAL_RANKS
    ) as training:
        return selection.cross_validate(training.data, LogisticRegression())


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five-fold accuracy of four classifiers on the same folds."""
    with Training.on(load_feature_table(spark, data_dir)) as training:
        return selection.compare_models(training.data)


def rfe_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the logistic model's top 15 predictors by recursive feature elimination, and report the drop order."""
    with Dataset(
        studies.holdout(load_feature_table(spark, data_dir))[0], PREDICTORS
    ) as dataset:
        return selection.rfe_select(dataset).report(spark)


def rfe_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated accuracy by number of selected predictors."""
    with Training.on(load_feature_table(spark, data_dir)) as training:
        return training.sweep()


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report three-fold accuracy for each combination of penalty, intercept and class weighting, flagging the best."""
    with Training.on(load_feature_table(spark, data_dir)) as training:
        return training.tuning.report(spark)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four final models' predictions for each holdout match, settled as bets."""
    with Training.on(load_feature_table(spark, data_dir)) as training:
        return write_table(training.predictions(), scratch_folder(spark, "predictions"))


def refit_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the tuned model on all matches, save and reload it, and compare predictions before and after."""
    features_df = load_feature_table(spark, data_dir)
    model_path = scratch_folder(spark, "model")
    with Training.on(features_df) as training:
        bundle = training.refit()
    save_model(spark, bundle, model_path)
    output_columns = ["prediction", *PROBABILITY_COLUMNS]
    scored_df = bundle.score(prepare.encode_label(features_df))
    baseline_df = scored_df.withColumnsRenamed(
        {column: f"saved_{column}" for column in output_columns}
    )
    within_tolerance_sql = " AND ".join(
        f"abs({column} - saved_{column}) <= 1e-9" for column in output_columns
    )
    return (
        load_model(spark, model_path)
        .score(baseline_df)
        .selectExpr(
            "match_id",
            "label",
            *output_columns,
            f"{within_tolerance_sql} AS same_as_saved",
        )
    )


def describe_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tuned model, and list its predictors, weights and tuning scores using only the saved artifact."""
    model_path = scratch_folder(spark, "model")
    with Training.on(load_feature_table(spark, data_dir)) as training:
        save_model(spark, training.refit(), model_path)
    return run_description(spark, model_path)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return each evaluated model's metrics and betting return."""
    features_path = export_table_to_csv(spark, data_dir, "match_features", gzip=True)
    return run_training(spark, features_path, scratch_folder(spark, "training"))


def train_and_evaluate_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job in the legacy step order for comparison, including its data leakage and swapped odds."""
    features_path = export_table_to_csv(spark, data_dir, "match_features", gzip=True)
    return run_training(
        spark, features_path, scratch_folder(spark, "training"), compat=True
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw results to a saved model, and return its test predictions, settled as bets."""
    return stages.run_all_stages(
        spark, table_path(data_dir, "raw_matches"), scratch_folder(spark, "stages")
    )


def score_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast upcoming fixtures with a model trained on the whole archive."""
    scratch_dir = scratch_folder(spark, "forecast")
    fixtures_path = table_path(data_dir, "fixtures")
    matches_path = table_path(data_dir, "cleaned_matches")
    return run_fixture_forecast(
        spark,
        fixtures_path,
        matches_path,
        f"{scratch_dir}/model",
        f"{scratch_dir}/forecasts",
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's accuracy and betting return with a model trained only on earlier seasons."""
    return studies.walk_forward_backtest(load_feature_table(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the final rank, odds and team form features contribute to model performance."""
    return studies.feature_ablation(load_feature_table(spark, data_dir))


def value_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify bets on the holdout matches that have positive expected value according to the model."""
    model, test_df = _fit_on_holdout(
        spark, data_dir, LogisticRegression(), FORECAST_PREDICTORS
    )
    return studies.value_bets(model.transform(test_df)).select(
        "match_id", "label", "best_worth", "pick", "net"
    )
