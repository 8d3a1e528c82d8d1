"""Jobs to train, evaluate and save the outcome model, and to forecast fixtures with it."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from matchframe.functions.outcomes import TWO_POINT_SCHEME, PointScheme
from matchframe.ml import selection
from matchframe.ml.bundle import Bundle, load_model, refit_full, save_model
from matchframe.ml.classifier import Classifier
from matchframe.ml.dataset import Dataset
from matchframe.ml.forest import RandomForest
from matchframe.ml.linear import LinearSvm
from matchframe.ml.neighbours import NearestNeighbours
from matchframe.ml.prepare import FORECAST_PREDICTORS, PREDICTORS, model_input
from matchframe.ml.scaling import Scaler
from matchframe.ml.studies import holdout, predict
from matchframe.operators.backtest import backtest_summary, bet_payouts
from matchframe.operators.evaluation import classification_report, confusion_matrix
from matchframe.operators.features import build_features, fixture_features
from matchframe.runtime import shuffle_cleanup, materialize, run_concurrently
from matchframe.schemas import (
    CLEANED_MATCHES_SCHEMA,
    FIXTURES_SCHEMA,
    MATCH_FEATURES_SCHEMA,
    ODDS_COLUMNS,
    PROBABILITY_COLUMNS,
)
from matchframe.sources.files import check_no_path_overlap
from matchframe.sources.tables import read_table, write_table

# Classifiers evaluated on the holdout set alongside the tuned logistic model.
CHALLENGER_MODELS = {
    "forest": RandomForest(trees=100),
    "knn": NearestNeighbours(k=5),
    "svm": LinearSvm(c=0.02),
}


@dataclass
class Training:
    """Training workflow for one feature table. Feature selection and tuning run lazily and are cached.

    Test rows do not leak into feature selection, scaling or the evaluated models unless ``compat``
    enables the legacy behaviour: selection on all unscaled rows, a separate scaler fitted on the
    test rows, swapped odds and an unscaled refit.
    """

    features: DataFrame
    data: selection.FoldedDataset
    select_on: Dataset
    test_rows: DataFrame
    compat: bool

    @classmethod
    @contextmanager
    def on(
        cls,
        features: DataFrame,
        exclude: Sequence[str] = (),
        compat: bool = False,
        linear_only: bool = False,
    ) -> Iterator["Training"]:
        """Split and cache a feature table for the duration of a ``with`` block, and clean up the block's shuffle files.

        ``linear_only`` skips storing a copy of the training rows; random forests and k-NN are slow without it.
        """
        if unknown := set(exclude) - set(PREDICTORS):
            raise ValueError(f"Not predictors: {', '.join(sorted(unknown))}")
        predictors = [name for name in PREDICTORS if name not in exclude]
        train, test = holdout(features, predictors)
        with shuffle_cleanup(features.sparkSession), ExitStack() as stack:
            dataset_cls = (
                selection.PrescaledDataset if compat else selection.FoldedDataset
            )
            selection_data = data = stack.enter_context(
                dataset_cls(train, predictors, linear_only=linear_only)
            )
            if compat:
                selection_data = stack.enter_context(
                    Dataset(model_input(features, predictors), predictors)
                )
            yield cls(features, data, selection_data, test, compat)

    def sweep(self) -> DataFrame:
        """Return cross-validated accuracy by number of predictors."""
        return selection.rfe_sweep(
            self.data, select_on=self.select_on, scaled=not self.compat
        )

    @cached_property
    def selected(self) -> selection.Selection:
        """The predictors selected by recursive feature elimination."""
        return selection.rfe_select(self.select_on, scaled=not self.compat)

    @cached_property
    def tuning(self) -> selection.Tuning:
        """The grid search result for the selected predictors."""
        return selection.grid_search(self.data, self.selected.features)

    def predictions(
        self, rivals: Mapping[str, Classifier] = CHALLENGER_MODELS
    ) -> DataFrame:
        """Return test predictions from the tuned model and ``rivals``, with payouts at each row's original odds."""
        columns = self.selected.features
        fit_tasks = [
            lambda: self.tuning.model,
            *[
                partial(challenger.fit, self.data, columns)
                for challenger in rivals.values()
            ],
        ]
        models = dict(
            zip(
                ["logistic", *rivals],
                run_concurrently(self.data.spark, fit_tasks),
                strict=True,
            )
        )
        if self.compat:
            test_scaler = Scaler.fit(self.test_rows, columns)
            models = {
                name: replace(model, scaler=test_scaler)
                for name, model in models.items()
            }
        predictions_df = predict(models, self.test_rows).join(
            self.features.select("match_id", *ODDS_COLUMNS), "match_id"
        )
        return bet_payouts(predictions_df, compat=self.compat).drop("winning_odd")

    def refit(self) -> Bundle:
        """Refit the tuned model on all rows and attach its grid search scores."""
        bundle = refit_full(
            self.features, self.selected.features, self.tuning.best, self.compat
        )
        return replace(bundle, tuning_scores=self.tuning.accuracy)


def _apply_classifier_limits(
    classifiers: Mapping[str, Classifier], max_rows: int | None, probes: int | None
) -> dict[str, Classifier]:
    def apply_limits(classifier: Classifier) -> Classifier:
        if max_rows and isinstance(classifier, RandomForest | NearestNeighbours):
            classifier = replace(classifier, max_rows=max_rows)
        return (
            classifier.approximate(probes)
            if probes and isinstance(classifier, NearestNeighbours)
            else classifier
        )

    return {name: apply_limits(classifier) for name, classifier in classifiers.items()}


def run_training(
    spark: SparkSession,
    source: str,
    output: str,
    exclude: Sequence[str] = (),
    compat: bool = False,
    max_rows: int | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Compare, select, tune, evaluate, backtest, refit and save, then return a summary per evaluated model.

    Writes the saved ``model`` and one Parquet table per report under ``output``. For a forecasting model,
    ``exclude`` the final ranks ``ht_rank`` and ``at_rank``. ``max_rows`` limits the labelled rows sampled
    per tree and the size of the k-NN reference set. ``probes`` enables approximate k-NN, searching only
    that many index cells per match. Either option makes the job's cost linear in the table size.
    """

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{output}/{name}")

    def compare_models() -> None:
        candidates = _apply_classifier_limits(selection.CONTENDERS, max_rows, probes)
        accuracies, timings = selection.timed_comparison(training.data, candidates)
        write_report("comparison", accuracies)
        write_report("timings", timings)

    def tune_and_evaluate() -> DataFrame:
        predictions = write_report(
            "predictions",
            training.predictions(
                _apply_classifier_limits(CHALLENGER_MODELS, max_rows, probes)
            ),
        )
        scores, returns, *_ = run_concurrently(
            spark,
            [
                lambda: write_report(
                    "class_scores", classification_report(predictions)
                ),
                lambda: write_report("returns", backtest_summary(predictions)),
                lambda: write_report("confusion", confusion_matrix(predictions)),
                lambda: write_report("selection", training.selected.report(spark)),
                lambda: write_report("grid", training.tuning.report(spark)),
                lambda: save_model(spark, training.refit(), f"{output}/model"),
            ],
        )
        return write_report(
            "summary", _build_model_summary(scores, returns, training.selected.features)
        )

    with Training.on(
        read_table(spark, source, MATCH_FEATURES_SCHEMA, reused=True), exclude, compat
    ) as training:
        summary, *_ = run_concurrently(
            spark,
            [
                tune_and_evaluate,
                compare_models,
                lambda: write_report("sweep", training.sweep()),
            ],
        )
    return summary


def _build_model_summary(
    scores: DataFrame, returns: DataFrame, features: Sequence[str]
) -> DataFrame:
    metric_items = {
        "accuracy": "accuracy",
        "macro_f1": "macro avg",
        "weighted_f1": "weighted avg",
    }
    model_metrics = scores.groupBy("model").agg(
        *[
            expr(f"max(f1) FILTER (WHERE item = '{item}') AS {name}")
            for name, item in metric_items.items()
        ]
    )
    return model_metrics.join(returns, "model").select(
        "model",
        lit(list(features)).alias("features"),
        col("bets").alias("test_rows"),
        *metric_items,
        "investment",
        "net_return",
        "return_pct",
    )


def run_description(spark: SparkSession, model: str) -> DataFrame:
    """Describe a saved ``model``: its predictors, scaling, weights and grid search scores."""
    return load_model(spark, model).report(spark)


def run_fixture_forecast(
    spark: SparkSession,
    fixtures: str,
    matches: str,
    model: str,
    output: str,
    scheme: PointScheme = TWO_POINT_SCHEME,
) -> DataFrame:
    """Train on the full archive, save the ``model``, score the fixtures with it and return the output table."""
    check_no_path_overlap(spark, [fixtures, matches], [model, output])
    archive = read_table(spark, matches, CLEANED_MATCHES_SCHEMA, reused=True)

    def build_fixture_features() -> DataFrame:
        return materialize(
            fixture_features(
                read_table(spark, fixtures, FIXTURES_SCHEMA, reused=True),
                archive,
                scheme,
            )
        )

    def train_and_save() -> None:
        save_model(
            spark,
            refit_full(
                materialize(build_features(archive, scheme=scheme)), FORECAST_PREDICTORS
            ),
            model,
        )

    features, _ = run_concurrently(spark, [build_fixture_features, train_and_save])
    scored = load_model(spark, model).score(features)
    return write_table(
        scored.select("match_id", "prediction", *PROBABILITY_COLUMNS), output
    )
