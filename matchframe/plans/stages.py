"""Resumable end-to-end pipeline, from raw results to a saved model."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.outcomes import TWO_POINT_SCHEME, PointScheme
from matchframe.ml.bundle import save_model
from matchframe.operators.backtest import bet_payouts
from matchframe.plans.features import run_features
from matchframe.plans.ingest import run_cleaning
from matchframe.plans.training import Training
from matchframe.runtime import materialize, run_concurrently
from matchframe.schemas import MATCH_FEATURES_SCHEMA, NUMERIC_FEATURES
from matchframe.sources.csv_files import read_written_csv
from matchframe.sources.files import Location
from matchframe.sources.tables import write_table

log = logging.getLogger(__name__)

# Feature columns included in the test predictions output.
SHOWN_FEATURES = ("ht_rank", "at_rank", "ht_points", "at_points", "ls_winner")


def run_all_stages(
    spark: SparkSession,
    source: str,
    folder: str,
    scheme: PointScheme = TWO_POINT_SCHEME,
    date_pattern: str | None = None,
) -> DataFrame:
    """Run the cleaning, feature and training stages under ``folder`` and return test predictions with payouts.

    Each stage reads the previous stage's output and writes a completion marker once all of its own
    output is written. A restart skips completed stages and reruns the others from the beginning.
    """
    table_names = ("cleaned", "rejected", "features", "predictions")
    cleaned_path, rejected_path, features_path, predictions_path = (
        f"{folder}/{name}" for name in table_names
    )
    run_config = json.dumps(
        {"source": source, "points": scheme, "date_pattern": date_pattern}
    )
    stages: dict[str, Callable[[], object]] = {
        "cleaning": lambda: run_cleaning(
            spark,
            source,
            cleaned_path,
            rejected_path,
            scheme=scheme,
            date_pattern=date_pattern,
        ),
        "features": lambda: run_features(
            spark, cleaned_path, features_path, scheme=scheme
        ),
        "training": lambda: _train(
            spark, features_path, predictions_path, f"{folder}/model"
        ),
    }
    for name, run_stage in stages.items():
        marker = Location(spark, f"{folder}/_finished/{name}.json")
        if not marker.exists():
            log.info("Running stage %s", name)
            run_stage()
            marker.publish_text(run_config)
        elif (previous_config := marker.read_text()) != run_config:
            raise ValueError(f"{folder} belongs to a run on {previous_config}")
    return spark.read.parquet(predictions_path)


def _train(spark: SparkSession, source: str, predictions: str, model: str) -> None:
    required_columns = ("match_id", "winner", *NUMERIC_FEATURES, "ls_winner")
    features = materialize(
        read_written_csv(spark, source, MATCH_FEATURES_SCHEMA).select(*required_columns)
    )
    with Training.on(features, linear_only=True) as training:
        scored = training.tuning.model.transform(training.test_rows)
        # Wrap the prediction in a one-row generator so the settlement filter does not re-evaluate the scoring expression.
        predictions_df = scored.selectExpr(
            "match_id", "label", "stack(1, prediction) AS prediction"
        )
        settled_bets = bet_payouts(predictions_df.join(features, "match_id"))
        output_df = settled_bets.select(
            "match_id", *SHOWN_FEATURES, "label", "prediction", "payout"
        )
        run_concurrently(
            spark,
            [
                lambda: write_table(output_df, predictions),
                lambda: save_model(spark, training.refit(), model),
            ],
        )
