"""Jobs that profile a feature table: correlation rankings, histograms, pair plots and a data quality audit."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.outcomes import TWO_POINT_SCHEME, PointScheme
from matchframe.ml.bundle import load_model
from matchframe.ml.prepare import predictor_sql
from matchframe.operators.distributions import (
    feature_histograms,
    pairwise_distributions,
)
from matchframe.operators.feature_audit import audit_features
from matchframe.operators.profiling import column_figures, feature_summary
from matchframe.runtime import materialize, run_concurrently
from matchframe.schemas import MATCH_FEATURES_SCHEMA, NUMERIC_FEATURES, PLOTTED_FEATURES
from matchframe.sources.files import check_no_path_overlap
from matchframe.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def run_analysis(
    spark: SparkSession, source: str, output: str, model: str | None = None
) -> DataFrame:
    """Write the ``summary``, ``histograms`` and ``pairs`` tables under ``output``, and return the summary.

    Histograms cover the features of the saved ``model`` if one is given, and all numeric features otherwise.
    Each of the three tables requires one scan.
    """
    features = read_table(spark, source, MATCH_FEATURES_SCHEMA, reused=True)
    histogram_cols = load_model(spark, model).features if model else NUMERIC_FEATURES
    log.info("Features: %s", ", ".join(histogram_cols))
    indicator_exprs = [
        f"{predictor_sql(name)} AS {name}"
        for name in histogram_cols
        if name not in features.columns
    ]
    encoded = features.selectExpr("*", *indicator_exprs)

    def write_summary_and_pairs() -> DataFrame:
        column_stats = materialize(column_figures(features))
        ranges = {
            row.name: (row.lo, row.hi)
            for row in column_stats.filter(f"name IN {PLOTTED_FEATURES}").collect()
        }
        pairs = pairwise_distributions(features, PLOTTED_FEATURES, ranges=ranges)
        reports = {"summary": feature_summary(features, column_stats), "pairs": pairs}
        return run_concurrently(
            spark,
            [
                partial(write_table, df, f"{output}/{name}")
                for name, df in reports.items()
            ],
        )[0]

    def write_histograms() -> DataFrame:
        return write_table(
            feature_histograms(encoded, histogram_cols), f"{output}/histograms"
        )

    return run_concurrently(spark, [write_summary_and_pairs, write_histograms])[0]


def run_audit(
    spark: SparkSession,
    source: str,
    findings: str,
    scheme: PointScheme = TWO_POINT_SCHEME,
) -> DataFrame:
    """Audit features for missing values, inconsistencies, duplicates and leakage. Write and return the ``findings``."""
    check_no_path_overlap(spark, [source], [findings])
    return write_table(
        audit_features(
            read_table(spark, source, MATCH_FEATURES_SCHEMA, reused=True), scheme
        ),
        findings,
    )
