"""Jobs that fit a categorical encoder on a feature table and apply the same encoding to later matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchframe.ml.encoding import CategoryEncoder
from matchframe.schemas import MATCH_FEATURES_SCHEMA
from matchframe.sources.files import check_no_path_overlap
from matchframe.sources.tables import read_table, write_table

CATEGORY_COLUMNS = ("home_team", "away_team", "ls_winner")


def run_encoder_fit(
    spark: SparkSession,
    source: str,
    encoder: str,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    last_season: int | None = None,
) -> DataFrame:
    """Fit and save a one-hot encoder for a feature table's categorical columns, and return its indicators."""
    check_no_path_overlap(spark, [source], [encoder])
    features = read_table(spark, source, MATCH_FEATURES_SCHEMA)
    train_df = (
        features
        if last_season is None
        else features.filter(col("season") <= last_season)
    )
    fitted_encoder = CategoryEncoder.fit(train_df, columns)
    fitted_encoder.save(encoder)
    return fitted_encoder.indicators


def run_encoding(
    spark: SparkSession,
    source: str,
    encoder: str,
    output: str,
    first_season: int | None = None,
) -> DataFrame:
    """Apply a saved ``encoder`` and write each match's active one-hot indices and the vector width."""
    check_no_path_overlap(spark, [source, encoder], [output])
    fitted_encoder = CategoryEncoder.load(spark, encoder)
    features = read_table(spark, source, MATCH_FEATURES_SCHEMA)
    filtered = (
        features
        if first_season is None
        else features.filter(col("season") >= first_season)
    )
    input_df = filtered.select(
        "match_id",
        lit(fitted_encoder.width).cast("bigint").alias("width"),
        *fitted_encoder.columns
    )
    return write_table(
        fitted_encoder.with_indices(input_df).drop(*fitted_encoder.columns), output
    )
