"""Convert the feature table into a label and numeric predictors."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from matchframe.functions.outcomes import outcome_label
from matchframe.ml.encoding import CategoryEncoder
from matchframe.schemas import (
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    LABELS,
    MISSING_SENTINEL,
    NUMERIC_FEATURES,
)

# One indicator per value of `ls_winner`. The categories are fixed, so every table produces the same predictors.
LAST_WINNER_INDICATORS = {
    "ls_winner_none": str(MISSING_SENTINEL),
    "ls_winner_away": AWAY_WIN,
    "ls_winner_draw": DRAW,
    "ls_winner_home": HOME_WIN,
}
PREDICTORS = (*NUMERIC_FEATURES, *LAST_WINNER_INDICATORS)

# The final rank leaks future results, so forecasting models must exclude it.
FINAL_RANKS = ("ht_rank", "at_rank")
FORECAST_PREDICTORS = tuple(name for name in PREDICTORS if name not in FINAL_RANKS)


def predictor_sql(name: str) -> str:
    """Return the SQL expression that computes a predictor from the columns of a feature table."""
    if name in LAST_WINNER_INDICATORS:
        return f"double(nvl(ls_winner, '{MISSING_SENTINEL}') = '{LAST_WINNER_INDICATORS[name]}')"
    return f"double(nvl(`{name}`, {MISSING_SENTINEL}))"


def encode_label(df: DataFrame) -> DataFrame:
    """Add ``label``: 2 for a home win, 1 for an away win and 0 otherwise."""
    return df.withColumn("label", outcome_label(col("winner")))


def model_input(
    features_df: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``match_id``, ``label``, the predictors as non-null doubles, and the columns in ``keep``."""
    predictor_exprs = [f"{predictor_sql(name)} AS `{name}`" for name in predictors]
    return encode_label(features_df).selectExpr(
        "match_id", "label", *predictor_exprs, *keep
    )


def one_hot(
    df: DataFrame, columns: Sequence[str], max_categories: int = 1000
) -> DataFrame:
    """Replace string columns with one 0/1 column ``<column>_<value>`` per distinct value, in sorted order.

    The encoder is fitted on ``df`` itself. To give other data the same columns, reuse a fitted CategoryEncoder.
    """
    return CategoryEncoder.fit(df, columns, missing=None).with_columns(
        df, max_categories * len(columns)
    )


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column expected by MLlib estimators."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def add_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives every ``label`` the same total weight and sums to the row count."""
    counts = df.selectExpr(*[f"count_if(label = {label})" for label in LABELS]).first()
    num_classes = sum(count > 0 for count in counts)
    weights = [
        sum(counts) / (num_classes * count) if count else 0.0 for count in counts
    ]
    return df.withColumn("weight", get(lit(weights), col("label").cast("int")))
