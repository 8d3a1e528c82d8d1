"""Feature table profiling: value counts, column statistics and correlations with each outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, inline, lit, struct
from pyspark.sql.types import NumericType, StringType, StructField

from matchframe.operators.columns import (
    OUTCOME_INDICATORS,
    numeric_columns,
    outcome_indicators,
)
from matchframe.operators.correlation import correlations_sql
from matchframe.operators.distributions import column_name_sql
from matchframe.runtime import small_table
from matchframe.schemas import MISSING_SENTINEL

# Columns for which the summary reports value counts.
_VALUE_COUNT_COLUMNS = ("season", "winner")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each non-null value of ``column``, most frequent first."""
    counts = (
        df.dropna(subset=[column]).groupBy(column).agg(expr("count(*) AS row_count"))
    )
    return counts.orderBy(desc("row_count"), column)


def _numeric_proxy_sql(field: StructField) -> str:
    """Build SQL that maps a column to a double, preserving nulls and the missing-value sentinel."""
    column = f"`{field.name}`"
    if isinstance(field.dataType, NumericType):
        return f"double({column})"
    is_sentinel = (
        f"{column} = '{MISSING_SENTINEL}'"
        if isinstance(field.dataType, StringType)
        else "false"
    )
    return f"CASE WHEN {is_sentinel} THEN {MISSING_SENTINEL}D WHEN {column} IS NOT NULL THEN 0D END"


def table_profile(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: position, type, non-null count, sentinel count and numeric range."""
    column_metadata = small_table(
        df.sparkSession,
        [
            (
                field.name,
                position,
                field.dataType.simpleString(),
                isinstance(field.dataType, NumericType),
            )
            for position, field in enumerate(df.schema, start=1)
        ],
        "column_name string, position bigint, data_type string, is_numeric boolean",
    )
    count_aggs = {
        "row_count": "count(*)",
        "non_null": "count(value)",
        "markers": f"count_if(value = {MISSING_SENTINEL})",
    }
    range_aggs = {"min_value": "min(value)", "max_value": "max(value)"}
    # Five aggregates over unpivoted values are much faster than five per column, which exceed codegen limits.
    stats = (
        df.selectExpr(
            f"posexplode(array({', '.join(map(_numeric_proxy_sql, df.schema))})) AS (place, value)"
        )
        .groupBy("place")
        .agg(
            *[
                expr(f"{sql} AS {name}")
                for name, sql in (count_aggs | range_aggs).items()
            ]
        )
    )
    return column_metadata.join(stats, expr("position = place + 1"), "left").selectExpr(
        "column_name",
        "position",
        "data_type",
        *[f"nvl({name}, 0) AS {name}" for name in count_aggs],
        *[f"IF(is_numeric, {name}, NULL) AS {name}" for name in range_aggs],
    )


def column_figures(features: DataFrame) -> DataFrame:
    """Compute each column's non-null count (``filled``), range (``lo``, ``hi``) and ``correlations`` in one scan.

    Correlations are against the outcome indicators, which are also profiled as columns. Season and
    winner get one row per distinct value (``label``).
    """
    with_indicators = outcome_indicators(features)
    label_cases = " ".join(
        f"WHEN {with_indicators.columns.index(name)} THEN string({name})"
        for name in _VALUE_COUNT_COLUMNS
    )
    unpivot_sql = f"posexplode(array({', '.join(map(_numeric_proxy_sql, with_indicators.schema))})) AS (place, value)"
    agg_exprs = ["count(value) AS filled", "min(value) AS lo", "max(value) AS hi"]
    return (
        with_indicators.selectExpr(
            *_VALUE_COUNT_COLUMNS, *OUTCOME_INDICATORS, unpivot_sql
        )
        .groupBy("place", expr(f"CASE place {label_cases} END AS label"))
        .agg(
            *map(expr, agg_exprs),
            expr(
                f"{correlations_sql('value', list(OUTCOME_INDICATORS))} AS correlations"
            ),
        )
        .selectExpr(
            f"{column_name_sql('place', with_indicators.columns)} AS name",
            "* EXCEPT (place)",
        )
    )


def feature_summary(
    features: DataFrame, column_stats: DataFrame | None = None
) -> DataFrame:
    """Rank features by their correlation with each outcome, and count seasons, winners and non-null values.

    Each ``section`` contains ``item`` and ``value`` rows, ranked by value in ``position``. All sections
    are derived from :func:`column_figures`; pass ``column_stats`` to reuse a materialized result.
    """
    name = col("name")
    label = col("label")
    non_null_count = col("filled").cast("double")

    def build_entry(
        condition: Column, section: Column, item: Column, value: Column
    ) -> Column:
        return struct(
            condition.alias("applies"),
            section.alias("section"),
            item.alias("item"),
            value.alias("value"),
        )

    entries = [
        build_entry(
            name.isin(*numeric_columns(features).columns, target),
            lit(target),
            name,
            col("correlations")[index],
        )
        for index, target in enumerate(OUTCOME_INDICATORS)
    ]
    entries.append(build_entry(label.isNotNull(), name, label, non_null_count))
    entries.append(
        build_entry(name.isin(features.columns), lit("non_null"), name, non_null_count)
    )
    exploded = (
        column_figures(features) if column_stats is None else column_stats
    ).select(inline(array(*entries)))
    # An empty table produces no statistics, so default each column's non-null count to zero.
    zero_counts = [("non_null", column, 0.0) for column in features.columns]
    rank_window = (
        "OVER (PARTITION BY section ORDER BY round(value, 9) DESC NULLS LAST, item)"
    )
    return (
        small_table(
            features.sparkSession,
            zero_counts,
            "section string, item string, value double",
        )
        .union(exploded.filter("applies").drop("applies"))
        .groupBy("section", "item")
        .agg(F.sum("value").alias("value"))
        .selectExpr("*", f"bigint(row_number() {rank_window}) AS position")
    )
