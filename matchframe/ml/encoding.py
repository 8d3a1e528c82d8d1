"""One-hot encoding that is fitted once, so that new data gets exactly the columns that a model was trained on.

The vocabulary is a DataFrame, indexed and joined by Spark, so columns may have any cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    posexplode,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from matchframe.operators.ordering import rank_within
from matchframe.operators.skew import HotKeys, join_on
from matchframe.runtime import materialize_with_metrics, small_table
from matchframe.schemas import MISSING_SENTINEL
from matchframe.sources.files import check_safe_to_overwrite, staged

_SETTINGS = "columns array<string>, missing string, width bigint, sizes array<bigint>"
# Broadcast threshold for a column's vocabulary, and the estimated overhead per value on top of its string length.
_MOST_BROADCAST_BYTES = 32 << 20
_BYTES_PER_VALUE = 64


def _category(name: str, missing: str | None) -> Column:
    return coalesce(col(f"`{name}`").cast("string"), lit(missing))


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encoder whose materialized ``indicators`` map each ``column`` and ``value`` to a zero-based ``index``.

    Indices are ordered by column and then by value in code point order. ``width`` is the number of indicators,
    and ``sizes`` holds each column's vocabulary size in bytes. Values are compared exactly. Nulls are encoded as
    the string ``missing``, or set no indicator if that is None. Unseen values set no indicator.
    """

    indicators: DataFrame
    columns: Sequence[str]
    missing: str | None
    width: int
    sizes: Sequence[int]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        missing: str | None = str(MISSING_SENTINEL),
    ) -> "CategoryEncoder":
        """Build the vocabulary of ``columns`` in one scan, with no minimum frequency."""
        values = array(*[_category(name, missing) for name in columns]).cast(
            "array<string>"
        )
        distinct_df = (
            rows.select(posexplode(values).alias("place", "value")).dropna().distinct()
        )
        ranked_df = rank_within(
            distinct_df.withColumn("whole", lit(0)), ["whole"], ["place", "value"]
        )
        column_name = lit(list(columns)).cast("array<string>")[col("place")]
        size_sql = f"octet_length(value) + {_BYTES_PER_VALUE}"
        size_aggs = {
            f"size_{i}": f"nvl(sum(IF(place = {i}, {size_sql}, 0)), 0)"
            for i in range(len(columns))
        }
        indicators, metrics = materialize_with_metrics(
            ranked_df.select(
                "place",
                column_name.alias("column"),
                "value",
                (col("rank") - 1).alias("index"),
            ),
            width="count(*)",
            **size_aggs,
        )
        return cls(
            indicators.drop("place"),
            list(columns),
            missing,
            metrics["width"],
            list(map(metrics.get, size_aggs)),
        )

    def save(self, path: str) -> None:
        """Write the ``indicators`` and ``settings`` tables under ``path``, replacing any saved encoder as a unit."""
        spark = self.indicators.sparkSession
        settings = [(self.columns, self.missing, self.width, self.sizes)]
        check_safe_to_overwrite(spark, path, "indicators", "settings")
        with staged(spark, path) as staging_path:
            self.indicators.orderBy("index").write.parquet(f"{staging_path}/indicators")
            small_table(spark, settings, _SETTINGS).write.parquet(
                f"{staging_path}/settings"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryEncoder":
        """Load an encoder written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/indicators"),
            *spark.read.parquet(f"{path}/settings").first(),
        )

    def with_indices(self, rows: DataFrame, key: str = "match_id") -> DataFrame:
        """Add ``<column>_index``, the index of each column's active indicator, or null if there is none.

        If a column's vocabulary is too large to broadcast, its hot keys are salted by ``key`` to avoid join skew.
        """
        encoded_df = rows
        for name, size_bytes in zip(self.columns, self.sizes, strict=True):
            join_key = _category(name, self.missing).alias("_value")
            vocabulary_df = self.indicators.filter(col("column") == name)
            lookup_df = vocabulary_df.select(
                col("value").alias("_value"), col("index").alias(f"{name}_index")
            )
            keyed_df = encoded_df.drop(f"{name}_index").select("*", join_key)
            if size_bytes <= _MOST_BROADCAST_BYTES:
                joined_df = join_on(keyed_df, broadcast(lookup_df), ["_value"], "left")
            else:
                joined_df = HotKeys.find(rows.select(join_key), ["_value"]).left_join(
                    keyed_df, lookup_df, ["_value"], deal_by=key
                )
            encoded_df = joined_df.drop("_value")
        return encoded_df

    def with_vector(
        self, rows: DataFrame, output: str = "categories", key: str = "match_id"
    ) -> DataFrame:
        """Add all indicators as one sparse vector column for MLlib estimators and ``VectorAssembler``."""
        indices = array_compact(array(*[f"`{name}_index`" for name in self.columns]))
        ones = array_repeat(lit(1.0), size(indices))
        fields = {
            "type": lit(0),
            "size": lit(self.width),
            "indices": indices,
            "values": ones,
        }
        vector_struct = struct(
            struct(*[field.alias(name) for name, field in fields.items()]).alias(
                "vector"
            )
        )
        # Spark cannot cast a struct to VectorUDT, so round-trip through JSON.
        vector = from_json(
            to_json(vector_struct), StructType([StructField("vector", VectorUDT())])
        )["vector"]
        return self.with_indices(rows, key).select(
            *[f"`{name}`" for name in rows.columns], vector.alias(output)
        )

    def with_columns(self, rows: DataFrame, max_width: int = 1000) -> DataFrame:
        """Replace the encoded columns with one 0/1 column ``<column>_<value>`` per indicator.

        Raises ValueError for more than ``max_width`` indicators, since each becomes part of the query plan.
        """
        if self.width > max_width:
            raise ValueError(
                f"{self.width} values are too many for a column each; use indices or a vector"
            )
        indicators = {
            f"{name}_{value}": _category(name, self.missing)
            .eqNullSafe(value)
            .cast("double")
            for name, value, _ in self.indicators.orderBy("index").take(self.width)
        }
        passthrough_columns = [
            f"`{name}`"
            for name in rows.columns
            if name not in (*self.columns, *indicators)
        ]
        return rows.select(
            *passthrough_columns,
            *[indicator.alias(name) for name, indicator in indicators.items()],
        )
