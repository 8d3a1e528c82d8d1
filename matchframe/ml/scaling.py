"""Min-max scaling of named columns.

MLlib's scaler maps a constant column to 0.5 and works on vectors. Here a constant column becomes 0,
and columns keep their names so that they can be selected individually and inverse-transformed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


def double_sql(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


@dataclass(frozen=True)
class Scaler:
    """Maps each column's ``low`` to 0 and ``high`` to 1. Out-of-range values are not clipped."""

    columns: tuple[str, ...]
    low: tuple[float, ...]
    high: tuple[float, ...]

    @property
    def span(self) -> tuple[float, ...]:
        """Each column's range. A zero range is treated as 1."""
        return tuple(
            high - low or 1.0 for low, high in zip(self.low, self.high, strict=True)
        )

    @classmethod
    def between(
        cls, columns: Sequence[str], low: Sequence[float], high: Sequence[float]
    ) -> "Scaler":
        """Create a scaler from known minimum and maximum values."""
        return cls(tuple(columns), tuple(map(float, low)), tuple(map(float, high)))

    @classmethod
    def identity(cls, columns: Sequence[str]) -> "Scaler":
        """Create a scaler that leaves values unchanged."""
        return cls.between(columns, [0.0] * len(columns), [1.0] * len(columns))

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler by computing each column's minimum and maximum in one scan of ``df``."""
        aggs = [
            f"array({', '.join(f'nvl(double({fn}(`{name}`)), 0)' for name in columns)})"
            for fn in ("min", "max")
        ]
        return cls.between(columns, *df.selectExpr(*aggs).first())

    def scaled_sql(self, values: Sequence[str] | None = None) -> list[str]:
        """Return SQL expressions that scale the columns, or the expressions in ``values`` if given."""
        values = values or [f"`{name}`" for name in self.columns]
        return [
            f"({value} - {double_sql(low)}) / {double_sql(span)}"
            for value, low, span in zip(values, self.low, self.span, strict=True)
        ]

    def restored_sql(self) -> list[str]:
        """Return SQL expressions that convert the scaled columns back to their original units."""
        column_ranges = zip(self.columns, self.low, self.span, strict=True)
        return [
            f"`{name}` * {double_sql(span)} + {double_sql(low)}"
            for name, low, span in column_ranges
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their scaled values."""
        return self._replace(df, self.scaled_sql())

    def inverse(self, df: DataFrame) -> DataFrame:
        """Restore the original units of scaled columns."""
        return self._replace(df, self.restored_sql())

    def _replace(self, df: DataFrame, values: Sequence[str]) -> DataFrame:
        exprs = dict(zip(self.columns, values, strict=True))
        return df.selectExpr(
            *[
                f"{exprs[name]} AS `{name}`" if name in exprs else f"`{name}`"
                for name in df.columns
            ]
        )
