"""Skew-tolerant window operations: running totals, lags, ranks, streaks and latest rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    expr,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from matchframe.operators.skew import join_on
from matchframe.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    task_rows,
)

SLICE = "_slice"
MAX_SLICES = 100_000
# Aggregate expression used by `estimate_timeline_bound`.
TIMELINE_BOUND = "3 * (approx_count_distinct(date, 0.15) + 1)"

_UP_TO_THIS_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_BEFORE_THIS_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _sort_column(item: str) -> Column:
    return desc_nulls_last(item[1:]) if item.startswith("-") else asc_nulls_last(item)


def _reverse_sort_column(item: str) -> Column:
    return asc_nulls_first(item[1:]) if item.startswith("-") else desc_nulls_first(item)


def _over_clause_sql(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    sort_exprs = [
        f"`{item[1:]}` DESC" if item.startswith("-") else f"`{item}` NULLS LAST"
        for item in order
    ]
    return f"OVER (PARTITION BY {', '.join(f'`{key}`' for key in keys)} ORDER BY {', '.join(sort_exprs)} {frame})"


def _with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return df.selectExpr("*", *[f"{sql} AS `{name}`" for name, sql in columns.items()])


def _join_null_safe(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality on all keys, matching ``groupBy`` semantics."""
    return join_on(rows, groups, keys, how, null_safe=keys)


def _split_large_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], longest: int | None
) -> tuple[DataFrame, DataFrame | None, int]:
    """Range-partition groups that exceed the per-task row limit into slices.

    Returns the rows of small groups, the rows of large groups with SLICE (or None), and the slice count.
    """
    max_task_rows = task_rows(df.sparkSession)
    if longest is None or longest > max_task_rows:
        df, longest = materialize_with_count(df)
    if longest <= max_task_rows:
        return df, None, 0
    hot_keys, metrics = materialize_with_metrics(
        df.groupBy(*keys).count().filter(f"count > {max_task_rows}"), rows="sum(count)"
    )
    if not metrics["rows"]:
        return df, None, 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_slices = min(
        max(math.ceil(metrics["rows"] / max_task_rows), parallelism), MAX_SLICES
    )
    partitioned = _join_null_safe(df, hot_keys, keys, "semi").repartitionByRange(
        num_slices, *map(_sort_column, [*keys, *order])
    )
    # Range boundaries are sampled, so materialize the rows to keep slice assignments stable.
    return (
        _join_null_safe(df, hot_keys, keys, "anti"),
        materialize(partitioned.withColumn(SLICE, spark_partition_id())),
        num_slices,
    )


def with_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add a SLICE ID that splits each group into task-sized ranges and is non-decreasing in sort order."""
    small_groups, sliced, num_slices = _split_large_groups(
        df, keys, order, longest=None
    )
    unsliced = small_groups.withColumn(SLICE, lit(0))
    return unsliced.unionByName(sliced) if num_slices else unsliced


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, with skew-tolerant window functions.

    A standard window processes a whole group in one task, so it is only used for small groups
    (``short``). Larger groups are range-partitioned into evenly sized slices (``sliced``). Windows run
    within each slice, and the state carried over from earlier slices is precomputed and joined in as
    one row per slice.

    ``order`` lists the sort columns, with a leading ``-`` for descending; nulls sort last. These
    columns must uniquely identify each row within a group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    short: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        longest: int | None = None,
    ) -> "OrderedGroups":
        """Build ordered groups from ``df``.

        ``longest`` is a known upper bound on group size. If it fits in one task, groups are not counted.
        """
        small_groups, sliced, num_slices = _split_large_groups(df, keys, order, longest)
        # Force one task per slice; AQE would otherwise coalesce the partitions based on their size in bytes.
        return cls(
            tuple(keys),
            tuple(order),
            small_groups,
            sliced.repartitionById(num_slices, SLICE) if num_slices else None,
        )

    def frame(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        return (
            self.short
            if self.sliced is None
            else self.short.unionByName(self.sliced.drop(SLICE))
        )

    def derive(self, **columns: str) -> "OrderedGroups":
        """Add columns from row-level SQL expressions."""
        sliced = (
            None if self.sliced is None else _with_sql_columns(self.sliced, columns)
        )
        return replace(
            self, short=_with_sql_columns(self.short, columns), sliced=sliced
        )

    def running(
        self,
        sums: Mapping[str, str] | None = None,
        maxima: Mapping[str, str] | None = None,
    ) -> "OrderedGroups":
        """Add cumulative sums and maxima of SQL expressions per group, including the current row."""
        aggs = {name: ("sum", f"nvl({sql}, 0)") for name, sql in (sums or {}).items()}
        aggs |= {name: ("max", sql) for name, sql in (maxima or {}).items()}
        group_window, slice_window = (
            _over_clause_sql(keys, self.order, _UP_TO_THIS_ROW)
            for keys in (self.keys, self._slice_keys)
        )
        small_groups = _with_sql_columns(
            self.short,
            {name: f"{fn}({sql}) {group_window}" for name, (fn, sql) in aggs.items()},
        )
        if self.sliced is None:
            return replace(self, short=small_groups)
        carry_window = _over_clause_sql(self.keys, [SLICE], _BEFORE_THIS_ROW)
        slice_totals = self.sliced.groupBy(*self._slice_keys).agg(
            *[expr(f"{fn}({sql}) AS `{name}`") for name, (fn, sql) in aggs.items()]
        )
        carry_sql = ", ".join(
            f"{fn}(`{name}`) {carry_window} AS `{name}`"
            for name, (fn, _) in aggs.items()
        )
        merge_templates = {
            "sum": "{} + nvl(_carry.`{}`, 0)",
            "max": "greatest({}, _carry.`{}`)",
        }
        columns = {
            name: merge_templates[fn].format(f"{fn}({sql}) {slice_window}", name)
            for name, (fn, sql) in aggs.items()
        }
        carry_state = _with_sql_columns(
            slice_totals, {"_carry": f"struct({carry_sql})"}
        )
        return replace(
            self, short=small_groups, sliced=self._continued(carry_state, columns)
        )

    def lagged(self, lags: Mapping[str, tuple[str, int]]) -> "OrderedGroups":
        """Add lag columns, specified as ``{name: (column, offset)}``."""
        group_window, slice_window = (
            _over_clause_sql(keys, self.order) for keys in (self.keys, self._slice_keys)
        )
        small_groups = _with_sql_columns(
            self.short,
            {
                name: f"lag(`{column}`, {offset}) {group_window}"
                for name, (column, offset) in lags.items()
            },
        )
        if self.sliced is None:
            return replace(self, short=small_groups)
        # Each slice needs the `max_lag` rows preceding it, so only the last rows of earlier slices are kept.
        max_lag = max(offset for _, offset in lags.values())
        reverse_window = Window.partitionBy(*self._slice_keys).orderBy(
            *map(_reverse_sort_column, self.order)
        )
        carry_window = _over_clause_sql(
            self.keys,
            [SLICE, "-_from_end"],
            f"ROWS BETWEEN {max_lag} PRECEDING AND 1 PRECEDING",
        )
        values = struct(*sorted({column for column, _ in lags.values()})).alias(
            "_values"
        )
        carry_state = (
            self.sliced.select(
                *self._slice_keys,
                values,
                row_number().over(reverse_window).alias("_from_end"),
            )
            .filter(f"_from_end <= {max_lag}")
            .selectExpr("*", f"collect_list(_values) {carry_window} AS _before")
            .groupBy(*self._slice_keys)
            .agg(expr("max_by(_before, _from_end) AS _carry"))
        )
        row_number_sql = f"row_number() {slice_window}"
        columns = {
            name: f"""IF({row_number_sql} > {offset}, lag(`{column}`, {offset}) {slice_window},
                         try_element_at(_carry, {row_number_sql} - {offset + 1}).`{column}`)"""
            for name, (column, offset) in lags.items()
        }
        return replace(
            self, short=small_groups, sliced=self._continued(carry_state, columns)
        )

    def numbered(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        return self.running(sums={name: "1L"})

    def runs(self, value: str) -> "OrderedGroups":
        """Identify streaks of consecutive rows with the same ``value``.

        Adds ``ordinal`` (row number within the group), ``previous`` (the previous row's value),
        ``start_of_streak``, ``streak_id`` and ``streak_counter`` (row number within the streak).
        IDs and row numbers are 1-based.
        """
        return (
            self.numbered("ordinal")
            .lagged({"previous": (value, 1)})
            .derive(start_of_streak=f"ordinal = 1 OR NOT (`{value}` <=> previous)")
            .running(
                sums={"streak_id": "bigint(start_of_streak)"},
                maxima={"streak_start": "IF(start_of_streak, ordinal, NULL)"},
            )
            .derive(streak_counter="ordinal - streak_start + 1")
        )

    @property
    def _slice_keys(self) -> tuple[str, ...]:
        return (*self.keys, SLICE)

    def _continued(
        self, carry_state: DataFrame, columns: Mapping[str, str]
    ) -> DataFrame:
        """Join the per-slice ``carry_state`` to the sliced rows and add ``columns``, which may use ``_carry``."""
        numbered = carry_state.selectExpr(
            *self._slice_keys,
            "_carry",
            f"row_number() {_over_clause_sql(self.keys, [SLICE])} AS _nth",
        )
        # Only a slice's first group can continue from an earlier slice, so at most MAX_SLICES rows are broadcast.
        broadcast_state = broadcast(
            materialize(numbered.filter("_nth > 1").drop("_nth"))
        )
        return _with_sql_columns(
            _join_null_safe(self.sliced, broadcast_state, self._slice_keys, "left"),
            columns,
        ).drop("_carry")


def estimate_timeline_bound(df: DataFrame, keys: Sequence[str] = ("season",)) -> int:
    """Estimate a conservative length bound for any series with up to two rows per ``date`` within ``keys``.

    Kick-off times have low cardinality even when there are many matches, so this narrow scan usually
    shows that the longest team history fits in one task once it is aggregated by kick-off.
    """
    estimates = df.groupBy(*keys).agg(expr(f"{TIMELINE_BOUND} AS bound"))
    return estimates.selectExpr("nvl(max(bound), 0)").first()[0]


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return OrderedGroups.of(df, keys, order).numbered(name).frame()


def number_rows(
    df: DataFrame,
    chunk_keys: Sequence[str],
    sequence_col: str,
    name: str,
    start: int = 0,
) -> DataFrame:
    """Add a global row number, beginning at ``start``, to a materialized DataFrame.

    Rows are numbered by ``chunk_keys`` and then ``sequence_col``, which must be consecutive within
    each chunk. Only one row per chunk is sorted; the resulting offsets are added to ``sequence_col``.
    """
    bounds = df.groupBy(*chunk_keys).agg(
        F.min(sequence_col).alias("_first"), F.max(sequence_col).alias("_last")
    )
    chunks = OrderedGroups.of(
        bounds.withColumn("_whole", lit(0)), ["_whole"], chunk_keys
    )
    cumulative_counts = chunks.running(sums={"_through": "_last - _first + 1"}).frame()
    offsets = materialize(
        cumulative_counts.selectExpr(
            *chunk_keys, f"{start} + _through - _last - 1 AS _offset"
        )
    )
    return (
        df.join(offsets, list(chunk_keys))
        .withColumn(name, col("_offset") + col(sequence_col))
        .drop("_offset")
    )


def streak_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    longest: int | None = None,
) -> DataFrame:
    """Add ``start_of_streak``, ``streak_id`` and ``streak_counter`` for runs of equal ``value``."""
    streaks = OrderedGroups.of(df, keys, order, longest).runs(value).frame()
    return streaks.select(*df.columns, "start_of_streak", "streak_id", "streak_counter")


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    longest: int | None = None,
) -> DataFrame:
    """Return the latest strictly earlier ``history`` row for each distinct key and ``date`` in ``probes``.

    The matched row is returned as the struct ``earlier``, or null if there is none. Ties on date
    resolve to the greatest row by the remaining columns. The inputs are unioned into one series, so
    the cost scales with the sum of their sizes rather than the product.
    """
    value_cols = [name for name in history.columns if name not in (*keys, "date")]
    probe_keys = probes.select(*keys, "date").dropna(subset=list(keys)).distinct()
    history_rows = history.filter("date IS NOT NULL").select(
        *keys, "date", struct("date", *value_cols).alias("row")
    )
    combined = history_rows.unionByName(
        probe_keys, allowMissingColumns=True
    ).selectExpr("*", "row IS NOT NULL AS known")
    series = OrderedGroups.of(combined, keys, ["date", "known"], longest).running(
        maxima={"earlier": "row"}
    )
    return (
        series.frame()
        .filter("NOT known")
        .selectExpr(*keys, "date", "IF(date IS NULL, NULL, earlier) AS earlier")
    )


def sort_rows(
    df: DataFrame, keys: Sequence[str], descending: bool | Sequence[bool] = False
) -> DataFrame:
    """Sort by ``keys`` with nulls last. ``descending`` is either a single flag or one flag per key."""
    directions = (
        [descending] * len(keys) if isinstance(descending, bool) else descending
    )
    return df.orderBy(
        *[
            _sort_column(f"-{key}" if is_desc else key)
            for key, is_desc in zip(keys, directions, strict=True)
        ]
    )


def last_n_rows(
    df: DataFrame, keys: Sequence[str], order: str, n: int = 3
) -> DataFrame:
    """Return the last ``n`` rows per group, including ties, with a 1-based ``recency`` rank.

    Spark applies the limit before the shuffle, so skewed groups are reduced on the map side.
    """
    recency = rank().over(Window.partitionBy(*keys).orderBy(desc(order)))
    ranked = (
        df.dropna(subset=[order])
        .withColumn("recency", recency)
        .filter(f"recency <= {n}")
    )
    return ranked.withColumn("recency", col("recency").cast("bigint"))


def latest_rows(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return all rows with the maximum ``order`` value in their group."""
    return last_n_rows(df, keys, order, n=1).drop("recency")
