"""Salted joins for lookups on skewed keys.

Adaptive query execution detects skew by compressed size. Duplicates of a match compress so well that
they go undetected, so the joins that attach features to matches use row counts instead.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, when, xxhash64
from pyspark.sql.types import StructType

from matchframe.operators.packed import (
    ADDRESS,
    Lookup,
    bucket_count,
    packed_join,
    packed_lookups,
    should_pack,
)
from matchframe.runtime import (
    drop_scratch_tables,
    materialize,
    materialize_with_count,
    task_rows,
)

# A key is hot if its row count exceeds this fraction of the per-task row limit.
_HOT_KEY_FRACTION = 0.1
# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS = 50
# Salt buckets are hashed to tasks, so they must be much smaller than a task to keep tasks balanced.
_SALTS_PER_TASK = 20
_MAX_SALTS = 1_000_000
# Broadcasting this many keys takes about 30 MB.
_MAX_BROADCAST_KEYS = 1_000_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: Collection[str] = (),
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order of ``left``. Keys in ``null_safe`` use null-safe equality."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        f"`{key}` {'<=>' if key in null_safe else '='} `{alias}`"
        for key, alias in aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def _should_use_packed_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], count: int
) -> bool:
    types_match = (
        left.schema[key].dataType == right.schema[key].dataType for key in keys
    )
    return should_pack(left.sparkSession, count) and all(types_match)


def size_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    count: int,
    null_safe: Collection[str] = (),
) -> DataFrame:
    """Join tables of up to about ``count`` rows like :func:`join_on`, compressing the shuffle if they are large."""
    if _should_use_packed_join(left, right, keys, count):
        return packed_join(left, right, keys, how, null_safe, count)
    return join_on(left.drop(ADDRESS), right.drop(ADDRESS), keys, how, null_safe)


@dataclass(frozen=True)
class HotKeys:
    """A materialized table of each hot key's ``_hash`` and number of salt buckets (``_lanes``).

    If there are too many to broadcast, ``table`` holds only the hottest. All other keys get ``other_lanes``
    salt buckets, just enough for the largest of them to fit the per-task limit, so no oversized key is left unsalted.
    ``count`` is the input row count if the input is large enough to need shuffle optimizations, and 0 otherwise.
    """

    table: DataFrame | None = None
    other_lanes: int = 1
    count: int = 0

    @classmethod
    def find(cls, df: DataFrame, *keys: Sequence[str]) -> "HotKeys":
        """Detect hot values of several ``keys`` from one sample. A missed key affects performance, not correctness."""
        max_task_rows = task_rows(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS / (_HOT_KEY_FRACTION * max_task_rows))
        hashes_sql = ", ".join(f"xxhash64({', '.join(key)})" for key in keys)
        counts = (
            df.sample(fraction, seed=0)
            .selectExpr(f"explode(array({hashes_sql})) AS _hash")
            .groupBy("_hash")
            .count()
        )
        num_salts_sql = f"int(least(ceil(count / {fraction * max(max_task_rows / _SALTS_PER_TASK, 1)}D), {_MAX_SALTS})) AS _lanes"
        frequent_keys = counts.filter(
            f"count > {fraction * _HOT_KEY_FRACTION * max_task_rows}"
        )
        hot_keys, num_hot_keys = materialize_with_count(
            frequent_keys.selectExpr("_hash", num_salts_sql)
        )
        if not num_hot_keys:
            drop_scratch_tables(hot_keys)
            return cls()
        if num_hot_keys <= _MAX_BROADCAST_KEYS:
            return cls(hot_keys)
        (salt_cutoff,) = (
            hot_keys.orderBy(desc("_lanes"))
            .limit(_MAX_BROADCAST_KEYS + 1)
            .agg(F.min("_lanes"))
            .first()
        )
        return cls(
            hot_keys.filter(f"_lanes > {salt_cutoff}"),
            math.ceil(salt_cutoff / _SALTS_PER_TASK),
        )

    @classmethod
    def among(cls, df: DataFrame, count: int, *keys: Sequence[str]) -> "HotKeys":
        """Like :meth:`find`, given at most about ``count`` rows per key. Skip sampling if that fits in one task."""
        return cls.find(df, *keys) if count > task_rows(df.sparkSession) else cls()

    @classmethod
    def sized(cls, df: DataFrame, count: int, *keys: Sequence[str]) -> "HotKeys":
        """Like :meth:`among` for a table of ``count`` rows. If it is large, its joins and aggregations shuffle less."""
        return (
            replace(cls.find(df, *keys), count=count)
            if count > task_rows(df.sparkSession)
            else cls()
        )

    def marked(self, df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether a row's ``keys`` are in the hot-key table."""
        if self.table is None:
            return df.withColumn(flag_col, lit(False))
        joined = df.join(
            broadcast(self.table), expr(f"_hash = xxhash64({', '.join(keys)})"), "left"
        )
        return joined.selectExpr(
            "* EXCEPT (_hash, _lanes)", f"_hash IS NOT NULL AS `{flag_col}`"
        )

    def summed(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``aggregate``, which sums by ``group_cols`` and additional keys, before a window over each group.

        Few rows share the additional keys, so a large table is shuffled only once, by group. Only hot groups
        are also pre-aggregated before that shuffle, so ``aggregate`` must accept its own output.
        """
        if not self.count or self.other_lanes > 1:
            return aggregate(df)
        if self.table is not None:
            flagged = self.marked(df, group_cols, "_hot")
            hot_totals = aggregate(flagged.filter("_hot"))
            df = (
                flagged.filter("NOT _hot").select(*hot_totals.columns).union(hot_totals)
            )
        return aggregate(
            df.repartition(bucket_count(df.sparkSession, self.count), *group_cols)
        )

    def summed_anew(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Like :meth:`summed`, but re-detect hot keys, since a derived DataFrame may be skewed differently."""
        if not self.count:
            return aggregate(df)
        materialized = materialize(df)
        return replace(self.find(materialized, group_cols), count=self.count).summed(
            materialized, group_cols, aggregate
        )

    def left_join(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        null_safe: Collection[str] = (),
        deal_by: str = "match_id",
        together: str | None = None,
    ) -> DataFrame:
        """Left join, salting hot keys in ``left`` by hashing ``deal_by`` and replicating their ``right`` rows per salt.

        ``together`` is one of the join keys that was also sampled on its own. Rows that share a non-hot
        value of it are co-located in the shuffle, which improves compression.
        """
        salted = self._routed(left, keys, left.schema, together, deal_by)
        replicated = self._routed(right, keys, left.schema, together)
        return size_aware_join(
            salted, replicated, self._with_lane(keys), "left", self.count, null_safe
        ).drop("_lane")

    def left_joins(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        lookups: Sequence[Lookup],
        null_safe: Collection[str] = (),
    ) -> DataFrame:
        """Apply one :meth:`left_join` per lookup. ``keys`` are columns of ``right``; the first is the co-location key."""
        types_match = (
            left.schema[lookup.names[key]].dataType == right.schema[key].dataType
            for lookup in lookups
            for key in keys
        )
        if not (
            should_pack(left.sparkSession, self.count)
            and self.other_lanes == 1
            and all(types_match)
        ):
            for aliases, predicate, _ in lookups:
                lookup_df = right.filter(predicate).selectExpr(
                    *[f"{name} AS {alias}" for name, alias in aliases.items()]
                )
                join_keys = [aliases[key] for key in keys]
                null_safe_keys = [aliases[key] for key in keys if key in null_safe]
                left = self.left_join(
                    left, lookup_df, join_keys, null_safe_keys, together=join_keys[0]
                )
            return left
        routed_lookups = []
        for i, (aliases, predicate, _) in enumerate(lookups):
            join_keys = [aliases[key] for key in keys]
            salt_col = f"_lane_{i}"
            address_col = f"{ADDRESS}_{i}"
            left = self._routed(
                left, join_keys, left.schema, join_keys[0], deal_by="match_id"
            )
            left = left.withColumnsRenamed({"_lane": salt_col, ADDRESS: address_col})
            routed_lookups.append(
                Lookup(
                    aliases if self.table is None else {**aliases, "_lane": salt_col},
                    predicate,
                    address_col,
                )
            )
        replicated = self._routed(right, keys, right.schema, keys[0])
        joined = packed_lookups(
            left,
            replicated,
            self._with_lane(keys),
            routed_lookups,
            null_safe,
            self.count,
        )
        return joined.drop(*[f"_lane_{i}" for i in range(len(lookups))])

    def _with_lane(self, keys: Sequence[str]) -> list[str]:
        return list(keys) if self.table is None else [*keys, "_lane"]

    def _routed(
        self,
        df: DataFrame,
        keys: Sequence[str],
        schema: StructType,
        together: str | None,
        deal_by: str | None = None,
    ) -> DataFrame:
        """Add the salt (``_lane``) and ADDRESS columns as needed. Without ``deal_by``, replicate each row per salt."""
        if self.table is not None:
            # Equal numbers of different widths hash differently, so cast both sides to the same types.
            cast_keys_sql = ", ".join(
                f"try_cast(`{key}` AS {schema[key].dataType.simpleString()})"
                for key in keys
            )
            num_salts_sql = f"nvl(_lanes, {self.other_lanes})"
            salt_sql = (
                f"pmod(hash(`{deal_by}`), {num_salts_sql})"
                if deal_by
                else f"explode(sequence(0, {num_salts_sql} - 1))"
            )
            joined = df.join(
                broadcast(self.table),
                expr(f"_hash = xxhash64({cast_keys_sql})"),
                "left",
            )
            df = joined.selectExpr("* EXCEPT (_hash, _lanes)", f"{salt_sql} AS _lane")
        if together and self.count and self.other_lanes == 1:
            full_key_hash, colocation_hash = (
                xxhash64(*self._with_lane(columns)) for columns in (keys, [together])
            )
            address = when(col("_hot"), full_key_hash).otherwise(colocation_hash)
            df = (
                self.marked(df, [together], "_hot")
                .withColumn(ADDRESS, address)
                .drop("_hot")
            )
        return df
