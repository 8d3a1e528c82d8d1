"""Deterministic splits, folds and samples.

Rows are ordered by the MD5 digest of a seed and their key. Results have exact sizes and are independent
of input order and partitioning, so a retried task cannot move a row between sets.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from matchframe.operators.ordering import rank_within
from matchframe.operators.skew import HotKeys
from matchframe.runtime import materialize_with_metrics, task_rows

SEED = 101
TEST_SIZE = 0.2

# Hex digits added to the digest prefix on each boundary search pass, giving at most 4096 buckets.
_PREFIX_DIGITS = 3
# Hex digits used to split each group into 65,536 uniform buckets for ranking.
_BUCKET_DIGITS = 4


def hash_with_seed(key: str, seed: int = SEED) -> Column:
    """Return the seeded MD5 digest of ``key``, used as a pseudorandom sort key."""
    return expr(f"md5(concat('{seed}:', `{key}`))")


def _find_split_boundary(keys: DataFrame, share: Fraction) -> tuple[str, int] | None:
    """Return the digest and key at the ``share`` quantile in hash order, or None if that selects no rows.

    Counts per digest prefix narrow the search, so only one small bucket needs to be sorted.
    """
    max_task_rows = task_rows(keys.sparkSession)
    prefix = ""
    target_rank = None
    while True:
        candidates = keys.filter(col("digest").startswith(prefix))
        buckets = (
            candidates.groupBy(
                substring("digest", 1, len(prefix) + _PREFIX_DIGITS).alias("prefix")
            )
            .count()
            .toArrow()
        )
        counts = sorted(
            zip(
                buckets["prefix"].to_pylist(), buckets["count"].to_pylist(), strict=True
            )
        )
        if target_rank is None:
            target_rank = math.ceil(share * sum(row_count for _, row_count in counts))
        if target_rank == 0:
            return None
        for prefix, row_count in counts:
            if target_rank <= row_count:
                break
            target_rank -= row_count
        if row_count <= max_task_rows or len(prefix) == 32:
            leading_rows = (
                keys.filter(col("digest").startswith(prefix))
                .orderBy("digest", "key")
                .limit(target_rank)
            )
            return tuple(leading_rows.agg(F.max(struct("digest", "key"))).first()[0])


def train_test_split(
    df: DataFrame, key: str = "match_id", test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly ``ceil(test_size * n)`` rows and ``train`` for the rest.

    Each row is compared with a single boundary row, so the table itself is never shuffled.
    """
    digest = hash_with_seed(key, seed)
    boundary = _find_split_boundary(
        df.select(digest.alias("digest"), col(key).alias("key")),
        Fraction(str(test_size)),
    )
    if boundary is None:
        return df.withColumn("split", lit("train"))
    # This predicate order short-circuits, so the digest is computed only once for most rows.
    is_test = (digest <= boundary[0]) & (
        (col(key) <= boundary[1]) | (digest < boundary[0])
    )
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def bounded_sample(
    df: DataFrame,
    row_count: int,
    max_rows: int,
    key: str = "match_id",
    seed: int = SEED,
) -> DataFrame:
    """Add the seeded key hash as ``lot`` and keep up to ``max_rows`` rows with the lowest hashes.

    ``row_count`` is the size of ``df``. Hashes are uniform, so nearly all other rows are filtered out during the scan.
    """
    hashed = df.withColumn("lot", xxhash64(lit(seed), key))
    if row_count <= max_rows:
        return hashed
    fraction = min((max_rows + 10 * math.sqrt(max_rows) + 50) / row_count, 1.0)
    return (
        hashed.filter(col("lot") <= (2 * fraction - 1) * 2.0**63)
        .orderBy("lot")
        .limit(max_rows)
    )


def _with_hash_bucket(df: DataFrame, key: str, seed: int) -> DataFrame:
    return df.withColumn("digest", hash_with_seed(key, seed)).selectExpr(
        "*", f"left(digest, {_BUCKET_DIGITS}) AS bucket"
    )


def _bucket_sizes(bucketed: DataFrame, group_col: str) -> DataFrame:
    """Return each bucket's row count (``rows``) and offset within its group (``rows_before``)."""
    sizes = bucketed.groupBy(group_col, "bucket").agg(expr("count(*) AS rows"))
    return sizes.selectExpr(
        "*",
        f"sum(rows) OVER (PARTITION BY `{group_col}` ORDER BY bucket) - rows AS rows_before",
    )


def stratified_folds(
    df: DataFrame,
    fold_counts: Sequence[int],
    key: str = "match_id",
    label: str = "label",
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold_of_<k>`` for each k, assigning each label's rows to k folds round-robin in hash order.

    Rows are numbered within their bucket, so no task sorts a whole class. If even a bucket is too large
    for one task, the classes are split into as many sorted ranges as needed. Labels must not be null.
    """
    bucketed = _with_hash_bucket(df, key, seed)
    sizes, metrics = materialize_with_metrics(
        _bucket_sizes(bucketed, label), rows="nvl(max(rows), 0)"
    )
    if metrics["rows"] > task_rows(df.sparkSession):
        ranked = rank_within(bucketed, [label], ["digest", key], "place")
    else:
        # The bucket comes first because Spark sorts fastest when the leading key has high cardinality.
        bucket_rank_sql = f"row_number() OVER (PARTITION BY bucket, `{label}` ORDER BY digest, `{key}`)"
        ranked = bucketed.join(sizes, ["bucket", label]).selectExpr(
            *df.columns, f"rows_before + {bucket_rank_sql} AS place"
        )
    return ranked.selectExpr(
        *df.columns, *[f"(place - 1) % {k} AS fold_of_{k}" for k in fold_counts]
    )


def sample_per_group(
    df: DataFrame, group_col: str, size: int, key: str = "match_id", seed: int = SEED
) -> DataFrame:
    """Sample the first ``size`` rows per group in hash order, adding a ``weight`` that sums to the group's row count.

    Bucket sizes determine each group's cutoff bucket, so only the rows up to that bucket are ranked.
    """
    bucketed = _with_hash_bucket(df, key, seed)
    cutoffs, metrics = materialize_with_metrics(
        _bucket_sizes(bucketed, group_col)
        .groupBy(group_col)
        .agg(
            expr(f"max(bucket) FILTER (WHERE rows_before < {size}) AS last_bucket"),
            expr(f"sum(rows) / least(sum(rows), {size}) AS weight"),
        ),
        rows=f"nvl(max(weight), 0) * {size}",
    )
    return (
        HotKeys.among(df, metrics["rows"], [group_col])
        .left_join(bucketed, cutoffs, [group_col], null_safe=[group_col], deal_by=key)
        .filter("bucket <= last_bucket")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(group_col).orderBy("digest", key)),
        )
        .filter(f"place <= {size}")
        .select(*df.columns, "weight")
    )
