"""Cluster utilities for jobs: shared scratch storage, task sizing and concurrent actions.

Intermediate results are stored as Parquet tables under ``spark.checkpoint.dir``. They survive executor loss,
truncate the lineage of iterative jobs and give the optimiser accurate sizes for join planning.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchframe.sources.files import Location

TASK_ROWS_SETTING = "spark.matchframe.taskRows"
DEFAULT_TASK_ROWS = 500_000
POOL_PROPERTY = "spark.scheduler.pool"
_OWN_POOLS = "matchframe-action"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 128 << 20
# Minimum input size that justifies the overhead of a separate task.
_LEAST_TASK_BYTES = 1 << 20

_scratch_scope = ContextVar("scratch_scope", default=f"matchframe-{uuid.uuid4().hex}")
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_local_folder_lock = Lock()
# Maps (session, config key) to the original value followed by each active override.
_held_settings: dict[tuple[SparkSession, str], dict[object, str | int]] = {}
_settings_lock = Lock()


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group per task. Larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="matchframe-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        with _local_folder_lock:
            base_dir = _get_local_temp_folder().name
    return f"{base_dir.rstrip('/')}/{_scratch_scope.get()}"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under this run's scratch root."""
    return f"{_get_scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete the scratch data of this run or scope, invalidating any DataFrames that read from it."""
    Location(spark, _get_scratch_root(spark)).remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope whose scratch data is deleted on exit."""
    token = _scratch_scope.set(f"matchframe-{uuid.uuid4().hex}")
    try:
        yield
    finally:
        scratch_root = _get_scratch_root(spark)
        _scratch_scope.reset(token)
        Location(spark, scratch_root).remove()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark config value. Overrides from multiple threads may overlap."""
    token = object()
    with _settings_lock:
        value_stack = _held_settings.setdefault(
            (spark, name), {None: spark.conf.get(name)}
        )
        value_stack[token] = value
    try:
        spark.conf.set(name, value)
        yield
    finally:
        with _settings_lock:
            del value_stack[token]
            if len(value_stack) == 1:
                del _held_settings[spark, name]
            spark.conf.set(name, next(reversed(value_stack.values())))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query, so disk usage does not accumulate across job steps."""
    return session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    Also useful for a lookup table aggregated by its join key. Joined directly, that table needs no
    further shuffle, which prevents Spark from splitting a skewed key on the other side.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "table")
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _scratch_tables[materialized_df] = folder
    return materialized_df


def measure(df: DataFrame, **aggregates: str) -> dict[str, Any]:
    """Evaluate named SQL aggregates over all rows."""
    return (
        df.selectExpr(*[f"{sql} AS `{name}`" for name, sql in aggregates.items()])
        .first()
        .asDict()
    )


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return named SQL aggregates computed during the write."""
    observation = Observation()
    metric_exprs = [expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(df, rows="count(*)")
    return materialized_df, metrics["rows"]


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables created by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        Location(table.sparkSession, _scratch_tables.pop(table)).remove()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan for expensive per-row work, unless it already has a partition per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def read_parquet_parallel(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet for expensive per-row work, repartitioning a single file that may have only one row group.

    One task reads a whole row group regardless of the number of splits. Folders and larger files are not shuffled.
    """
    df = spark.read.parquet(path)
    location = Location(spark, path)
    file_size = location.size() if location.is_file() else 0
    num_partitions = min(
        spark.sparkContext.defaultParallelism, file_size // _LEAST_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and file_size <= _ROW_GROUP_BYTES
        else df
    )


def run_concurrently(spark: SparkSession, calls: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Under the fair scheduler each action gets an equal share of the cores, so a series of short jobs does
    not queue behind another action's long stages. A scheduler pool set by the caller is preserved.
    """
    parent_pool = spark.sparkContext.getLocalProperty(POOL_PROPERTY) or _OWN_POOLS

    def run_in_pool(index: int, call: Callable[[], Any]) -> Any:
        if parent_pool.startswith(_OWN_POOLS):
            spark.sparkContext.setLocalProperty(POOL_PROPERTY, f"{parent_pool}.{index}")
        return call()

    with ThreadPoolExecutor(max_workers=8) as thread_pool:
        futures = [
            thread_pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_pool),
                index,
                call,
            )
            for index, call in enumerate(calls)
        ]
        return [future.result() for future in futures]


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, such as a report of model scores."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
