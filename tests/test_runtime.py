from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchframe import runtime
from tests.support.plans import get_physical_plan


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    scratch_df, row_count = runtime.materialize_with_count(spark.range(10))
    assert row_count == scratch_df.count() == 10
    assert all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path)
        for file in scratch_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_folder(cluster_session, "table")


def test_only_scratch_tables_can_be_dropped(spark, odd_dir):
    scratch_df = runtime.materialize(spark.range(3))
    file = Path(urlparse(scratch_df.inputFiles()[0]).path)
    runtime.drop_scratch_tables(scratch_df)
    assert not file.exists()
    with pytest.raises(KeyError):
        runtime.drop_scratch_tables(spark.read.parquet(f"{odd_dir}/fixtures.parquet"))


def test_scratch_scope_drops_only_its_own_tables_across_threads(spark):
    def create_scratch_file():
        return Path(urlparse(runtime.materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = create_scratch_file()
    with runtime.scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *runtime.run_concurrently(spark, [create_scratch_file]),
        ]
    assert [
        file.exists() for file in (existing_file, *scoped_files, create_scratch_file())
    ] == [True, False, False, True]


def test_concurrent_calls_preserve_result_order_and_propagate_errors(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(size).count for size in (5, 1, 3)]
    ) == [5, 1, 3]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_shuffle_cleanup_is_enabled_only_inside_context(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with runtime.shuffle_cleanup(spark):
        scratch_df = runtime.materialize(spark.range(10).distinct())
        assert spark.conf.get(config_key) == "true"
    assert (spark.conf.get(config_key), scratch_df.count()) == ("false", 10)


def test_parallel_read_repartitions_only_single_file_within_size_thresholds(
    spark, tmp_path, monkeypatch
):
    file = tmp_path / "rows.parquet"
    pq.write_table(pa.table({"id": range(1000)}), file)

    def is_repartitioned(path):
        df = runtime.read_parquet_parallel(spark, str(path))
        assert sorted(row.id for row in df.collect()) == list(range(1000))
        return "Exchange" in get_physical_plan(df)

    assert not is_repartitioned(file)
    monkeypatch.setattr(runtime, "_LEAST_TASK_BYTES", 100)
    assert (is_repartitioned(file), is_repartitioned(tmp_path)) == (
        spark.sparkContext.defaultParallelism > 1,
        False,
    )
    monkeypatch.setattr(runtime, "_ROW_GROUP_BYTES", 1000)
    assert not is_repartitioned(file)


def test_concurrent_calls_use_separate_scheduler_pools_unless_caller_sets_one(spark):
    def get_pool():
        return spark.sparkContext.getLocalProperty(runtime.POOL_PROPERTY)

    def run_nested(pool_name=None):
        spark.sparkContext.setLocalProperty(
            runtime.POOL_PROPERTY, pool_name or get_pool()
        )
        return runtime.run_concurrently(spark, [get_pool, get_pool])

    outer_pool, nested_pools, inherited_pools = runtime.run_concurrently(
        spark, [get_pool, run_nested, lambda: run_nested("nightly")]
    )
    assert (len({outer_pool, *nested_pools} - {None}), inherited_pools, get_pool()) == (
        3,
        ["nightly"] * 2,
        None,
    )
