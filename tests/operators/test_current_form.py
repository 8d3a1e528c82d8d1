import math

from matchframe.operators.form import current_form, dated_entries
from matchframe.queries.inputs import archive
from matchframe.runtime import materialize_with_count
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan


def test_large_input_is_repartitioned_before_aggregation(
    spark, medium_dir, limit_tasks
):
    entries_df, row_count = materialize_with_count(
        dated_entries(archive(spark, medium_dir))
    )
    limit_tasks(10_000)
    form_df = current_form(entries_df, rows=row_count)
    num_partitions = max(
        math.ceil(row_count / 10_000), spark.sparkContext.defaultParallelism
    )
    assert f", {num_partitions}), REPARTITION_BY_NUM" in get_physical_plan(form_df)
    assert get_physical_plan(form_df).count("hashpartitioning") == 1
    assert_same_rows(form_df, current_form(entries_df))
