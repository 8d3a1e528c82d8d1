"""Inspect Spark physical plans."""

import io
import re
from contextlib import redirect_stdout


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def capture_plans(monkeypatch, spark):
    """Patch ``DataFrame.collect`` and ``DataFrame.write`` to append each physical plan to the returned list."""
    plans, df_class = [], type(spark.range(0))
    collect = df_class.collect
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "collect", lambda df: plans.append(_get_plan_tree(df)) or collect(df)
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(_get_plan_tree(df)) or write(df)),
    )
    return plans


def _get_plan_tree(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def assert_distributed(df):
    """Assert that the plan has no Cartesian products, nested loop joins or unpartitioned windows."""
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )
