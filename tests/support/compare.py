"""Compare Spark results with SQL results and with each other, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa

from matchframe.schemas import TABLE_SCHEMAS


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table):
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns and rows, with a 1e-9 float tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(
        expected.select(actual.column_names)
    )
    for name, dtype in zip(actual.column_names, actual.schema.types, strict=True):
        if pa.types.is_floating(dtype):
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name],
                expected[name].cast(dtype),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
