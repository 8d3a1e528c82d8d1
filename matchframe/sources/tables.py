"""Read Parquet or CSV input tables with their declared schemas."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from matchframe.functions.parsing import ISO_DATE_FORMAT, parse_date
from matchframe.operators.dates import infer_pattern
from matchframe.operators.ordering import number_rows
from matchframe.runtime import materialize, materialize_with_metrics, measure
from matchframe.schemas import SIDE_FEATURES, UNREADABLE_LINE
from matchframe.sources.csv_files import read_records
from matchframe.sources.csv_lines import POSITION_COLUMNS, with_position
from matchframe.sources.files import Location, check_safe_to_overwrite, staged

# Columns that identify a record's source file and position in the table written by `load-files`.
_LOADED_POSITION_COLUMNS = ("file_id", "record_no")


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path is named ``*.parquet`` or contains such files. All other inputs are treated as CSV."""
    return path.rstrip("/").endswith(".parquet") or Location(spark, path).holds(
        "*.parquet"
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    reused: bool = False,
    multiline: bool = True,
    lenient: bool = False,
    date_pattern: str | None = None,
) -> DataFrame:
    """Read a job's input from Parquet or CSV. If ``reused``, CSV is materialized so it is parsed only once.

    A missing ``match_id`` column is generated from 0 in order of file path and row position, so the ids
    are deterministic across clusters. If ``lenient``, CSV input also gets an ``unreadable_line`` column.
    ``date_pattern`` is the format used to parse a string ``date`` column.
    """
    is_parquet_input = is_parquet(spark, path)
    if is_parquet_input:
        df = with_position(spark.read.parquet(path))
    else:
        df = read_records(
            spark, path, _get_csv_read_schema(schema, date_pattern), multiline, lenient
        )
    needs_match_id = schema.names[0] == "match_id" and "match_id" not in df.columns
    required_fields = schema.fields[1:] if needs_match_id else schema.fields
    if missing_cols := [
        field.name for field in required_fields if field.name not in df.columns
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    if date_pattern and df.schema["date"].dataType == StringType():
        df = df.withColumn("date", _parse_date_or_raise(date_pattern))
    extra_cols = [UNREADABLE_LINE] if lenient and not is_parquet_input else []
    columns = [
        *[col(field.name).cast(field.dataType) for field in required_fields],
        *extra_cols,
    ]
    if not needs_match_id:
        return (
            materialize(df.select(*columns))
            if reused and not is_parquet_input
            else df.select(*columns)
        )
    *chunk_cols, sequence_col = (
        _LOADED_POSITION_COLUMNS
        if set(_LOADED_POSITION_COLUMNS) <= set(df.columns)
        else POSITION_COLUMNS
    )
    materialized_df = materialize(df.select(*columns, *chunk_cols, sequence_col))
    return number_rows(materialized_df, chunk_cols, sequence_col, "match_id").select(
        *schema.names, *extra_cols
    )


def read_with_metrics(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_pattern: str | None = None,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Read an input for reuse and compute named SQL aggregates over it. For CSV, this needs no extra pass.

    Without a ``date_pattern``, CSV dates are parsed as ISO. If any fail to parse, the pattern is inferred.
    """
    if is_parquet(spark, path):
        df = read_table(spark, path, schema, date_pattern=date_pattern)
        return df, measure(df, **aggregates)
    if date_pattern:
        return materialize_with_metrics(
            read_table(spark, path, schema, date_pattern=date_pattern), **aggregates
        )
    string_date_schema = StructType(
        [
            StructField("date", StringType()) if field.name == "date" else field
            for field in schema
        ]
    )
    iso_date = col("date").try_cast(schema["date"].dataType)
    df = read_table(spark, path, string_date_schema).withColumns(
        {"date": iso_date, "_date_text": col("date")}
    )
    materialized_df, metrics = materialize_with_metrics(
        df, _unread="count_if(date IS NULL AND _date_text <> '')", **aggregates
    )
    if not metrics.pop("_unread"):
        return materialized_df.drop("_date_text"), metrics
    raw_df = materialized_df.withColumn("date", col("_date_text")).drop("_date_text")
    return materialize_with_metrics(
        raw_df.withColumn(
            "date", _parse_date_or_raise(infer_pattern(raw_df) or ISO_DATE_FORMAT)
        ),
        **aggregates,
    )


def _get_csv_read_schema(schema: StructType, date_pattern: str | None) -> StructType:
    """Return the schema for parsing CSV. Features are read as doubles because pandas writes them as e.g. ``3.0``."""
    type_overrides = dict.fromkeys(SIDE_FEATURES, DoubleType()) | (
        {"date": StringType()} if date_pattern else {}
    )
    return StructType(
        [
            StructField(field.name, type_overrides.get(field.name, field.dataType))
            for field in schema
        ]
    )


def _parse_date_or_raise(pattern: str) -> Column:
    parse_error = raise_error(
        concat(lit(f"Not a date in the pattern {pattern}: "), "date")
    )
    return when(
        col("date") != "", coalesce(parse_date(col("date"), pattern), parse_error)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back. A failed write leaves the previous table intact."""
    check_safe_to_overwrite(df.sparkSession, path, "part-*.parquet")
    with staged(df.sparkSession, path) as staging_path:
        df.write.mode("overwrite").parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
