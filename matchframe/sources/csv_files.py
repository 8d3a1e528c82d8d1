"""Read and write CSV files with a header, in the RFC 4180 dialect used by spreadsheets and pandas."""

import csv
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    expr,
    from_csv,
    inline,
    lit,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from matchframe.runtime import materialize_with_metrics
from matchframe.schemas import UNREADABLE_LINE
from matchframe.sources.csv_grammar import (
    BLANK_LINE_PATTERN,
    LENIENT_RECORD_PATTERN,
    has_bad_quoting_sql,
)
from matchframe.sources.csv_lines import (
    FILE_PATH_COLUMN,
    POSITION_COLUMNS,
    extract_records,
    with_position,
)
from matchframe.sources.csv_types import with_inferred_types
from matchframe.sources.files import check_safe_to_overwrite, staged

# Keep output files small enough for a single task to read, regardless of their field contents.
MAX_RECORDS_PER_FILE = 1_000_000
# If the paths of the files that need record reassembly exceed this size, all files are reassembled.
_MAX_BROADCAST_BYTES = 32 << 20
# Higher compression levels are much slower and save little extra space.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Spark reads an unquoted empty field as its null marker. Using a marker that never occurs in the data
# preserves quoted empty fields as empty strings.
_NULL_MARKER = "\uffffnull\uffff"
_CORRUPT_RECORD_COLUMN = "_unreadable"
_PARSER_OPTIONS = {
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    # With pruning enabled, the field count is only validated by queries that use all columns.
    "columnPruning": "false",
}


def _create_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(
        header=True, escape='"', multiLine=multiline, enforceSchema=False
    )


class _Header(NamedTuple):
    """The header shared by all files: its unquoted ``text`` and the schema (``layout``) for parsing data records."""

    text: str
    layout: StructType

    @classmethod
    def of(cls, spark: SparkSession, path: str, schema: StructType) -> "_Header":
        """Read one file's header. Duplicate or unnamed columns, such as a pandas index, become ``_c<index>``."""
        lines_df = spark.read.text(path).where(~col("value").rlike(BLANK_LINE_PATTERN))
        first_row = lines_df.selectExpr(
            "value",
            f"{has_bad_quoting_sql('value', LENIENT_RECORD_PATTERN)} AS unfinished",
        ).first()
        is_single_line = first_row and not first_row.unfinished
        raw_names = (
            next(csv.reader([first_row.value]))
            if is_single_line
            else _create_reader(spark, multiline=True).csv(path).columns
        )
        lower_names = [name.lower() for name in raw_names]
        names = [
            name if name and lower_names.index(name.lower()) == i else f"_c{i}"
            for i, name in enumerate(raw_names)
        ]
        fields = [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in names
        ]
        return cls(
            ",".join(raw_names).replace('"', ""),
            StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        )

    @property
    def names(self) -> list[str]:
        """The column names, excluding the corrupt record column."""
        return self.layout.names[:-1]


def _find_irregular_files(
    spark: SparkSession, path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return a materialized manifest of files with multiline records or bad quoting, plus metrics.

    The metrics are the total size of the listed paths and the number of remaining (regular) files.
    """
    is_incomplete = has_bad_quoting_sql("value", LENIENT_RECORD_PATTERN)
    lines_df = spark.read.text(path).where(
        f"_metadata.file_block_start = 0 OR {is_incomplete}"
    )
    manifest_df, metrics = materialize_with_metrics(
        lines_df.groupBy(col(FILE_PATH_COLUMN).alias("_file")).agg(
            expr(f"bool_or({is_incomplete}) AS _irregular")
        ),
        irregular_bytes="nvl(sum(IF(_irregular, octet_length(_file), 0)), 0)",
        regular_files="count_if(NOT _irregular)",
    )
    return manifest_df.where("_irregular"), metrics


def _read_single_line_csv(
    spark: SparkSession, path: str, schema: StructType, mode: str
) -> DataFrame:
    return with_position(
        _create_reader(spark, multiline=False)
        .options(**_PARSER_OPTIONS)
        .csv(path, schema=schema, mode=mode)
    )


def _parse_multiline_records(lines_df: DataFrame, header: _Header) -> DataFrame:
    """Reassemble lines into records and parse them, failing if a file's first record does not match the header."""
    matches_header = replace("text", lit('"')) == header.text
    header_error = raise_error(
        concat("_file", lit(f" does not have the header {header.text}"))
    )
    is_data = (
        when(~col("is_header"), True)
        .when(matches_header, False)
        .otherwise(header_error)
    )
    records_df = extract_records(lines_df, len(header.names)).where(is_data)
    parsed_df = records_df.withColumn(
        "fields", from_csv("text", header.layout.toDDL(), _PARSER_OPTIONS)
    )
    corrupt_record = expr(
        f"IF({has_bad_quoting_sql('text', LENIENT_RECORD_PATTERN)}, text, fields.{_CORRUPT_RECORD_COLUMN})"
    )
    return parsed_df.select(
        inline(array(col("fields").withField(_CORRUPT_RECORD_COLUMN, corrupt_record))),
        *lines_df.columns[1:],
    )


def _filter_and_validate_records(
    df: DataFrame, lenient: bool, passed_over: str = "false"
) -> DataFrame:
    """Drop rows matching the ``passed_over`` predicate. Unless ``lenient``, fail on any remaining corrupt record."""
    # Spark disallows scans of only the corrupt record column, so the message also references a data column.
    record_text_sql = f"nvl({_CORRUPT_RECORD_COLUMN}, string(`{df.columns[0]}`))"
    on_corrupt_sql = (
        "true"
        if lenient
        else f"raise_error(concat('Cannot read a record of ', _file, ': ', {record_text_sql}))"
    )
    return df.where(
        f"IF({passed_over}, false, IF({_CORRUPT_RECORD_COLUMN} IS NULL, true, {on_corrupt_sql}))"
    )


def _fields(
    spark: SparkSession, path: str, header: _Header, multiline: bool, lenient: bool
) -> DataFrame:
    """Parse files with Spark's reader if it accepts the header and each line is a record; reassemble the rest."""
    manifest_df = None
    if header.text == ",".join(header.names):
        irregular_files_df, metrics = (
            _find_irregular_files(spark, path)
            if multiline
            else (None, {"irregular_bytes": 0})
        )
        if not metrics["irregular_bytes"]:
            return _read_single_line_csv(
                spark, path, header.layout, "PERMISSIVE" if lenient else "FAILFAST"
            )
        if (
            metrics["regular_files"]
            and metrics["irregular_bytes"] <= _MAX_BROADCAST_BYTES
        ):
            manifest_df = broadcast(irregular_files_df)
    lines_df = with_position(spark.read.text(path, lineSep="\n"))
    if manifest_df is None:
        return _filter_and_validate_records(
            _parse_multiline_records(lines_df, header), lenient
        )
    multiline_df = _parse_multiline_records(
        lines_df.join(manifest_df, "_file", "semi").select(lines_df["*"]), header
    )
    single_line_df = _read_single_line_csv(spark, path, header.layout, "PERMISSIVE")
    flagged_df = single_line_df.join(manifest_df, "_file", "left").select(
        single_line_df["*"], "_irregular"
    )
    return _filter_and_validate_records(multiline_df, lenient).union(
        _filter_and_validate_records(
            flagged_df, lenient, passed_over="_irregular"
        ).drop("_irregular")
    )


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    multiline: bool = True,
    lenient: bool = False,
) -> DataFrame:
    """Like :func:`read_csv`, but include each record's POSITION_COLUMNS.

    If ``lenient``, records with bad quoting, the wrong field count or a type mismatch do not raise an
    error. Their raw text is returned in ``unreadable_line``, which is null for valid records.
    """
    header = _Header.of(spark, path, schema or StructType())
    df = _fields(spark, path, header, multiline, lenient)
    source_schema = df.drop(_CORRUPT_RECORD_COLUMN, *POSITION_COLUMNS).schema
    selected_fields = [
        field for field in schema or source_schema if field.name in source_schema.names
    ]
    typed_columns = [
        col(f"`{field.name}`").cast(field.dataType).alias(field.name)
        for field in selected_fields
    ]
    extra_columns = (
        [col(_CORRUPT_RECORD_COLUMN).alias(UNREADABLE_LINE)] if lenient else []
    )
    df = df.select(*typed_columns, *extra_columns, *POSITION_COLUMNS)
    return with_inferred_types(df, header.names) if schema is None else df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or folder from any producer. Unquoted empty fields are null, and large files are split.

    If ``schema`` is omitted, types are inferred. Otherwise, the schema columns present in the header are
    returned, regardless of their order in the file. Type mismatches and bad quoting raise an error.
    Pass ``multiline=False`` if every line is a complete record, to skip the scan that verifies this.
    """
    return read_records(spark, path, schema, multiline).drop(*POSITION_COLUMNS)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Losslessly read back CSV that this module wrote from a table with the given ``schema``."""
    df = _create_reader(spark, multiline=True).csv(
        path, schema=schema, nullValue=_NULL_MARKER, mode="FAILFAST"
    )
    return df.select(*schema.names)


def _create_writer(df: DataFrame) -> DataFrameWriter:
    # Casting timestamps to strings preserves microseconds and omits the fraction when it is zero.
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    formatted_df = df.withColumns(
        {name: df[name].cast("string") for name in timestamp_columns}
    )
    return formatted_df.write.mode("overwrite").options(
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
    )


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite ``path`` with a folder of CSV part files, each with a header and no index column.

    Files are staged until all are written, so a failed write leaves the previous output intact.
    With ``gzip`` they take about a quarter of the space and are read in the same way.
    """
    check_safe_to_overwrite(df.sparkSession, path, "part-*.csv", "part-*.csv.gz")
    with staged(df.sparkSession, path) as staging_path:
        _create_writer(df).options(**(_GZIP_OPTIONS if gzip else {})).csv(staging_path)


def write_csv_by_season(df: DataFrame, path: str) -> None:
    """Write CSV partitioned into ``season=<year>`` folders, overwriting only the partitions present in ``df``.

    No shuffle is needed: each task writes its own part files for the seasons it holds.
    """
    _create_writer(df).option("partitionOverwriteMode", "dynamic").partitionBy(
        "season"
    ).csv(path)
