"""Ingest delivered result files: many CSV files that have differing schemas and may be malformed.

Spark's CSV reader assumes one schema per folder and silently repairs bad quoting. This module reads each
file as one row and validates and parses it with SQL expressions, so it is loaded or rejected as a whole.
Large files are split into chunks (:mod:`.pieces`) that are validated in parallel and then given a single status.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from matchframe.runtime import (
    materialize,
    materialize_with_metrics,
    session_setting,
    spread,
)
from matchframe.schemas import RAW_FIELDS, RESULT_FILES_SCHEMA
from matchframe.sources.csv_grammar import (
    BOM_PATTERN,
    NEXT_RECORD_PATTERN,
    VALID_FILE_PATTERN,
    split_fields_sql,
)
from matchframe.sources.files import Location
from matchframe.sources.manifest import FileManifest, Store, matches, write_files
from matchframe.sources.pieces import LINES_BEFORE, read_in_chunks
from matchframe.sources.tables import is_parquet

STATUS_LOADED = "loaded"
CSV_GLOB = "*.csv"
UNPACKED_GLOB = "{*.csv,part-*.txt}"
_FILE_ID_PATTERN = r"/file_id=(-?[0-9]+)(?:\.csv|/[^/]+)\z"
_IDS_PER_FOLDER = 10_000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_WHOLE_FILE_INPUT_FORMAT = "org.apache.spark.input.WholeTextFileInputFormat"
_EMPTY_FILE_PATTERN = r"\A(?:\r?\n)*+\z"
_MAX_FIELD_COUNT_SQL = "array_max(transform(records, record -> size(record)))"

# Column types from narrowest to widest, and the patterns for the two numeric types.
_TYPES = ("empty", "integer", "decimal", "text")
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+\.[0-9]+\z"


def get_folder_read_options(pattern: str = CSV_GLOB) -> dict[str, str]:
    """Return reader options for recursively loading files whose names match a glob pattern."""
    return {"recursiveFileLookup": "true", "pathGlobFilter": pattern}


def to_deliveries(binary_files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to deliveries, keeping ``extra_columns``.

    A file named ``file_id=<number>.csv``, or alone in a ``file_id=<number>`` folder, uses that number as its id.
    Other files use a hash of their path.
    """
    return binary_files_df.selectExpr(
        f"coalesce(try_cast(regexp_extract(path, r'{_FILE_ID_PATTERN}') AS bigint), xxhash64(path)) AS file_id",
        "path AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS fetched_at",
        "CAST(content AS string) AS content",
        *extra_columns,
    )


def create_empty_deliveries(paths_df: DataFrame) -> DataFrame:
    """Create an empty delivery for each ``path``, since Spark's ``binaryFile`` source skips zero-byte files."""
    return to_deliveries(
        paths_df.selectExpr(
            "path", "timestamp(NULL) AS modificationTime", "'' AS content"
        )
    )


def _read_through_hadoop(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read deliveries from a path only Spark's readers can access, finding empty files via the whole-file input format."""
    # By default, Spark starts one listing task per subfolder.
    with session_setting(
        spark, _LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
    ):
        non_empty_df = (
            spark.read.format("binaryFile")
            .options(**get_folder_read_options(pattern))
            .load(path)
        )
    text_class = "org.apache.hadoop.io.Text"
    conf_prefix = "mapreduce.input.fileinputformat"
    hadoop_conf = {
        f"{conf_prefix}.input.dir.recursive": "true",
        f"{conf_prefix}.split.maxsize": str(32 << 20),
    }
    files_rdd = spark.sparkContext.newAPIHadoopFile(
        path, _WHOLE_FILE_INPUT_FORMAT, text_class, text_class, conf=hadoop_conf
    )
    empty_files_rdd = files_rdd.filter(
        lambda file: not file[1] and matches(file[0].rpartition("/")[2], pattern)
    )
    empty_files_df = spark.createDataFrame(
        empty_files_rdd, "path string, content string"
    )
    return spread(to_deliveries(non_empty_df)).unionByName(
        create_empty_deliveries(empty_files_df)
    )


def read_deliveries(
    spark: SparkSession, path: str, pattern: str = CSV_GLOB
) -> DataFrame:
    """Read one row per file from a Parquet table of file contents or a folder of files matching ``pattern``.

    Rows are distributed across all cores. Each file must fit in one task; :func:`load_deliveries` supports any size.
    """
    if is_parquet(spark, path):
        return spread(spark.read.schema(RESULT_FILES_SCHEMA).parquet(path))
    manifest = FileManifest.of(spark, path, pattern)
    return (
        to_deliveries(manifest.with_contents())
        if manifest
        else _read_through_hadoop(spark, path, pattern)
    )


def _read_chunked_deliveries(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Like :func:`read_deliveries`, but read large files as one row per chunk, each with its LINES_BEFORE offset."""
    if is_parquet(spark, path):
        return spread(
            spark.read.schema(
                f"{RESULT_FILES_SCHEMA.toDDL()}, {LINES_BEFORE} bigint"
            ).parquet(path)
        )
    if manifest := FileManifest.of(spark, path, pattern) or FileManifest.of_file(
        spark, path, pattern
    ):
        return to_deliveries(read_in_chunks(manifest), LINES_BEFORE)
    return _read_through_hadoop(spark, path, pattern)


def unpack_deliveries(deliveries_df: DataFrame, folder: str) -> None:
    """Write deliveries from the executors to a new folder, as files matching UNPACKED_GLOB with ids in their paths.

    If only Spark's writers can access the folder, each file gains a trailing newline, which does not affect its records.
    """
    target = Location(deliveries_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.make_folder()
    if store := Store.of(target.address()):
        file_name_sql = f"concat(file_id DIV {_IDS_PER_FOLDER}, '/file_id=', file_id, '.csv') AS name"
        write_files(deliveries_df.selectExpr(file_name_sql, "content"), folder, store)
    else:
        deliveries_df.select("file_id", "content").write.mode("append").partitionBy(
            "file_id"
        ).text(folder, lineSep="\r\n")


def _status_sql(
    is_empty: str, has_bad_quoting: str, header: str, max_field_count: str
) -> str:
    """Return a CASE expression for a file's validation status. All arguments are SQL expressions."""
    required_columns_sql = ", ".join(f"'{name}'" for name in RAW_FIELDS)
    return f"""CASE
        WHEN {is_empty} THEN 'empty'
        WHEN {has_bad_quoting} THEN 'bad_quoting'
        WHEN size(array_except(array({required_columns_sql}), {header})) > 0 THEN 'missing_column'
        WHEN {max_field_count} > size({header}) THEN 'extra_fields'
        ELSE '{STATUS_LOADED}' END"""


def parse_deliveries(
    deliveries_df: DataFrame, content_sql: str = "content"
) -> DataFrame:
    """Add each file's ``header``, its data ``records`` as arrays of fields, and its ``status``.

    The status is the first match among ``empty``, ``bad_quoting``, ``missing_column``, ``extra_fields``
    and ``loaded``. ``content_sql`` is the SQL expression for the CSV text. Each row is treated as a
    complete file, so ``records_before`` is 0.
    """
    status_sql = _status_sql(
        f"body RLIKE r'{_EMPTY_FILE_PATTERN}'",
        f"body NOT RLIKE r'{VALID_FILE_PATTERN}'",
        "header",
        _MAX_FIELD_COUNT_SQL,
    )
    # Exploding a one-element array stops the optimiser from inlining the split into downstream filters.
    lines_sql = f"explode(array(transform(regexp_extract_all(body, r'{NEXT_RECORD_PATTERN}', 0), line -> {split_fields_sql('line')})))"
    return (
        deliveries_df.selectExpr(
            "*", f"regexp_replace(nvl({content_sql}, ''), r'{BOM_PATTERN}', '') AS body"
        )
        .selectExpr("*", f"{lines_sql} AS lines")
        .selectExpr(
            "*", "get(lines, 0) AS header", "slice(lines, 2, size(lines)) AS records"
        )
        .selectExpr(
            *deliveries_df.columns,
            "header",
            "records",
            "0L AS records_before",
            f"{status_sql} AS status",
        )
    )


def _reconcile_chunks(chunks_df: DataFrame) -> DataFrame:
    """Apply the file-level header, status and record offsets to independently parsed chunks."""
    file_window_sql = "OVER (PARTITION BY file_id)"
    status_sql = _status_sql(
        "file_header IS NULL",
        f"any(status = 'bad_quoting') {file_window_sql}",
        "file_header",
        f"max(widest) {file_window_sql}",
    )
    join_keys = ["file_id", LINES_BEFORE]
    stats_exprs = [
        "IF(header IS NULL, 0, size(records) + 1) AS held",
        f"greatest(size(header), {_MAX_FIELD_COUNT_SQL}) AS widest",
    ]
    chunk_metadata_df = materialize(
        chunks_df.selectExpr(*join_keys, "header", "status", *stats_exprs)
        .selectExpr(
            "*",
            f"min_by(header, IF(held > 0, {LINES_BEFORE}, NULL)) {file_window_sql} AS file_header",
            f"sum(held) OVER (PARTITION BY file_id ORDER BY {LINES_BEFORE}) - held AS earlier",
        )
        .selectExpr(
            *join_keys, "file_header", "earlier", f"{status_sql} AS file_status"
        )
    )
    column_overrides = {
        "header": "file_header",
        "records": "IF(earlier > 0 AND header IS NOT NULL, concat(array(header), records), records)",
        "records_before": "greatest(earlier - 1, 0)",
        "status": "file_status",
    }
    select_exprs = [
        f"{column_overrides.get(name, name)} AS {name}" for name in chunks_df.columns
    ]
    return chunks_df.join(chunk_metadata_df, join_keys).selectExpr(*select_exprs)


def parse_and_materialize(files_df: DataFrame) -> DataFrame:
    """Like :func:`parse_deliveries`, but support chunked files and materialize the parsed rows.

    Each chunk has its file's header and status, its own ``records``, and their offset in ``records_before``.
    """
    if LINES_BEFORE not in files_df.columns:
        files_df = files_df.withColumn(LINES_BEFORE, lit(None).cast("bigint"))
    # Prepend a newline to later chunks so a byte order mark is only stripped at the start of a file.
    content_sql = rf"IF({LINES_BEFORE} > 0, '\n' || content, content)"
    parsed_df, metrics = materialize_with_metrics(
        parse_deliveries(files_df, content_sql), pieces=f"count({LINES_BEFORE})"
    )
    if not metrics["pieces"]:
        return parsed_df
    return parsed_df.filter(isnull(LINES_BEFORE)).union(
        _reconcile_chunks(parsed_df.filter(isnotnull(LINES_BEFORE)))
    )


def load_deliveries(
    spark: SparkSession, path: str, pattern: str = CSV_GLOB
) -> DataFrame:
    """Read, parse and materialize deliveries from a folder (chunking large files) or a Parquet table of file contents."""
    return parse_and_materialize(_read_chunked_deliveries(spark, path, pattern))


def extract_loaded_records(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each loaded record's seven raw fields, resolved by header name, plus the file-level ``extra_columns``."""
    index_exprs = [
        f"CAST(array_position(header, '{name}') - 1 AS int) AS {name}_at"
        for name in RAW_FIELDS
    ]
    return (
        parsed_df.filter(col("status") == STATUS_LOADED)
        .selectExpr(
            "file_id", "records", "records_before", *index_exprs, *extra_columns
        )
        .selectExpr("* EXCEPT (records)", "posexplode(records) AS (place, record)")
        .selectExpr(
            "file_id",
            "records_before + place + 1 AS record_no",
            *[f"nullif(get(record, {name}_at), '') AS {name}" for name in RAW_FIELDS],
            *extra_columns,
        )
    )


def get_latest_versions(parsed_df: DataFrame) -> DataFrame:
    """Return the most recently fetched loaded file for each file name, breaking ties by highest id."""
    loaded_df = parsed_df.filter(col("status") == STATUS_LOADED)
    latest_df = loaded_df.groupBy("file_name").agg(
        expr("max((fetched_at, file_id)).file_id AS file_id")
    )
    return loaded_df.join(latest_df, "file_id", "semi")


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files unchanged, with the rejection reason in ``status``."""
    return parsed_df.filter(col("status") != STATUS_LOADED).drop(
        "header", "records", "records_before"
    )


def infer_column_types(parsed_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each loaded file."""
    type_index_sql = f"CASE WHEN v RLIKE r'{_INTEGER_PATTERN}' THEN 1 WHEN v RLIKE r'{_DECIMAL_PATTERN}' THEN 2 ELSE 3 END"
    type_names_sql = ", ".join(f"'{name}'" for name in _TYPES)
    return (
        parsed_df.filter(col("status") == STATUS_LOADED)
        .selectExpr(
            "file_id",
            f"""inline(transform(header, (name, place) -> named_struct(
                'position', place + 1L,
                'column_name', name,
                'widths', transform(
                    filter(transform(records, record -> get(record, place)), v -> v <> ''),
                    v -> {type_index_sql}))))""",
        )
        .selectExpr(
            "file_id",
            "position",
            "column_name",
            f"get(array({type_names_sql}), nvl(array_max(widths), 0)) AS inferred_type",
            "CAST(size(widths) AS bigint) AS filled",
        )
    )
