"""Ingestion jobs for match results: load delivered files, validate raw rows and clean them."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from matchframe.functions.outcomes import TWO_POINT_SCHEME, PointScheme
from matchframe.functions.parsing import ISO_DATE_FORMAT
from matchframe.operators.cleaning import (
    validate_rows,
    get_field_errors,
    select_typed_matches,
)
from matchframe.operators.dates import AMBIGUOUS, infer_pattern, with_inferred_patterns
from matchframe.operators.ordering import OrderedGroups, number_rows
from matchframe.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    run_concurrently,
    spread,
)
from matchframe.schemas import (
    CLEANED_MATCHES_SCHEMA,
    RAW_FIELDS,
    RAW_MATCHES_SCHEMA,
    UNREADABLE_LINE,
)
from matchframe.sources import deliveries
from matchframe.sources.csv_files import read_written_csv, write_csv
from matchframe.sources.files import check_no_path_overlap
from matchframe.sources.salvage import KEPT, salvage_records
from matchframe.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

_RECORD_KEYS = ("file_id", "record_no")


class MalformedRowError(ValueError):
    """Raised when a raw row cannot be cleaned and no rejects path was provided."""


def _validate_and_materialize(raw: DataFrame, date_pattern: str | None) -> DataFrame:
    """Validate and materialize raw rows. Skip pattern inference if most dates are ISO, since ISO would be chosen."""
    validated, date_counts = materialize_with_metrics(
        validate_rows(spread(raw), date_pattern),
        read="count(read_date)",
        given="count_if(date <> '')",
    )
    if (
        date_pattern
        or 2 * date_counts["read"] > date_counts["given"]
        or (inferred := infer_pattern(validated)) in (None, ISO_DATE_FORMAT)
    ):
        return validated
    log.info("Dates are read as %s", inferred)
    return materialize(validate_rows(validated.select(*raw.columns), inferred))


def run_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str | None = None,
    compat: bool = False,
    scheme: PointScheme = TWO_POINT_SCHEME,
    date_pattern: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Clean the raw results at ``source``, overwrite the CSV at ``output`` and return its rows.

    Malformed rows, corrupt CSV lines and lines with the wrong field count are written to ``rejects`` with their
    error. Without that path, the job fails fast on the first one, leaving the existing output untouched.
    Without a ``date_pattern``, the best-matching pattern is inferred from the data, and a tie also fails the job.
    """
    check_no_path_overlap(spark, [source], [output, rejects])
    raw = read_table(
        spark, source, RAW_MATCHES_SCHEMA, multiline=multiline, lenient=True
    )
    validated = _validate_and_materialize(raw, date_pattern)
    malformed = validated.filter("fault IS NOT NULL").select(*raw.columns, "fault")
    if rejects is None and (row := malformed.orderBy("match_id").first()) is not None:
        line = row.asDict().get(UNREADABLE_LINE)
        raise MalformedRowError(
            f"Cannot clean row {row.match_id}, {row.fault}"
            + (f": {line}" if line else "")
        )
    writes = [
        lambda: write_csv(
            select_typed_matches(
                validated.filter("fault IS NULL"), compat=compat, scheme=scheme
            ),
            output,
        )
    ]
    if rejects is not None:
        writes.append(lambda: write_csv(malformed, rejects))
    run_concurrently(spark, writes)
    return read_written_csv(spark, output, CLEANED_MATCHES_SCHEMA)


def run_validation(
    spark: SparkSession, source: str, quarantine: str, date_pattern: str | None = None
) -> DataFrame:
    """Write every raw field that would fail the cleaning job to the ``quarantine`` table, and return that table."""
    check_no_path_overlap(spark, [source], [quarantine])
    raw = read_table(
        spark, source, RAW_MATCHES_SCHEMA, reused=not date_pattern, lenient=True
    )
    return write_table(
        get_field_errors(spread(raw), date_pattern=date_pattern or infer_pattern(raw)),
        quarantine,
    )


def run_file_load(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    pattern: str = deliveries.CSV_GLOB,
) -> DataFrame:
    """Load delivered CSV files into the raw table at ``output`` and return it. Invalid files go to ``rejects``."""
    check_no_path_overlap(spark, [source], [output, rejects])
    parsed = deliveries.load_deliveries(spark, source, pattern)
    loaded, _ = run_concurrently(
        spark,
        [
            lambda: write_table(deliveries.extract_loaded_records(parsed), output),
            lambda: write_table(deliveries.get_rejected_files(parsed), rejects),
        ],
    )
    return loaded


def run_salvage(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    pattern: str = deliveries.CSV_GLOB,
) -> DataFrame:
    """Recover well-formed records from files the load job rejects and write them to the raw table at ``output``.

    ``source`` may also be the load job's table of rejected files. ``rejects`` receives the corrupt and
    overlong ``records`` and the ``files`` without a usable header. Returns every record with its status.
    """
    check_no_path_overlap(spark, [source], [output, rejects])
    salvaged = salvage_records(
        deliveries.get_rejected_files(
            deliveries.load_deliveries(spark, source, pattern)
        )
    )
    records, row_count = materialize_with_count(salvaged.records)
    valid_by_file = OrderedGroups.of(
        records.filter(col("status") == KEPT), ["file_id"], ["line_no"], row_count
    )
    raw = (
        valid_by_file.numbered("record_no")
        .frame()
        .select(*_RECORD_KEYS, "line_no", *RAW_FIELDS)
    )
    malformed = records.filter(col("status") != KEPT).drop(*RAW_FIELDS)
    run_concurrently(
        spark,
        [
            lambda: write_table(raw, output),
            lambda: write_table(malformed, f"{rejects}/records"),
            lambda: write_table(salvaged.lost_files, f"{rejects}/files"),
        ],
    )
    return records.drop("text")


class FileCleaningResult(NamedTuple):
    """The ``cleaned`` matches as written, and all raw ``records`` with their file's date ``status`` and ``pattern``."""

    cleaned: DataFrame
    records: DataFrame


def clean_loaded_records(
    records: DataFrame,
    output: str,
    rejects: str,
    scheme: PointScheme = TWO_POINT_SCHEME,
) -> FileCleaningResult:
    """Clean loaded records using each file's inferred date pattern, and write them to the CSV at ``output``.

    ``rejects`` receives the malformed ``records``, the ``ambiguous_records`` from files with an ambiguous
    day/month order, and the ``date_patterns`` report of per-file inference results.
    """
    spark = records.sparkSession
    with_patterns, pattern_report = with_inferred_patterns(
        materialize(records), ["file_id"], "record_no"
    )
    validated = materialize(validate_rows(with_patterns, col("pattern")))
    is_ambiguous = col("status") == AMBIGUOUS
    cleaned = select_typed_matches(
        validated.filter(~is_ambiguous & isnull("fault")), _RECORD_KEYS, scheme=scheme
    )
    malformed = validated.filter(~is_ambiguous & isnotnull("fault")).select(
        *records.columns, "fault"
    )
    *_, num_ambiguous_files = run_concurrently(
        spark,
        [
            lambda: write_csv(cleaned, output),
            lambda: write_table(malformed, f"{rejects}/records"),
            lambda: write_table(
                validated.filter(is_ambiguous).select(*records.columns),
                f"{rejects}/ambiguous_records",
            ),
            lambda: write_table(pattern_report, f"{rejects}/date_patterns")
            .filter(is_ambiguous)
            .count(),
        ],
    )
    if num_ambiguous_files:
        log.info(
            "%d files have ambiguous dates; clean %s/ambiguous_records with a date pattern",
            num_ambiguous_files,
            rejects,
        )
    return FileCleaningResult(
        read_written_csv(spark, output, cleaned.schema),
        validated.select(*with_patterns.columns),
    )


def run_file_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    pattern: str = deliveries.CSV_GLOB,
    scheme: PointScheme = TWO_POINT_SCHEME,
) -> DataFrame:
    """Load and clean delivered files, inferring the date pattern separately for each file.

    ``rejects`` receives the unloadable ``files``, the malformed ``records``, the ``ambiguous_records`` from files
    with an ambiguous day/month order, and the ``date_patterns`` report of per-file inference results.
    """
    check_no_path_overlap(spark, [source], [output, rejects])
    parsed = deliveries.load_deliveries(spark, source, pattern)
    write_table(deliveries.get_rejected_files(parsed), f"{rejects}/files")
    return clean_loaded_records(
        deliveries.extract_loaded_records(parsed, "file_name"), output, rejects, scheme
    ).cleaned


def run_assembly(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    scheme: PointScheme = TWO_POINT_SCHEME,
) -> DataFrame:
    """Combine delivered files into one cleaned CSV at ``output``, with IDs that are deterministic across clusters.

    Only the latest loadable version of each file name is used. Records, including rejected ones, are numbered
    from 1 in order of file name and position. ``rejects`` receives the ``files`` and ``records`` tables.
    """
    check_no_path_overlap(spark, [source], [output, rejects])
    parsed = deliveries.load_deliveries(spark, source)
    validated = materialize(
        validate_rows(
            deliveries.extract_loaded_records(
                deliveries.get_latest_versions(parsed), "file_name"
            )
        )
    )
    records = number_rows(validated, ["file_name"], "record_no", "match_id", start=1)
    keys = ["match_id", *_RECORD_KEYS]
    cleaned = select_typed_matches(records.filter("fault IS NULL"), keys, scheme=scheme)
    malformed = records.filter("fault IS NOT NULL").select(*keys, *RAW_FIELDS, "fault")
    run_concurrently(
        spark,
        [
            lambda: write_csv(cleaned, output),
            lambda: write_table(malformed, f"{rejects}/records"),
            lambda: write_table(
                deliveries.get_rejected_files(parsed), f"{rejects}/files"
            ),
        ],
    )
    return read_written_csv(spark, output, cleaned.schema)
