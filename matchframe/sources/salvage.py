"""Recover valid records from delivered files that cannot be loaded in full."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchframe.operators.skew import HotKeys
from matchframe.runtime import materialize, materialize_with_count
from matchframe.schemas import ODDS_COLUMNS, RAW_FIELDS
from matchframe.sources.csv_grammar import (
    BOM_PATTERN,
    split_fields_sql,
    has_bad_quoting_sql,
)
from matchframe.sources.csv_lines import line_columns_sql, reassemble_records
from matchframe.sources.pieces import LINES_BEFORE

KEPT, TORN, OVERLONG = "kept", "torn", "overlong"
# Odds are optional; all other raw fields are required for a match.
REQUIRED_FIELDS = tuple(name for name in RAW_FIELDS if name not in ODDS_COLUMNS)


class SalvageResult(NamedTuple):
    """The result of salvaging a set of files.

    ``records`` holds each record's ``file_id``, starting ``line_no``, ``status`` and ``text``, plus the raw fields
    for ``kept`` records. ``lost_files`` holds the files without a usable header, unchanged, with the reason in
    ``status``.
    """

    records: DataFrame
    lost_files: DataFrame


def _explode_lines(files: DataFrame) -> DataFrame:
    line_offset_sql = (
        f"nvl({LINES_BEFORE}, 0L)" if LINES_BEFORE in files.columns else "0L"
    )
    body_sql = f"IF({line_offset_sql} > 0, content, regexp_replace(nvl(content, ''), r'{BOM_PATTERN}', ''))"
    # Append a carriage return so that an existing one at the end of the file is not mistaken for part of a CRLF.
    normalized_body_sql = (
        r"IF(endswith(body, '\n'), left(body, length(body) - 1), body || '\r')"
    )
    return (
        files.selectExpr(
            "file_id", f"{line_offset_sql} AS before", f"{body_sql} AS body"
        )
        .selectExpr(
            "file_id",
            "before",
            rf"posexplode(split({normalized_body_sql}, '\n')) AS (place, value)",
        )
        .selectExpr(
            "file_id",
            "before + place + 1 AS line",
            *line_columns_sql("value", r"endswith(value, '\r')"),
        )
    )


def _parse_headers(records: DataFrame) -> DataFrame:
    """Return each file's header line number, column count and ``fault``, and the index of each raw field."""
    required_fields_sql = ", ".join(f"'{name}'" for name in REQUIRED_FIELDS)
    first_records = records.groupBy("file_id").agg(expr("min((line, text)) AS first"))
    return first_records.selectExpr(
        "*", f"{split_fields_sql('first.text')} AS names"
    ).selectExpr(
        "file_id",
        "first.line AS header_line",
        "size(names) AS width",
        f"""CASE WHEN {has_bad_quoting_sql("first.text")} THEN 'torn_header'
            WHEN size(array_except(array({required_fields_sql}), names)) > 0 THEN 'missing_column' END AS fault""",
        *[
            f"int(array_position(names, '{name}')) - 1 AS {name}_at"
            for name in RAW_FIELDS
        ],
    )


def salvage_records(files: DataFrame) -> SalvageResult:
    """Parse materialized deliveries record by record, so a malformed record does not invalidate its file.

    Lines are numbered from 1 and empty lines are skipped. A record's status is ``torn`` if its quoting is invalid,
    ``overlong`` if it has more fields than the header, and ``kept`` otherwise. Empty and missing fields are null.
    A file may be passed as multiple chunks, each with its ``lines_before``.
    """
    lines, line_count = materialize_with_count(_explode_lines(files))
    records = materialize(
        reassemble_records(lines, "file_id", line_count).filter("text <> ''")
    )
    headers = materialize(_parse_headers(records))
    status_sql = f"CASE WHEN {has_bad_quoting_sql('text')} THEN '{TORN}' WHEN size(fields) > width THEN '{OVERLONG}' ELSE '{KEPT}' END"
    classified_records = (
        HotKeys.among(records, line_count, ["file_id"])
        .left_join(records, headers, ["file_id"], deal_by="line")
        .filter("fault IS NULL AND line > header_line")
        .selectExpr(
            "*", f"{split_fields_sql('text')} AS fields", f"{status_sql} AS status"
        )
        .selectExpr(
            "file_id",
            "line AS line_no",
            "status",
            *[
                f"IF(status = '{KEPT}', nullif(get(fields, {name}_at), ''), NULL) AS {name}"
                for name in RAW_FIELDS
            ],
            "text",
        )
    )
    source_files = files.drop("status")
    reason_sql = "IF(header_line IS NULL, 'empty', fault) AS status"
    classified_files = source_files.join(headers, "file_id", "left").selectExpr(
        *source_files.columns, reason_sql
    )
    return SalvageResult(
        classified_records, classified_files.filter("status IS NOT NULL")
    )
