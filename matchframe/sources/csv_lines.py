"""Reassemble CSV lines into records, splitting each file across tasks and recovering from bad quoting.

A record is the shortest sequence of lines that is correctly quoted. If there is none, the first line is
emitted on its own and parsing resumes at the next, so an unclosed quote affects only one line.

Although this rule looks sequential, it can be evaluated in parallel. A boundary line is one that cannot lie
entirely inside a quoted field. A record left incomplete by its first line must end at the next boundary
line, or it is malformed. So only boundary line numbers are sorted, and only merged lines are shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    min_by,
    row_number,
    sort_array,
    struct,
)

from matchframe.operators.ordering import OrderedGroups
from matchframe.runtime import materialize, materialize_with_count
from matchframe.sources.csv_grammar import (
    BLANK_LINE_PATTERN,
    INCOMPLETE_RECORD_PATTERN,
    STRICT_RECORD_PATTERN,
    build_record_pattern,
)

# A record's source position: file path, input split offset and sequence number within the split.
POSITION_COLUMNS = ("_file", "_stretch", "_serial")
FILE_PATH_COLUMN = "_metadata.file_path"
# A record must fit in one task. Quotes farther apart are reported as malformed, and the lines between are still parsed.
MAX_RECORD_LINES = 1_000_000


def with_position(scan_df: DataFrame) -> DataFrame:
    """Add POSITION_COLUMNS to the rows of a file scan."""
    position_exprs = (
        FILE_PATH_COLUMN,
        "_metadata.file_block_start",
        "monotonically_increasing_id()",
    )
    return scan_df.selectExpr(
        "*",
        *[
            f"{sql} AS {name}"
            for name, sql in zip(POSITION_COLUMNS, position_exprs, strict=True)
        ],
    )


def line_columns_sql(line_sql: str, ends_in_crlf: str) -> list[str]:
    """Return SQL expressions for the ``text`` and ``ending`` of a line whose line feed has been stripped."""
    return [
        f"IF({ends_in_crlf}, left({line_sql}, length({line_sql}) - 1), {line_sql}) AS text",
        rf"IF({ends_in_crlf}, '\r\n', '\n') AS ending",
    ]


def _find_multiline_spans(
    lines_df: DataFrame, file_column: str, max_file_lines: int | None
) -> DataFrame:
    """Return one row per ``line`` of each multiline record, with the record's ``first_line`` and ``last_line``."""
    continuation_sql = """'"' || text"""
    boundaries_df = lines_df.filter(
        f"""contains(text, '"') AND {continuation_sql} NOT RLIKE r'{INCOMPLETE_RECORD_PATTERN}'"""
    ).selectExpr(
        file_column,
        "line",
        f"text RLIKE r'{INCOMPLETE_RECORD_PATTERN}' AS opens",
        f"{continuation_sql} RLIKE r'{STRICT_RECORD_PATTERN}' AS closes",
    )
    return (
        OrderedGroups.of(boundaries_df, [file_column], ["line"], max_file_lines)
        .lagged({"first_line": ("line", 1), "opened": ("opens", 1)})
        .derive(
            fits=f"closes AND nvl(opened, false) AND line - first_line < {MAX_RECORD_LINES}"
        )
        .runs("fits")
        .frame()
        # A line that closes one record cannot open the next, so keep every other span in a consecutive run.
        .filter("fits AND streak_counter % 2 = 1")
        .selectExpr(file_column, "first_line", "line AS last_line")
        .selectExpr("*", "explode(sequence(first_line, last_line)) AS line")
    )


def reassemble_records(
    lines_df: DataFrame, file_column: str, max_file_lines: int | None = None
) -> DataFrame:
    """Merge lines into records, returning each record's ``text`` and first ``line``.

    Each line belongs to exactly one record, and a line with bad quoting forms its own.
    ``lines_df`` must be materialized and contain ``file_column``, a gapless ``line`` number and the columns
    from :func:`line_columns_sql`. Any other columns take their values from the record's first line.
    ``max_file_lines`` is an upper bound on the number of lines per file.
    """
    passthrough_columns = [
        name for name in lines_df.columns if name not in (file_column, "text", "ending")
    ]
    spans_df = materialize(_find_multiline_spans(lines_df, file_column, max_file_lines))
    line_text = expr("IF(line = last_line, text, text || ending) AS text")
    record_text = array_join(
        sort_array(collect_list(struct("line", line_text)))["text"], ""
    ).alias("text")
    lines_by_record = lines_df.join(spans_df, [file_column, "line"]).groupBy(
        file_column, "first_line"
    )
    multiline_df = lines_by_record.agg(
        record_text, *[min_by(name, "line").alias(name) for name in passthrough_columns]
    ).drop("first_line")
    return (
        lines_df.join(spans_df, [file_column, "line"], "anti")
        .drop("ending")
        .unionByName(multiline_df)
    )


def _split_false_merges(records_df: DataFrame, width: int) -> DataFrame:
    """Split a merged record back into lines if it does not have ``width`` fields but a line after its first does.

    This happens when a stray quote closes an earlier unclosed quote, with valid records in between.
    """
    matches_record_sql = f"RLIKE r'{build_record_pattern(width)}'"
    lines_sql = r"split(text, r'\r?\n')"
    contains_valid_record = f"exists(slice({lines_sql}, 2, {MAX_RECORD_LINES}), later -> later {matches_record_sql})"
    parts_sql = rf"IF(contains(text, '\n') AND text NOT {matches_record_sql} AND {contains_valid_record}, {lines_sql}, array(text))"
    exploded_df = records_df.selectExpr(
        "* EXCEPT (text)", f"posexplode({parts_sql}) AS (_place, text)"
    )
    updated_columns = {
        "line": expr("line + _place"),
        "is_header": expr("is_header AND _place = 0"),
    }
    return exploded_df.withColumns(updated_columns).drop("_place")


def extract_records(scan_df: DataFrame, width: int | None = None) -> DataFrame:
    """Return the ``text``, first ``line``, POSITION_COLUMNS and ``is_header`` flag of each non-blank record.

    ``scan_df`` has each line in ``value``, split on line feeds only, plus POSITION_COLUMNS and partition columns.
    Pass the header's field count as ``width`` to stop two stray quotes from merging the valid records
    between them into one malformed record.
    """
    raw_lines_df = scan_df.selectExpr(
        "* EXCEPT (value)", *line_columns_sql("value", r"endswith(value, '\r')")
    )
    materialized_df, line_count = materialize_with_count(raw_lines_df)
    is_non_blank = f"text NOT RLIKE r'{BLANK_LINE_PATTERN}'"
    agg_exprs = [
        "count(*) AS lines",
        "max(_serial) AS last",
        f"min(_serial) FILTER (WHERE {is_non_blank}) AS first_filled",
    ]
    file_window = Window.partitionBy("_file")
    offsets_df = materialize(
        materialized_df.groupBy("_file", "_stretch")
        .agg(*map(expr, agg_exprs))
        .withColumn(
            "shift", F.sum("lines").over(file_window.orderBy("_stretch")) - col("last")
        )
        .select(
            "_file",
            "_stretch",
            "shift",
            F.min(expr("first_filled + shift")).over(file_window).alias("header_line"),
        )
    )
    lines_df = materialized_df.join(offsets_df, ["_file", "_stretch"]).selectExpr(
        "* EXCEPT (_serial, shift, header_line)",
        "_serial + shift AS line",
        "line = header_line AS is_header",
    )
    # The optimiser prunes this window if the record numbers are not used downstream.
    record_number = (
        row_number()
        .over(Window.partitionBy("_file", "_stretch").orderBy("line"))
        .cast("bigint")
    )
    records_df = reassemble_records(lines_df, "_file", line_count)
    return (
        (_split_false_merges(records_df, width) if width else records_df)
        .filter(is_non_blank)
        .withColumn("_serial", record_number)
    )
