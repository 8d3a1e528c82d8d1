"""A character-by-character reference CSV parser used to validate the regex-based parser."""

import re
from itertools import zip_longest

from matchframe.schemas import RAW_FIELDS


def _parse_records(text):
    """Parse CSV text into records, skipping empty lines. Return None if the quoting is invalid."""
    records = []
    fields = []
    field = ""
    state = "line start"
    for i, char in enumerate(text):
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif text[i : i + 2] == "\r\n" or (char == "\n" and state == "line start"):
            continue
        elif char == "\n":
            records.append([*fields, field])
            fields, field, state = [], "", "line start"
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "field start"
        elif char == '"' and state != "plain":
            field = field + char * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            field, state = field + char, "plain"
    if state == "quoted":
        return None
    return records if state == "line start" else [*records, [*fields, field]]


def reference_parse_file(content):
    """Parse a source file and return its load status, header and data records."""
    records = _parse_records((content or "").removeprefix("\ufeff"))
    if not records:
        return "bad_quoting" if records is None else "empty", [], []
    header, *data = records
    if not set(RAW_FIELDS) <= set(header):
        return "missing_column", [], []
    if any(len(record) > len(header) for record in data):
        return "extra_fields", [], []
    return (
        "loaded",
        header,
        [record + [""] * (len(header) - len(record)) for record in data],
    )


def reference_raw_records(files):
    """Return the file ID, record number and raw fields per record of the loadable files in ``{file_id: content}``."""
    return [
        (
            file_id,
            record_no,
            *[record[header.index(name)] or None for name in RAW_FIELDS],
        )
        for file_id, (_, header, records) in sorted(
            (key, reference_parse_file(content)) for key, content in files.items()
        )
        for record_no, record in enumerate(records, start=1)
    ]


def reference_reassemble_records(content):
    """Yield each record's first line number, text and fields, appending lines until the record parses.

    Malformed records have None as their fields.
    """
    tokens = re.split(r"(\r?\n)", (content or "").removeprefix("\ufeff"))
    start = 0
    while start < len(tokens):
        candidates = (
            "".join(tokens[start : end + 1]) for end in range(start, len(tokens), 2)
        )
        text = (
            next(
                (
                    candidate
                    for candidate in candidates
                    if len(_parse_records(candidate) or ()) == 1
                ),
                None,
            )
            if tokens[start]
            else None
        )
        if tokens[start]:
            yield start // 2 + 1, text or tokens[start], text and _parse_records(text)[
                0
            ]
        start += 2 * (1 + (text or "").count("\n"))


def reference_salvage_records(files):
    """Return the file ID, line number, status and raw fields per record of rejected files in ``{file_id: content}``."""
    rows = []
    for file_id, content in sorted(files.items()):
        (_, _, header), *records = list(reference_reassemble_records(content)) or [
            (0, "", None)
        ]
        if reference_parse_file(content)[0] != "loaded" and set(RAW_FIELDS[:4]) <= set(
            header or ()
        ):
            for line_no, _, fields in records:
                status = (
                    "torn"
                    if fields is None
                    else "overlong" if len(fields) > len(header) else "kept"
                )
                values = (
                    dict(reversed(list(zip_longest(header, fields))))
                    if status == "kept"
                    else {}
                )
                rows.append(
                    (
                        file_id,
                        line_no,
                        status,
                        *[values.get(name) or None for name in RAW_FIELDS],
                    )
                )
    return rows
