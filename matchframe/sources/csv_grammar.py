"""Regular expressions for RFC 4180 CSV: quotes either enclose a whole field or are escaped by doubling inside it.

Possessive quantifiers keep matching linear in the length of the text.
"""

_UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?>{_UNCLOSED_FIELD_PATTERN}"|[^",\n]*+)'
# Spreadsheets and pandas also treat a quote as a literal character unless it starts the field.
_LENIENT_FIELD_PATTERN = rf'(?>{_UNCLOSED_FIELD_PATTERN}"|(?!")[^,\n]*+)'

VALID_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
STRICT_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
LENIENT_RECORD_PATTERN = rf"\A{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+\z"
INCOMPLETE_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z"
# Matches each successive record in a file's contents.
NEXT_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
BLANK_LINE_PATTERN = r"\A[\x00-\x20]*\z"
BOM_PATTERN = r"\A\x{FEFF}"


def build_record_pattern(width: int) -> str:
    """Build a variant of LENIENT_RECORD_PATTERN that matches exactly ``width`` fields."""
    return rf"\A{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN}){{{width - 1}}}+\z"


def has_bad_quoting_sql(record_sql: str, pattern: str = STRICT_RECORD_PATTERN) -> str:
    """Return a SQL predicate that is true if a record has invalid quoting."""
    return f"""(contains({record_sql}, '"') AND {record_sql} NOT RLIKE r'{pattern}')"""


def split_fields_sql(record_sql: str) -> str:
    """Return SQL that splits a correctly quoted record into an array of unquoted fields."""
    unquote_sql = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"transform(regexp_extract_all(',' || {record_sql}, r',({_FIELD_PATTERN})', 1), f -> {unquote_sql})"
