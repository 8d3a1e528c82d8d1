"""Read the text fields of a published result. Each parser gives null for text it cannot read."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    nullif,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
    year,
)

# How results are published: "2020/2021", "Ash - Birch", "2:0", and a dash for an absent number.
SEASON_SEPARATOR = "/"
TEAM_SEPARATOR = " - "
SCORE_SEPARATOR = ":"
ABSENT, ABSENT_READS_AS = "-", "0"

# The ways of writing a day that are recognised without being named. Each letter is one digit.
ISO_DATE_FORMAT = "yyyy-MM-dd"
DATE_FORMATS = (ISO_DATE_FORMAT, "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy", "yyyy/MM/dd")

_DATE_FIELD_REGEX = re.compile("yyyy|MM|dd")
_INTEGER_REGEX = r"\A *[0-9]{1,9} *\z"
_DECIMAL_REGEX = r"\A *[0-9]{1,9}(\.[0-9]+)? *\z"
_ISO_DATE_REGEX = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\z"
)


def _cast_if_matches(text: Column, form: str, data_type: str) -> Column:
    return when(text.rlike(form), text.try_cast(data_type))


def _replace_dashes(text: Column) -> Column:
    return replace(text, lit(ABSENT), lit(ABSENT_READS_AS))


def _split_pair(text: Column, separator: str, first: str, second: str) -> Column:
    # Plain searches cost a fraction of the regular expressions behind `split` and LIKE.
    rest = when(
        text.contains(separator), substr(text, instr(text, separator) + len(separator))
    ).otherwise("")
    pieces = {first: substring_index(text, separator, 1), second: rest}
    no_third = ~rest.contains(separator)
    return struct(
        *[
            when(no_third & (piece != ""), piece).alias(name)
            for name, piece in pieces.items()
        ]
    )


def empty_as_null(text: Column) -> Column:
    """Null for empty text, otherwise the text."""
    return nullif(text, lit(""))


def parse_season(text: Column) -> Column:
    """The starting year of a season: 2020 for ``2020/2021``, ``2020/21`` or ``2020``."""
    return _cast_if_matches(
        substring_index(text, SEASON_SEPARATOR, 1), _INTEGER_REGEX, "bigint"
    )


def split_teams(text: Column) -> Column:
    """A struct of ``home_team`` and ``away_team``, untrimmed; both null if there is a third piece."""
    return _split_pair(text, TEAM_SEPARATOR, "home_team", "away_team")


def split_score(text: Column) -> Column:
    """A struct of ``home_score`` and ``away_score``, still text; both null if there is a third piece."""
    return _split_pair(text, SCORE_SEPARATOR, "home_score", "away_score")


def clean_score(text: Column) -> Column:
    """One side's goals. Every dash reads as 0, so an absent score is 0."""
    return _cast_if_matches(_replace_dashes(text), _INTEGER_REGEX, "bigint")


def clean_odds(text: Column) -> Column:
    """Decimal odds. Every dash reads as 0, so ``-`` is 0.0 and ``-150`` is 150.0."""
    return _cast_if_matches(_replace_dashes(text), _DECIMAL_REGEX, "double")


def _date_format_regex(pattern: str) -> str:
    return r"\A" + _DATE_FIELD_REGEX.sub(
        lambda part: f"([0-9]{{{len(part[0])}}})", re.escape(pattern)
    )


def reformat_date(text: Column, pattern: str, into: str) -> Column:
    """Rewrite a beginning that is shaped like one of the DAY_PATTERNS in another, be it a real day or not."""
    parts = _DATE_FIELD_REGEX.findall(pattern)
    return regexp_replace(
        text,
        _date_format_regex(pattern),
        _DATE_FIELD_REGEX.sub(lambda part: f"${parts.index(part[0]) + 1}", into),
    )


def parse_date(text: Column, pattern: str | Column | None = None) -> Column:
    """A kick-off without time zone, by one of the DAY_PATTERNS with an optional time, or by any datetime pattern.

    The default is ISO. A column gives each row one of the DAY_PATTERNS; where it is null, so is the result.
    """
    if isinstance(pattern, Column):
        return coalesce(
            *[when(pattern == known, parse_date(text, known)) for known in DATE_FORMATS]
        )
    if pattern in (None, ISO_DATE_FORMAT):
        return _cast_if_matches(text, _ISO_DATE_REGEX, "timestamp_ntz")
    if pattern in DATE_FORMATS:
        return when(
            text.rlike(_date_format_regex(pattern)),
            parse_date(reformat_date(text, pattern, ISO_DATE_FORMAT)),
        )
    return when(
        year(try_to_timestamp(text, lit(pattern))) > 0,
        to_timestamp_ntz(text, lit(pattern)),
    )
