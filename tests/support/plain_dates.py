"""Pure-Python reference implementations of date parsing and date pattern inference."""

import re
from collections import Counter
from datetime import datetime

from matchframe.functions.parsing import DATE_FORMATS


def reference_parse_date(text, pattern):
    """Parse ``text`` as a date in ``pattern`` with an optional time. Return None if it is invalid."""
    regex = (
        re.sub("[yMd]", "[0-9]", re.escape(pattern))
        + "(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?"
    )
    if not (regex_match := re.fullmatch(regex, text or "")):
        return None
    date_parts = [
        int(text[pattern.index(letter) : pattern.rindex(letter) + 1])
        for letter in "yMd"
    ]
    try:
        return datetime(*date_parts, *map(int, regex_match.groups("0")))
    except ValueError:
        return None


def reference_infer_date_pattern(date_strings):
    """Return the inference status and the pattern that parses the most strings (None on a tie or no match)."""
    counts = Counter(
        pattern
        for text in date_strings
        for pattern in DATE_FORMATS
        if reference_parse_date(text, pattern)
    )
    best_patterns = [
        pattern for pattern, count in counts.items() if count == max(counts.values())
    ]
    return (
        ("inferred", best_patterns[0])
        if len(best_patterns) == 1
        else ("ambiguous" if best_patterns else "none", None)
    )
