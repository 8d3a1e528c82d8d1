"""Detect and redact credentials. Rows are scanned independently, with no shuffle or Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    flatten,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from matchframe.llm.columns import (
    let,
    replace_spans,
    prefix_sums,
    text_or_empty,
    expand_struct,
)
from matchframe.llm.randomness import (
    TRUSTED_LENGTH,
    filter_random_tokens,
    structure_p_value,
)

RANDOM = "random"

# Maps each kind to (regex, capture group of the secret, minimum secret length). The group must end the match.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
KNOWN_KINDS = tuple(_SECRET_PATTERNS)


def _find_matches(
    text: Column, pattern: str, group: int = 0, min_length: int = 0
) -> Column:
    """Return each leftmost match's ``start``, ``end`` and captured ``token``, skipping tokens under ``min_length``."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - length(match)).alias("start"), end.alias("end")
            ),
        )
        tokens = regexp_extract_all(text, lit(pattern), group) if group else matches
        token_spans = zip_with(
            spans, tokens, lambda span, token: span.withField("token", token)
        )
        return when(size(matches) > 0, token_spans).otherwise(array())

    token_spans = let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    return F.filter(token_spans, lambda match: length(match["token"]) >= min_length)


def _tag_matches(matches: Column, kind: str, precedence: int) -> Column:
    """Convert each match to a ``secret`` struct, preceded by its sort keys ``start`` and ``precedence``."""

    def tag_match(match: Column) -> Column:
        value_start = (match["end"] - length(match["token"])).alias("value_start")
        secret = struct(
            lit(kind).alias("kind"), match["start"], match["end"], value_start
        )
        return struct(
            match["start"], lit(precedence).alias("precedence"), secret.alias("secret")
        )

    return transform(matches, tag_match)


def _candidates(
    text: Column, min_length: int, target_fdr: float, trusted_length: int
) -> Column:
    """Find runs of key characters. A run with slashes that is not random as a whole is split into path segments."""

    def split_if_path(match: Column) -> Column:
        def to_absolute_offsets(segment: Column) -> Column:
            offsets = [
                (match["start"] + segment[field]).alias(field)
                for field in ("start", "end")
            ]
            return struct(*offsets, segment["token"])

        is_path = match["token"].contains("/") & (
            structure_p_value(match["token"], trusted_length) > target_fdr
        )
        segments = transform(
            _find_matches(match["token"], f"[^/]{{{min_length},}}"), to_absolute_offsets
        )
        return when(is_path, segments).otherwise(array(match))

    return flatten(
        transform(
            _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"), split_if_path
        )
    )


def scan_secrets(
    docs: DataFrame,
    min_random_length: int = 20,
    target_fdr: float = 0.05,
    trusted_length: int = TRUSTED_LENGTH,
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start`` and exclusive ``end``, in 0-based code points.

    Three kinds are matched by regex: ``assign``, the assignment of a password, secret, token or API
    key; ``access``, a cloud access key id; and ``hex``, a long hexadecimal number. The fourth, ``random``,
    is any run of at least ``min_random_length`` key characters that passes the randomness tests, with the
    false discovery rate controlled at ``target_fdr`` within each document. Path segments also count as
    runs. Each run is tested in full, but its length counts as evidence only up to ``trusted_length``,
    so that long encoded text is not mistaken for a key.

    ``value_start`` is the offset of the secret value, which in an assignment follows the name. Spans are
    sorted by start, then by kind in the order above; spans of different kinds may overlap. Null and empty
    texts yield no secrets. Other columns pass through.
    """
    text = text_or_empty()
    matches = {
        kind: _find_matches(text, *pattern_spec)
        for kind, pattern_spec in _SECRET_PATTERNS.items()
    }
    candidates = _candidates(
        text, max(min_random_length, 2), target_fdr, trusted_length
    )
    matches[RANDOM] = filter_random_tokens(candidates, target_fdr, trusted_length)
    sorted_matches = sort_array(
        concat(
            *[_tag_matches(matches[kind], kind, i) for i, kind in enumerate(matches)]
        )
    )
    return expand_struct(docs, struct(sorted_matches["secret"].alias("secrets")))


def redact_secrets(
    scanned_docs: DataFrame, replacement: str = "[REDACTED]"
) -> DataFrame:
    """Replace the values found by :func:`scan_secrets` with ``replacement``. Texts without secrets are unchanged."""
    value_spans = expr(
        "transform(secrets, secret -> struct(secret.value_start AS start, secret.end AS end))"
    )
    return scanned_docs.withColumn(
        "text", replace_spans(col("text"), value_spans, replacement)
    )
