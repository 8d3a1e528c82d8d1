"""Reject documents whose text statistics are outliers for their language and source.

Uses only DataFrame operations; no Python runs on the executors.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from matchframe.llm.columns import (
    WORD_REGEX,
    let,
    index_range,
    total,
    text_or_empty,
    expand_struct,
)
from matchframe.llm.robust import NestedMcd, chi_squared_quantile, with_squared_distance
from matchframe.operators.skew import HotKeys
from matchframe.runtime import materialize_with_count

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_marked_words",
]

_REPEAT_NGRAM_SIZE = 3
# Each document coordinate is defined by a transform that makes a ratio more normally distributed, the
# ratio's numerator and denominator, and the smallest nonzero value of the numerator.
_LOGARITHM, _ARCSINE = "ln({})", "asin(sqrt({}))"
_COORDINATES = [
    (_LOGARITHM, "word_chars", "n_words", 1),
    (_LOGARITHM, "n_words", "n_lines", 1),
    (_ARCSINE, "n_marked_words", "n_words", 1),
    (_ARCSINE, "n_symbols", "word_chars", 1),
    (_ARCSINE, "n_dup_lines", "n_lines", 1),
    (_ARCSINE, "n_repeat_words", "n_words", 2 * _REPEAT_NGRAM_SIZE),
]
_NON_BLANK_LINE_REGEX = r"[^\x20\x09-\x0D]"
# Matches from a word's first uppercase letter, digit, punctuation mark or symbol to the end of the word.
_MARKED_WORD_REGEX = r"[^a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{M}][^\x20\x09-\x0D]*"


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share their ``key`` with an adjacent element."""
    return let(
        sorted_array,
        lambda values: F.filter(
            values,
            lambda value, i: key(value).isin(
                key(get(values, i - 1)), key(get(values, i + 1))
            ),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    N-grams are first sorted as longs that pack a hash and a start index. Only those with a duplicate hash
    are then sorted by their words, which makes the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_newly_covered(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_NGRAM_SIZE)),
        )

    by_hash = sort_array(
        F.transform(
            index_range(size(words) - _REPEAT_NGRAM_SIZE + 1), pack_hash_and_start
        )
    )
    by_words = sort_array(
        F.transform(
            _adjacent_duplicates(by_hash, lambda packed: shiftright(packed, 32)),
            unpack_ngram,
        )
    )
    repeated = _adjacent_duplicates(by_words, lambda ngram: ngram["words"])
    return total(let(sort_array(repeated["start"]), count_newly_covered))


def text_statistics(text: Column) -> Column:
    """Return a struct of the :data:`STATISTICS` for a non-null text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the occurrences of ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier one.
    ``n_repeat_words`` counts the words in trigrams that occur at least twice. ``n_marked_words`` counts
    the words containing an uppercase letter, digit, punctuation mark or symbol.
    """

    def build_struct(words: Column, lines: Column) -> Column:
        values = [
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit("[#*$%&|<>]")),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
            regexp_count(text, lit(_MARKED_WORD_REGEX)),
        ]
        return struct(
            *[
                value.cast("bigint").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            ]
        )

    all_words = regexp_extract_all(text, lit(WORD_REGEX), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_NON_BLANK_LINE_REGEX)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_struct(words, lines)),
    )


def _coordinates_sql() -> list[str]:
    """Build SQL for a document's coordinates ``x`` and their ``resolution``, the change from one more occurrence."""
    values, resolutions = [], []
    for transform, numerator, denominator, step in _COORDINATES:
        adjusted_denominator = (
            f"({denominator} + {step})" if transform == _ARCSINE else denominator
        )
        values.append(transform.format(f"{numerator} / {denominator}"))
        resolutions.append(
            " - ".join(
                transform.format(f"({numerator} + {delta}) / {adjusted_denominator}")
                for delta in (step, 0)
            )
        )
    arrays = {"x": values, "resolution": resolutions}
    return [
        f"IF(base_failed, NULL, array({', '.join(items)})) AS {name}"
        for name, items in arrays.items()
    ]


def evaluate_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-6,
    prior_documents: float = 30.0,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``by`` columns, its :data:`STATISTICS` and the filter result.

    ``base_failed`` flags a text with fewer than ``min_words`` words, with no words (including a null text), or
    with more than ``max_repeat_percent`` of its words repeated. All other documents, including duplicates,
    contribute to their group's minimum covariance determinant (MCD) estimate. ``distance`` is the Mahalanobis
    distance from that estimate, and these documents are ``kept`` unless it exceeds the cutoff that would
    reject a fraction ``false_positive_rate`` of a normally distributed group.

    Every group, however small, has its own estimate, shrunk towards its language's estimate with a weight of
    ``prior_documents`` documents; each language is shrunk towards the whole corpus in the same way. Null is
    treated as a regular group value. Other columns are dropped.
    """
    failure_condition = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    group_keys = [
        xxhash64(to_json(struct(lit(depth), *by[:depth])))
        for depth in range(len(by) + 1)
    ]
    with_statistics = expand_struct(
        docs.select("doc_id", *by, "text"), text_statistics(text_or_empty())
    )
    features, num_rows = materialize_with_count(
        with_statistics.withColumn("base_failed", expr(failure_condition)).select(
            struct("doc_id", *by, *STATISTICS, "base_failed").alias("row"),
            *map(expr, _coordinates_sql()),
            array(*group_keys).alias("groups"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    hot_keys = HotKeys.among(
        features.select(explode("groups").alias("group")), num_rows, ["group"]
    )
    estimator = NestedMcd(len(_COORDINATES), prior_points=prior_documents)
    estimates = estimator.fit(
        features.filter("x IS NOT NULL"), len(group_keys), hot_keys
    )
    with_group = features.withColumn("group", element_at("groups", -1))
    joined = hot_keys.left_join(with_group, estimates, ["group"], deal_by="serial")
    scored = with_squared_distance(joined, estimator.dimensions)
    squared_distance = col("squared")
    passes_filter = ~col("row.base_failed") & (
        squared_distance
        <= chi_squared_quantile(1 - false_positive_rate, estimator.dimensions)
    )
    return scored.select(
        "row.*", sqrt(squared_distance).alias("distance"), passes_filter.alias("kept")
    )
