"""Column expressions that distinguish randomly generated tokens from words, names and paths.

A token's encoding is inferred from its characters. A battery of tests is then run against that alphabet
(Knuth, Seminumerical Algorithms, 3.3): chi-squared uniformity of symbols and of character classes, runs
above and below the midpoint, and serial correlation. The sum of their squared scores is the token's
``deviation`` from randomness.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    call_function,
    char,
    coalesce,
    exp,
    least,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    signum,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from matchframe.llm.columns import let, total

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Alphabets in the order they are tried. Single-case alphabets require both a letter and a digit,
# so plain words and numbers are tested against base62, where they fail the randomness tests.
_ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "_-",
}
_CLASSES = (string.digits, string.ascii_uppercase, string.ascii_lowercase, "+/_-")
# Each symbol is re-encoded as this code point plus the symbol's index in its alphabet.
_FIRST_CODE = ord("0")
_CODES = "".join(chr(_FIRST_CODE + index) for index in range(64))
# A random token's deviation is approximately chi-squared with this many degrees of freedom.
_DEGREES_OF_FREEDOM = 5
# Structured text has a deviation of at least about one per character. This is only assumed up to this
# length, because long encoded text deviates less than that without being a key.
TRUSTED_LENGTH = 64


def infer_encoding(token: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of the smallest encoding that matches ``token``, or null if none does."""
    has_digit_and_letter = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    candidates = [
        when(
            token.rlike(f"^[{alphabet}]++$")
            & (has_digit_and_letter | lit(alphabet.startswith(_BASE62))),
            struct(lit(name).alias("name"), lit(alphabet).alias("alphabet")),
        )
        for name, alphabet in _ALPHABETS.items()
    ]
    return coalesce(*candidates)


def _count_chars(characters: str, text: Column) -> Column:
    return F.length(regexp_replace(text, f"[^{characters}]+", ""))


def _class_chi_squared(token: Column, alphabet: Column) -> Column:
    terms = []
    for char_class in _CLASSES:
        expected = (
            _count_chars(char_class, alphabet) / F.length(alphabet) * F.length(token)
        )
        terms.append(
            coalesce(
                try_divide((_count_chars(char_class, token) - expected) ** 2, expected),
                lit(0.0),
            )
        )
    return sum(terms)


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return a struct of randomness test statistics for a token of two or more symbols from ``alphabet``.

    ``uniformity``, ``runs`` and ``serial`` are z-scores. ``classes`` is the chi-squared statistic
    over the token's counts of digits, uppercase letters, lowercase letters and punctuation.
    """

    def compute_statistics(codes: Column) -> Column:
        length = F.length(codes)
        radix = F.length(alphabet)

        def squared_count(symbol_index: Column) -> Column:
            other_codes = replace(
                codes.cast("string"), char(symbol_index + _FIRST_CODE), lit("")
            )
            return (length - octet_length(other_codes)) ** 2

        def centred_code(position: Column) -> Column:
            return (
                F.ascii(substring(codes, position, 1).cast("string"))
                - _FIRST_CODE
                - (radix - 1) / 2
            )

        def sum_over_range(
            first: Column, last: Column, term: Callable[[Column], Column]
        ) -> Column:
            return aggregate(
                sequence(first, last), lit(0.0), lambda acc, i: acc + term(i)
            )

        chi_squared = (
            radix / length * sum_over_range(lit(0), radix - 1, squared_count) - length
        )
        sign_agreement = sum_over_range(
            lit(2), length, lambda i: signum(centred_code(i - 1) * centred_code(i))
        )
        lag_product_sum = sum_over_range(
            lit(2), length, lambda i: centred_code(i - 1) * centred_code(i)
        )
        return struct(
            (
                (chi_squared - radix + 1) / sqrt(2 * (radix - 1) * (1 - 1 / length))
            ).alias("uniformity"),
            _class_chi_squared(token, alphabet).alias("classes"),
            (-sign_agreement / sqrt(length - 1)).alias("runs"),
            (12 * lag_product_sum / (radix**2 - 1) / sqrt(length - 1)).alias("serial"),
        )

    return let(
        call_function("translate", token, alphabet, lit(_CODES)).cast("binary"),
        compute_statistics,
    )


def _capped_length(token: Column, trusted_length: int) -> Column:
    return least(F.length(token), lit(trusted_length))


def structure_p_value(token: Column, trusted_length: int = TRUSTED_LENGTH) -> Column:
    """Return the probability that a structured token of the same length deviates from randomness this little.

    A structured token's deviation is noncentral chi-squared, whose square root is approximately normal. A short
    token therefore never gets a low p-value, however random it looks. Returns 1 if no encoding matches.
    """

    def compute_z_score(stats: Column) -> Column:
        deviation = (
            stats["uniformity"] ** 2
            + stats["classes"]
            + stats["runs"] ** 2
            + stats["serial"] ** 2
        )
        return sqrt(deviation) - sqrt(
            _capped_length(token, trusted_length) + _DEGREES_OF_FREEDOM - 1
        )

    def normal_cdf(z_score: Column) -> Column:
        # Logistic approximation from Bowling et al. (2009), accurate to within 0.0002.
        return 1 / (1 + exp(-1.5976 * z_score - 0.07056 * z_score**3))

    stats = let(
        infer_encoding(token)["alphabet"],
        lambda alphabet: run_randomness_tests(token, alphabet),
    )
    return coalesce(let(let(stats, compute_z_score), normal_cdf), lit(1.0))


def filter_random_tokens(
    candidates: Column, target_fdr: float, trusted_length: int = TRUSTED_LENGTH
) -> Column:
    """Filter an array of structs to those whose ``token`` tests as random, at false discovery rate ``target_fdr``.

    Uses the Benjamini-Hochberg procedure, weighted by token length (Genovese, Roeder and Wasserman, 2006).
    """

    def apply_benjamini_hochberg(items: Column) -> Column:
        lengths = transform(
            items, lambda item: _capped_length(item["token"], trusted_length)
        )

        def compute_weighted_p_values(total_length: Column) -> Column:
            p_values = transform(
                items, lambda item: structure_p_value(item["token"], trusted_length)
            )
            return zip_with(
                p_values,
                lengths,
                lambda p_value, length: p_value * total_length / length,
            )

        def select_significant(p_values: Column) -> Column:
            passing = F.filter(
                sort_array(p_values), lambda p_value, i: p_value <= (i + 1) * target_fdr
            )
            return let(
                array_max(passing),
                lambda threshold: F.filter(
                    items, lambda _, i: p_values[i] <= threshold
                ),
            )

        return let(let(total(lengths), compute_weighted_p_values), select_significant)

    return let(candidates, apply_benjamini_hochberg)
