"""Detect licences using the Dice coefficient of word bigrams, with no shuffle and no Python on the executors.

Each template is compared with sliding windows of the same length. A matching window must contain a fixed
fraction of the template's bigrams, which allows three lossless pruning filters. The text must have at least that
many known bigrams (length filter), share that many with the template (overlap filter), and contain one of the
template's longest bigrams (prefix filter). Texts with no such signature bigram are skipped entirely.
"""

import json
import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    concat,
    exists,
    floor,
    from_json,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from matchframe.llm.columns import let, index_range, text_or_empty, expand_struct
from matchframe.llm.license_templates import Template, default_templates

# Templates are embedded in the query plan, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 4_000_000

_SPELLINGS = {"licence": "license", "https": "http", " & ": " and "}
# A version number is treated as a single token.
_WORD_REGEX = r"[a-z\p{L}]+|\d+(?:\.\d+){0,3}"
_ROUNDING_TOLERANCE = 1e-9
# Coarse-to-fine search: the stride starts as a fraction of the window, then shrinks to 1 around the best position.
_STEPS_PER_WINDOW, _REFINEMENT = 32, 4
_TEMPLATES_SCHEMA = """array<struct<
    license: string, names: array<string>, bigrams: array<bigint>, width: int, needed: int, steps: array<int>>>"""


def normalise_words(text: Column) -> Column:
    """Tokenise text into lowercase words, dropping punctuation and normalising variant spellings."""
    normalised = lower(text)
    for variant, canonical in _SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    return regexp_extract_all(normalised, lit(_WORD_REGEX), 0)


def _bigrams(words: Column) -> Column:
    return transform(
        index_range(F.size(words) - 1), lambda i: xxhash64(words[i], words[i + 1])
    )


def _join_with_padding(words: Column) -> Column:
    return concat(lit(" "), array_join(words, " "), lit(" "))


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _make_membership_test(hashes: Collection[int]) -> Callable[[Column], Column]:
    """Build a membership predicate backed by a hash table literal. A long IN list would slow down query planning."""
    buckets: list[list[int]] = [[] for _ in range(len(hashes) // 2 + 1)]
    for value in sorted(hashes):
        buckets[value % len(buckets)].append(value)
    table = _json_literal(buckets, "array<array<bigint>>")
    return lambda value: array_contains(
        table[pmod(value, lit(len(buckets))).cast("int")], value
    )


def _steps(width: int) -> list[int]:
    steps = [math.ceil(width / _STEPS_PER_WINDOW)]
    while steps[-1] > 1:
        steps.append(math.ceil(steps[-1] / _REFINEMENT))
    return steps


def _best_window(bigrams: Column, starts: Column, template: Column) -> Column:
    """Return the best-matching window's ``dice`` score, negated index in ``starts`` and ``shared`` bigram count."""

    def score_window_at(index: Column) -> Column:
        def score_window(window: Column) -> Column:
            def build_score(overlap: Column) -> Column:
                dice = 2 * overlap / (F.size(window) + F.size(template["bigrams"]))
                return struct(
                    dice.alias("dice"),
                    (-index).alias("minus_place"),
                    overlap.alias("shared"),
                )

            return let(
                F.size(array_intersect(window, template["bigrams"])), build_score
            )

        return let(
            array_distinct(F.slice(bigrams, starts[index] + 1, template["width"])),
            score_window,
        )

    def search_range(first: Column, last: Column, step: Column) -> Column:
        indices = F.filter(
            sequence(first, last, step),
            lambda index: (index >= 0) & (index < F.size(starts)),
        )
        return array_max(transform(indices, score_window_at))

    def refine(best: Column, step: Column) -> Column:
        return search_range(
            -best["minus_place"] - _REFINEMENT * step,
            -best["minus_place"] + _REFINEMENT * step,
            step,
        )

    steps = template["steps"]
    return aggregate(
        F.slice(steps, 2, F.size(steps)),
        search_range(lit(0), F.size(starts), steps[0]),
        refine,
    )


def _suppress_overlapping_matches(ranked: Column) -> Column:
    """Drop matches that are more than half covered by a higher-ranked match."""

    def covers(better: Column, match: Column) -> Column:
        overlap = least(better["end"], match["end"]) - greatest(
            better["start"], match["start"]
        )
        return 2 * overlap > match["end"] - match["start"]

    return F.filter(
        ranked,
        lambda match, i: ~exists(
            F.slice(ranked, 1, i), lambda better: covers(better, match)
        ),
    )


@dataclass(frozen=True)
class _Catalogue:
    """Templates compiled for a Dice threshold: an array literal, plus predicates for known and signature bigrams."""

    templates: Column
    is_known: Callable[[Column], Column]
    is_telling: Callable[[Column], Column]
    min_dice: float

    @classmethod
    def of(
        cls, spark: SparkSession, templates: Sequence[Template], min_dice: float
    ) -> "_Catalogue":
        """Build a catalogue, normalising the templates with the same expressions as the documents."""
        if (
            sum(len(template.wording) for template in templates)
            > MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                f"The templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
            )

        def normalise(entry: Column) -> Column:
            names = transform(
                F.slice(entry, 2, F.size(entry)),
                lambda name: _join_with_padding(normalise_words(name)),
            )
            return let(
                normalise_words(entry[0]),
                lambda words: struct(words, _bigrams(words), names),
            )

        texts = _json_literal(
            [[template.wording, *template.names] for template in templates],
            "array<array<string>>",
        )
        normalised = spark.range(1).select(transform(texts, normalise)).first()[0]
        rows = []
        signatures = set()
        for template, (words, bigrams, names) in zip(
            templates, normalised, strict=True
        ):
            lengths = {
                bigram: len(words[i] + words[i + 1]) for i, bigram in enumerate(bigrams)
            }
            min_overlap = max(
                math.ceil(
                    min_dice / (2 - min_dice) * len(lengths) - _ROUNDING_TOLERANCE
                ),
                1,
            )
            signatures.update(
                sorted(lengths, key=lengths.get, reverse=True)[
                    : len(lengths) - min_overlap + 1
                ]
            )
            search_params = {
                "width": len(bigrams),
                "needed": min_overlap,
                "steps": _steps(len(bigrams)),
            }
            rows.append(
                {
                    "license": template.license,
                    "names": names,
                    "bigrams": list(lengths),
                    **search_params,
                }
            )
        known = {bigram for row in rows for bigram in row["bigrams"]}
        return cls(
            _json_literal(rows, _TEMPLATES_SCHEMA),
            _make_membership_test(known),
            _make_membership_test(signatures),
            min_dice,
        )

    def matches(self, words: Column) -> Column:
        """Return each template's best passage that meets the similarity threshold, best match first."""

        def match_bigrams(bigrams: Column) -> Column:
            def match_candidates(starts: Column) -> Column:
                candidates = let(
                    array_distinct(transform(starts, lambda i: bigrams[i])),
                    self._candidates,
                )
                return transform(
                    candidates,
                    lambda template: self._match(words, bigrams, starts, template),
                )

            known_starts = F.filter(
                index_range(F.size(bigrams)), lambda i: self.is_known(bigrams[i])
            )
            return when(
                exists(bigrams, self.is_telling), let(known_starts, match_candidates)
            ).otherwise(array())

        return sort_array(array_compact(let(_bigrams(words), match_bigrams)))

    def _candidates(self, known: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            overlap = F.size(array_intersect(template["bigrams"], known))
            return (F.size(known) >= template["needed"]) & (
                overlap >= template["needed"]
            )

        return F.filter(self.templates, has_min_overlap)

    def _match(
        self, words: Column, bigrams: Column, starts: Column, template: Column
    ) -> Column:
        def build_match(best: Column) -> Column:
            start = starts[-best["minus_place"]]
            size = template["width"] + 1
            # Insertions in a long text can shift its best window to start just after the title.
            margin = least(floor(size / _STEPS_PER_WINDOW).cast("int"), start)
            passes_name_check = (F.size(template["names"]) == 0) | let(
                _join_with_padding(F.slice(words, start - margin + 1, size + margin)),
                lambda passage: exists(
                    template["names"], lambda name: passage.contains(name)
                ),
            )
            fields = {
                "rank": -best["shared"] * best["dice"],
                "license": template["license"],
                "dice": best["dice"],
                "passage": array_join(F.slice(words, start + 1, size), " "),
                "start": start,
                "end": least(start + size, F.size(words)),
            }
            match = struct(*[value.alias(name) for name, value in fields.items()])
            return when(
                (best["dice"] >= self.min_dice - _ROUNDING_TOLERANCE)
                & passes_name_check,
                match,
            )

        return let(_best_window(bigrams, starts, template), build_match)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, min_dice: float = 0.8
) -> DataFrame:
    """Add a ``license_matches`` column with the best window for every template that reaches ``min_dice``.

    Each match has a ``license``, a ``dice`` score and the ``passage`` of normalised words in [``start``, ``end``).
    It must contain one of the template's names, so an unknown licence version is not mistaken for a known one.
    Matches are ranked by shared bigram count times Dice score, with ties broken by name. Higher-ranked matches
    suppress those they mostly cover, such as a notice quoted in a licence or a near-identical related licence.

    Null and empty texts have no matches. Runtime is linear in the text length. Rows are processed independently,
    and other columns are preserved.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    catalogue = _Catalogue.of(
        docs.sparkSession,
        default_templates() if templates is None else templates,
        min_dice,
    )
    ranked_matches = let(
        let(normalise_words(text_or_empty()), catalogue.matches),
        _suppress_overlapping_matches,
    )
    matches = transform(ranked_matches, lambda match: match.dropFields("rank"))
    return expand_struct(docs, struct(matches.alias("license_matches")))
