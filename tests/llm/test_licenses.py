import random
import re
import textwrap
from importlib.metadata import distribution
from itertools import pairwise

import pytest

from matchframe.llm import queries
from matchframe.llm.license_templates import (
    LONG_LICENSES,
    Template,
    default_templates,
    load_license_text,
)
from matchframe.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_shuffle,
    collect_sorted_by_id,
    frame,
    generate_text,
    read_rows,
)

LICENSE_TEXTS = {
    template.license: template.wording for template in reversed(default_templates())
}
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def collect_detected_licenses(spark, texts):
    rows = collect_sorted_by_id(scan_licenses(frame(spark, texts)))
    return [
        list(dict.fromkeys(match.license for match in row.license_matches))
        for row in rows
    ]


def test_each_template_matches_itself(spark):
    names, texts, _ = zip(*default_templates(), strict=True)
    rows = collect_sorted_by_id(scan_licenses(frame(spark, texts)))
    assert [row.license_matches[0][:2] for row in rows] == [(name, 1) for name in names]


def test_detects_licenses_embedded_in_text(spark):
    header = (
        " * Copyright 2020 Ash. All rights reserved." + LICENSE_TEXTS["BSD-3-Clause"]
    ).replace("\n", "\n * ")
    texts = [
        f"/*\n{header}\n */\n{generate_text(1, 2000)}",
        f"{generate_text(2, 100_000)}\n{LICENSE_TEXTS['MIT'].replace('AUTHORS', 'MAKERS')}\n{generate_text(3, 200)}",
        "Photo by Ash. RELEASED UNDER THE MIT LICENCE! Ask before printing it.",
        "Released under the Imaginary License.\nYou need a license to drive, and all rights are earned.",
    ]
    rows = collect_sorted_by_id(scan_licenses(frame(spark, [*texts, *EDGE_CASE_TEXTS])))
    detected = [
        list(dict.fromkeys(match.license for match in row.license_matches))
        for row in rows
    ]
    assert detected == [
        ["BSD-3-Clause", "All-Rights-Reserved"],
        ["MIT"],
        ["MIT"],
        *[[]] * (1 + len(EDGE_CASE_TEXTS)),
    ]
    assert 0.95 < rows[1].license_matches[0].dice < 1


def test_distinguishes_long_licenses_with_typos_and_no_appendix(spark):
    rng, texts = random.Random(2), []
    for name in LONG_LICENSES:
        words = (
            load_license_text(name).partition("END OF TERMS AND CONDITIONS")[0].split()
        )
        noisy_text = " ".join(
            word if i < 20 or rng.random() > 0.01 else "typo"
            for i, word in enumerate(words)
        )
        texts.append(
            "\n# ".join(
                [
                    generate_text(1, 3000),
                    *textwrap.wrap(noisy_text, 50),
                    generate_text(2, 3000),
                ]
            )
        )
    assert collect_detected_licenses(spark, texts) == [[name] for name in LONG_LICENSES]
    assert collect_detected_licenses(
        spark, [load_license_text("LGPL-3.0") + load_license_text("GPL-3.0")]
    ) == [["GPL-3.0", "LGPL-3.0"]]


def test_detects_licenses_of_installed_packages(spark):
    expected = {
        "pytest": "MIT",
        "pandas": "BSD-3-Clause",
        "pyarrow": "Apache-2.0",
        "hypothesis": "MPL-2.0",
    }
    license_files = [
        [file for file in distribution(package).files if "LICENSE" in file.name]
        for package in expected
    ]
    texts = [
        min(package_files, key=lambda file: len(file.parts)).read_text()
        for package_files in license_files
    ]
    assert all(
        name in detected
        for name, detected in zip(
            expected.values(), collect_detected_licenses(spark, texts), strict=True
        )
    )


def test_notices_require_matching_license_name_and_version(spark):
    notices = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Our maps may be used under the terms of the ISC licence - see the file for details": [
            "ISC"
        ],
        "Text is available under CC BY-SA 2.0 unless noted.": ["CC-BY-SA-2.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        LICENSE_TEXTS["Apache-2.0"].replace("2.0", "1.1"): [],
        "This work is licensed under the GNU General Public License, version 4.": [],
        "This work is licensed under CC BY-SA 9.0.": [],
        load_license_text("MPL-1.1").replace("1.1", "1.0"): ["All-Rights-Reserved"],
    }
    assert collect_detected_licenses(spark, notices) == list(notices.values())


@pytest.mark.parametrize("min_dice", [0.3, 0.6, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(4)
    vocabulary = ["a", "bb", "ccc", "dddd", "eeeee", "ffffff", "ggggggg"]
    words_by_license = {
        f"L{i:02}": rng.choices(vocabulary, k=rng.randint(1, 20)) for i in range(25)
    }
    words_by_license["long"] = [str(rng.randrange(500)) for _ in range(700)]
    known_bigrams = {
        bigram
        for template_words in words_by_license.values()
        for bigram in pairwise(template_words)
    }
    tokenized_texts = []
    for template_words in [*words_by_license.values()] * 8:
        words = [
            word if rng.random() < 0.95 else rng.choice([*vocabulary, "z"])
            for word in template_words
        ]
        padding = [
            rng.choices([*vocabulary, "z", "z"], k=rng.randrange(12)) for _ in range(2)
        ]
        tokenized_texts.append(padding[0] + words[rng.randrange(3) :] + padding[1])

    def brute_force_matches(words):
        bigrams, matches = list(pairwise(words)), []
        for name, template_words in words_by_license.items():
            template_bigrams, window_scores = set(pairwise(template_words)), []
            for start in (
                i
                for i, bigram in enumerate(bigrams)
                if bigram in known_bigrams and template_bigrams
            ):
                window = set(bigrams[start : start + len(template_words) - 1])
                window_scores.append(
                    (
                        2
                        * len(window & template_bigrams)
                        / (len(window) + len(template_bigrams)),
                        -start,
                        len(window & template_bigrams),
                    )
                )
            dice, neg_start, n_shared = max(window_scores, default=(0, 0, 0))
            if dice >= min_dice:
                matches.append(
                    (
                        -n_shared * dice,
                        name,
                        dice,
                        range(len(words))[-neg_start:][: len(template_words)],
                    )
                )
        matches.sort()
        return [
            (name, dice, " ".join(words[i] for i in span), span.start, span.stop)
            for rank, (_, name, dice, span) in enumerate(matches)
            if all(
                2 * len(set(span) & set(better_match[3])) <= len(span)
                for better_match in matches[:rank]
            )
        ]

    templates = [
        Template(name, " ".join(template_words))
        for name, template_words in words_by_license.items()
    ]
    rows = collect_sorted_by_id(
        scan_licenses(frame(spark, map(" ".join, tokenized_texts)), templates, min_dice)
    )
    assert [row.license_matches for row in rows] == list(
        map(brute_force_matches, tokenized_texts)
    )
    assert any(row.license_matches for row in rows)


def test_license_scan_detects_all_notices_without_false_positives(spark, medium_dir):
    scan_df = queries.license_scan(spark, medium_dir)
    assert_no_python_or_shuffle(scan_df)
    expected = {
        row["doc_id"]: {
            NOTICES[line] for line in row["text"].split("\n") if line in NOTICES
        }
        for row in read_rows(medium_dir)
    }
    assert {
        row.doc_id: set(re.findall("[^,]+", row.licenses)) for row in scan_df.collect()
    } == expected
