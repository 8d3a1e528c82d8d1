from matchframe.functions.outcomes import PointScheme
from matchframe.operators.cleaning import clean_matches
from matchframe.operators.feature_audit import audit_features
from matchframe.operators.features import build_features
from matchframe.operators.sampling import train_test_split
from matchframe.schemas import MATCH_FEATURES_SCHEMA, RAW_MATCHES_SCHEMA, SIDE_FEATURES
from tests.support.rows import (
    SAMPLE_RAW_MATCHES,
    frame,
    make_match,
    collect_sorted_tuples,
)


def make_feature_row(match_id, day, home, away=None, season=2020, **overrides):
    values = dict.fromkeys(SIDE_FEATURES, 0) | {"ls_winner": "-33"} | overrides
    return make_match(
        match_id, day and f"{season}-08-{day:02}", home, away, season=season, **values
    )


def test_built_features_pass_audit(spark):
    assert (
        audit_features(
            build_features(
                clean_matches(frame(spark, SAMPLE_RAW_MATCHES, RAW_MATCHES_SCHEMA))
            )
        ).collect()
        == []
    )


def test_each_rule_flags_exactly_its_violations(spark):
    rows_by_rule = {
        "unfilled": [
            make_feature_row(1, 1, "A", h_odd=None),
            make_feature_row(2, 1, "B", ls_winner=None),
        ],
        "record": [make_feature_row(3, 1, "C", at_points=4, at_wins=2, at_draws=1)],
        "streak": [make_feature_row(4, 1, "D", ht_win_streak=1, ht_draw_streak=2)],
        "rank": [
            make_feature_row(5, 1, "E", ht_rank=1),
            make_feature_row(6, None, "F", "E"),
            make_feature_row(7, 1, "G", season=2021, ht_ls_rank=-33),
        ],
        "falling": [
            make_feature_row(8, 9, "H", ht_goals=2),
            make_feature_row(9, 9, "I", "H", at_goals=2),
        ],
        None: [
            *[
                make_feature_row(10, 1, "G"),
                make_feature_row(11, 1, "G", season=2023, ht_ls_rank=5),
                make_feature_row(12, 2, "J", ht_points=5, ht_wins=2),
            ],
            *[
                make_feature_row(13, 1, "H", ht_goals=3),
                make_feature_row(14, 1, "H", ht_goals=1),
                make_feature_row(15, None, "H"),
            ],
            *[
                make_feature_row(16, 1, "-33", "K", ht_rank=1, ht_goals=9),
                make_feature_row(17, 1, "-33", "K"),
                make_feature_row(18, 2, "-33"),
            ],
        ],
    }
    features = frame(
        spark,
        [row for rows in rows_by_rule.values() for row in rows],
        MATCH_FEATURES_SCHEMA,
    )
    expected = [
        (row["match_id"], rule)
        for rule, rows in rows_by_rule.items()
        for row in rows
        if rule
    ]
    assert collect_sorted_tuples(audit_features(features)) == expected
    assert collect_sorted_tuples(audit_features(features, PointScheme(3, 1, 0))) == [
        *expected,
        (12, "record"),
    ]


def test_flags_duplicates_and_leakage_in_large_duplicate_group(spark, limit_tasks):
    features = frame(
        spark,
        [make_feature_row(match_id, 1, "Ash", "Elm") for match_id in range(200)],
        MATCH_FEATURES_SCHEMA,
    )
    limit_tasks(30)
    leaks = collect_sorted_tuples(
        train_test_split(features)
        .filter("split = 'test'")
        .selectExpr("match_id", "'leak'")
    )
    assert collect_sorted_tuples(audit_features(features)) == sorted(
        leaks + [(match_id, "repeat") for match_id in range(199)]
    )
