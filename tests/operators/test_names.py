import pytest
from matchframe.operators.columns import matches_involving
from tests.support.rows import frame, make_match, collect_sorted_tuples

NAMES_SCHEMA = "team string, sides bigint"

# The smaller task size turns common name fragments and spellings into hot keys.
TASK_SIZES = pytest.mark.parametrize("rows_per_task", [100_000, 4])


def test_compat_name_matching_uses_literal_substrings(spark):
    team_pairs = [("Ash", "Elm"), ("Elm", "Ash B"), ("Ash", "Fir"), ("A.h", "Elm")]
    matches = frame(
        spark,
        [
            make_match(match_id, None, *teams)
            for match_id, teams in enumerate(team_pairs)
        ],
    )
    assert collect_sorted_tuples(
        matches_involving(matches, ["Ash", "Elm"]), "match_id"
    ) == [(0,)]
    assert collect_sorted_tuples(
        matches_involving(matches, ["Ash", "Elm"], compat=True), "match_id"
    ) == [(0,), (1,)]
    assert collect_sorted_tuples(
        matches_involving(matches, ["A.h"], compat=True), "match_id"
    ) == [(3,)]
