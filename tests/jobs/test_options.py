"""Test that a three-point scheme and a day-first date pattern propagate to every job that uses them."""

import pytest

from matchframe.functions.outcomes import PointScheme
from matchframe.plans import stages, streams, training
from matchframe.schemas import (
    CLEANED_MATCHES_SCHEMA,
    FIXTURES_SCHEMA,
    RAW_FIELDS,
    RESULT_FEED_SCHEMA,
)
from tests.support.rows import (
    make_feed_event,
    make_match,
    collect_sorted_tuples,
    write_parquet,
)

THREE_POINT_SCHEME = PointScheme(3, 1, 0)


@pytest.fixture
def matches(tmp_path):
    wins = [
        make_match(day, f"2019-07-0{day}", "Ash", "Birch", 1, 0, 2019, h_match_points=3)
        for day in (1, 2)
    ]
    return write_parquet(tmp_path / "matches.parquet", wins, CLEANED_MATCHES_SCHEMA)


@pytest.fixture
def feed(tmp_path):
    return write_parquet(
        tmp_path / "feed.parquet", [make_feed_event(1, 3, 1)], RESULT_FEED_SCHEMA
    )


def test_streaming_jobs_apply_three_point_scheme(spark, tmp_path, matches, feed):
    standings = streams.follow_standings(
        spark, feed, matches, f"{tmp_path}/standings", scheme=THREE_POINT_SCHEME
    )
    assert collect_sorted_tuples(standings, "team", "points") == [
        ("Ash", 9),
        ("Birch", 0),
    ]
    form = streams.follow_form(
        spark, matches, f"{tmp_path}/form", scheme=THREE_POINT_SCHEME
    )
    assert collect_sorted_tuples(form, "team", "streak_kind", "streak") == [
        ("Ash", "win", 2),
        ("Birch", "loss", 2),
    ]
    assert collect_sorted_tuples(
        streams.follow_feed(
            spark, feed, f"{tmp_path}/events", scheme=THREE_POINT_SCHEME
        ),
        "h_match_points",
    ) == [(3,)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_text(
        f"{','.join(RAW_FIELDS)}\n2020,,Ash - Elm,1:0\n"
    )
    streams.follow_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/files", scheme=THREE_POINT_SCHEME
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/files/cleaned"), "h_match_points"
    ) == [(3,)]


def test_forecast_counts_wins_under_three_point_scheme(spark, tmp_path, matches):
    fixtures = write_parquet(
        tmp_path / "fixtures.parquet",
        [make_match(9, "2020-08-01", "Ash", "Birch")],
        FIXTURES_SCHEMA,
    )
    training.run_fixture_forecast(
        spark,
        fixtures,
        matches,
        f"{tmp_path}/model",
        f"{tmp_path}/forecasts",
        THREE_POINT_SCHEME,
    )
    assert collect_sorted_tuples(
        training.run_description(spark, f"{tmp_path}/model").filter(
            "feature = 'ht_wins'"
        ),
        "hi",
    ) == [(1,)]


def test_run_all_stages_applies_date_pattern_and_point_scheme(
    spark, tmp_path, monkeypatch
):
    def fake_train(_, features_path, predictions_path, model_path):
        spark.read.csv(features_path, header=True).write.parquet(predictions_path)

    monkeypatch.setattr(stages, "_train", fake_train)
    lines = [
        ",".join(RAW_FIELDS),
        *[f"2019,0{day}.10.2019,Ash - Elm,1:0,2,3,4" for day in (1, 5)],
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    features = stages.run_all_stages(
        spark,
        f"{tmp_path}/raw.csv",
        f"{tmp_path}/run",
        THREE_POINT_SCHEME,
        "dd.MM.yyyy",
    )
    assert collect_sorted_tuples(
        features, "ht_points", "ht_wins", "ht_days_ls_match"
    ) == [("0", "0", "-33.0"), ("3", "1", "4.0")]
