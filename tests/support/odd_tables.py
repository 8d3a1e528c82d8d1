"""Generate small versions of the standard tables with the edge cases their schemas allow.

All data is synthetic, and the malformed text is intentional. It includes nulls in nullable columns,
duplicates, ties and skewed keys: one team in a third of the matches and one match with many conflicting records.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from matchframe.schemas import ODDS_COLUMNS, RAW_FIELDS, SIDE_FEATURES, TABLE_SCHEMAS
from tests.support.rows import make_match, write_parquet

TEAM_NAMES = [
    *[
        "Ash",
        "Ash B",
        "ash",
        " Ash",
        "Ash  B",
        "Birch",
        "Cedar",
        "Stoke-on-Ash",
        "Elm (Res.)",
        "E.m",
        "-33",
        "",
    ],
    *[
        'Oak, "Old"',
        "Fir\\",
        "Two\nLines",
        "Car\rriage",
        "Win\r\ndows",
        "Élan",
        "E\u0301lan",
        "Ｙew",
        "𝒴ew",
        "杉",
    ],
]
SEASONS = [2019, 2020, 2022, 2023]
ODDS_VALUES = [1.0, 1.25, 1.8, 2.0, 2.625, 3.4, 4.0, 7.5, 1200.0, 0.0, -2.0, None]

MALFORMED_FIELDS = {
    "season": [
        "2020/ 2021",
        " 2020 ",
        "2020-2021",
        "Season 2020",
        "/2020",
        "1234567890",
        "２０２０",
        "2020\n",
        "",
        None,
    ],
    "date": [
        "2020-02-30",
        "2020-08-01 25:00",
        "2020-08-01T18:30",
        "2020-08-01 18:30:60",
        "2020-8-1",
        " ",
        "",
        None,
    ],
    "match_name": [
        "Ash",
        "Ash - ",
        " - Birch",
        "Ash - - Birch",
        "Ash - Birch - Cedar",
        "A -  - B",
        "",
        None,
    ],
    "result": [
        "10:2",
        "2 : 0",
        "02:2",
        "-:-",
        "-:0",
        "-1:1",
        "2:",
        "2-0",
        "1:1 pen.",
        "1:1:1",
        "1:1\n",
        "",
        None,
    ],
    **{
        name: [
            "-",
            "-150",
            "2",
            " 2.5 ",
            "2,10",
            "5/2",
            "2.",
            ".5",
            "1e3",
            "1.-",
            "\t2",
            "",
            None,
        ]
        for name in ODDS_COLUMNS
    },
}

_HEADER = ",".join(RAW_FIELDS)
_RECORD = "2020,2020-08-01,Ash - Birch,1:0,2,3,4"
MALFORMED_FILES = [
    None,
    "",
    "\ufeff\r\n\n",
    _HEADER,
    f"\ufeff{_HEADER}\r\n\r\n{_RECORD}",
    f'{_HEADER}\n2020,2020-08-01\n""\n,\n',
    f"{_HEADER},result\n{_RECORD},9:9\n",
    f"{_HEADER}\n{_RECORD},one too many\n",
    f'{_HEADER}\n2020,2020-08-01,"Ash - Bir',
    f'{_HEADER}\n2020,2020-08-01,Ash "B" - Birch,1:0,2,3,4\n',
    f'{_HEADER}\n2020,2020-08-01,"Ash" - Birch,1:0,2,3,4\n',
    "season,date,match_name,result\n2020,2020-08-01,Ash - Birch,1:0\n",
]


def _maybe_inject_edge_case(rng, edge_cases, default, share=0.05):
    return rng.choice(edge_cases) if rng.random() < share else default


def _match(rng, match_id, seasons=SEASONS):
    season = rng.choice(seasons)
    kick_off = datetime(season, 10, 20) + timedelta(
        days=rng.randrange(25), hours=rng.choice([0, 0, 19.5])
    )
    date = _maybe_inject_edge_case(
        rng,
        [None, kick_off + timedelta(microseconds=1), kick_off.replace(year=1969)],
        kick_off,
    )
    home_team = _maybe_inject_edge_case(
        rng, [None, "Touring XI"], rng.choice(TEAM_NAMES)
    )
    away_team = _maybe_inject_edge_case(
        rng,
        ["Touring XI"],
        _maybe_inject_edge_case(rng, [None, home_team], rng.choice(TEAM_NAMES)),
        share=1 / 3,
    )
    scores = [
        _maybe_inject_edge_case(rng, [-1, 12], rng.randrange(4), share=0.02)
        for _ in range(2)
    ]
    row = make_match(
        match_id,
        date,
        home_team,
        away_team,
        *scores,
        season=season,
        **{name: rng.choice(ODDS_VALUES) for name in ODDS_COLUMNS},
    )
    return row | _maybe_inject_edge_case(
        rng, [{"winner": "VOID"}, {"h_match_points": 3}, {"match_name": None}], {}
    )


def _generate_raw_fields(rng):
    match_row = _match(rng, 0)
    fields = {
        "season": f"{match_row['season']}/{match_row['season'] + 1}",
        "date": match_row["date"] and match_row["date"].strftime("%Y-%m-%d %H:%M"),
        "match_name": match_row["match_name"],
        "result": f"{match_row['home_score']}:{match_row['away_score']}",
        **{name: f"{rng.uniform(1, 9):.2f}" for name in ODDS_COLUMNS},
    }
    return {
        name: _maybe_inject_edge_case(rng, MALFORMED_FIELDS[name], value)
        for name, value in fields.items()
    }


def _generate_raw_matches(rng):
    edge_cases = [
        {name: value} for name, values in MALFORMED_FIELDS.items() for value in values
    ]
    return [
        {"match_id": i, **_generate_raw_fields(rng), **overrides}
        for i, overrides in enumerate(edge_cases + [{}] * 200)
    ]


def _generate_result_files(rng):
    contents = list(MALFORMED_FILES)
    for _ in range(12):
        buffer = io.StringIO()
        columns = rng.sample([*RAW_FIELDS, "crowd", "empty"], len(RAW_FIELDS) + 2)
        writer = csv.DictWriter(
            buffer, columns, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        writer.writeheader()
        writer.writerows(
            {**_generate_raw_fields(rng), "crowd": f"+{i}"}
            for i in range(rng.randrange(1, 15))
        )
        contents.append(buffer.getvalue())
    return [
        {
            "file_id": i,
            "file_name": f"{i % 20}.csv",
            "fetched_at": datetime(2024, 1, 1),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]


def _generate_cleaned_matches(rng):
    matches = [_match(rng, match_id) for match_id in range(-5, 400)]
    duplicates = [
        {**rng.choice(matches[:8]), "match_id": match_id}
        for match_id in range(400, 440)
    ]
    return matches + [
        row | _maybe_inject_edge_case(rng, [{"home_score": 7}], {}, share=0.2)
        for row in duplicates
    ]


def _generate_result_feed(rng):
    events = []
    for event_id in range(150):
        sent_at = datetime(2024, 3, rng.randrange(1, 5))
        delay = rng.choice(
            [timedelta(0), timedelta(hours=24), timedelta(hours=24, microseconds=1)]
        )
        match_id = _maybe_inject_edge_case(
            rng, [7], rng.randrange(380, 520), share=1 / 3
        )
        event = {
            "event_id": event_id,
            "match_id": match_id,
            "sent_at": sent_at,
            "received_at": sent_at + delay,
        }
        events.append(
            event
            | _maybe_inject_edge_case(
                rng,
                [{"withdrawn": True}],
                {"withdrawn": False, **_generate_raw_fields(rng)},
                0.15,
            )
        )
    return events + rng.sample(events, 20)


def _generate_match_features(rng):
    rows = []
    for match_id in range(200):
        row = _match(rng, match_id)
        for name, dtype in SIDE_FEATURES.items():
            value = (
                rng.randrange(12) / 3
                if dtype.typeName() == "double"
                else rng.randrange(20)
            )
            row[name] = _maybe_inject_edge_case(rng, [None, -33], value)
        row["ls_winner"] = rng.choice(["HOME_TEAM", "AWAY_TEAM", "-33", "VOID", None])
        rows.append(
            row | {"ht_draws": 4, "at_draws": None, "ht_wins": 1 if match_id < 3 else 0}
        )
    return rows + [{**rows[0], "match_id": match_id} for match_id in range(200, 300)]


def _generate_forecasts(rng):
    forecasts = [
        {
            "match_id": _maybe_inject_edge_case(
                rng, [7], rng.randrange(380, 520), share=1 / 3
            ),
            "model": rng.choice(["busy", "busy", "Busy", "quiet", "(none)", "é"]),
            "label": _maybe_inject_edge_case(rng, [3, -1], rng.choice([0, 1, 2, None])),
            "prediction": _maybe_inject_edge_case(rng, [None, 5], rng.randrange(3)),
            "issued_at": datetime(2020, 10, 19)
            + timedelta(days=rng.randrange(30), seconds=rng.choice([0, -1])),
            **{name: rng.choice(ODDS_VALUES) for name in ODDS_COLUMNS},
        }
        for _ in range(500)
    ]
    single_row_models = [
        {**forecasts[0], "model": "lone", "label": 2, "prediction": 1},
        {**forecasts[0], "model": "idle", "prediction": 5},
    ]
    return forecasts + forecasts[:20] + single_row_models


def write_edge_case_tables(folder, seed=7):
    """Write all standard tables into ``folder``, with their rows in random order."""
    rng = Random(seed)
    tables = {
        "raw_matches": _generate_raw_matches(rng),
        "result_files": _generate_result_files(rng),
        "cleaned_matches": _generate_cleaned_matches(rng),
        "fixtures": [
            _match(rng, match_id, [*SEASONS, 2021, 2024])
            for match_id in range(430, 510)
        ],
        "result_feed": _generate_result_feed(rng),
        "match_features": _generate_match_features(rng),
        "forecasts": _generate_forecasts(rng),
    }
    for name, rows in tables.items():
        write_parquet(
            f"{folder}/{name}.parquet", rng.sample(rows, len(rows)), TABLE_SCHEMAS[name]
        )
