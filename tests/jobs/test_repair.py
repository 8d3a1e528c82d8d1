from datetime import datetime
from matchframe.plans.ingest import run_assembly
from matchframe.queries.inputs import archive
from matchframe.schemas import RAW_FIELDS, RESULT_FILES_SCHEMA
from tests.support.rows import collect_sorted_tuples, write_parquet

# Synthetic fields in alternative formats, paired with their expected parsed values.
REPAIRABLE_CASES = [
    ({"season": "Season 12345 2020-2021"}, {"season": 2020}),
    ({"date": "05.10.2019"}, {"date": datetime(2019, 10, 5)}),
    ({"result": "0-2"}, {"away_score": 2, "winner": "AWAY_TEAM", "a_match_points": 2}),
    ({"result": "1:1 (1:0)\npen.", "h_odd": "-150"}, {"winner": "DRAW", "h_odd": 150}),
    (
        {"h_odd": "2,05", "d_odd": "1/3", "a_odd": "evens"},
        {"h_odd": 2.05, "d_odd": 1 + 1 / 3, "a_odd": 2},
    ),
]
UNREPAIRABLE_CASES = [
    {"season": None},
    {"date": "31.02.2019"},
    {"date": "5.10.2019"},
    {"date": "05.10.2019 "},
    {"h_odd": "5/0"},
]
UNREPAIRABLE_CASES += [
    {"result": " 2-0"},
    {"result": "2-0", "a_odd": "Evens"},
    {"match_name": "Ash - Elm - Oak"},
]


def test_assigns_match_ids_from_latest_loadable_file_per_name(spark, tmp_path):
    def make_file_record(file_id, name, day, *results):
        content = "\n".join(
            [",".join(RAW_FIELDS), *[f"2020,,Ash - Elm,{result}" for result in results]]
        )
        return {
            "file_id": file_id,
            "file_name": name,
            "fetched_at": datetime(2024, 1, day),
            "content": content,
        }

    files = [
        make_file_record(1, "b", 2, "1:0", "void", "2:0"),
        make_file_record(2, "b", 1, "9:9"),
        make_file_record(3, "b", 3, '"torn'),
    ]
    files += [
        make_file_record(4, "B", 1, "8:8"),
        make_file_record(5, "B", 1, "3:0"),
        make_file_record(6, "a", 1, "7:7"),
        make_file_record(7, "a", 2),
    ]
    source = write_parquet(tmp_path / "files.parquet", files, RESULT_FILES_SCHEMA)
    cleaned = run_assembly(spark, source, f"{tmp_path}/cleaned", f"{tmp_path}/rejected")
    actual = collect_sorted_tuples(
        cleaned, "match_id", "file_id", "record_no", "home_score"
    )
    assert actual == [(1, 5, 1, 3), (2, 1, 1, 1), (4, 1, 3, 2)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/rejected/records"), "match_id", "result"
    ) == [(3, "void")]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/rejected/files"), "file_id", "status"
    ) == [(3, "bad_quoting")]
