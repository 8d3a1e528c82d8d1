import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.plans.ingest import run_file_load
from matchframe.queries import ingest
from matchframe.runtime import small_table
from matchframe.schemas import RAW_FIELDS
from matchframe.sources import deliveries
from tests.support.plain_csv import reference_raw_records, reference_parse_file
from tests.support.rows import read_rows, collect_sorted_tuples

HEADER = ",".join(RAW_FIELDS)

# Generates deliberately malformed synthetic file bodies from CSV special characters.
FUZZED_CSV_FRAGMENTS = st.lists(
    st.sampled_from(['"', '""', '"a,\n"', ",", ",", "\n", "\r\n", "\r", "a", " "]),
    max_size=12,
)


@pytest.fixture(scope="module")
def files(odd_dir):
    return {
        row["file_id"]: row["content"] for row in read_rows(odd_dir, "result_files")
    }


def parse(spark, files):
    return deliveries.parse_deliveries(
        small_table(spark, files.items(), "file_id bigint, content string")
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(bodies=st.lists(FUZZED_CSV_FRAGMENTS, min_size=100, max_size=100))
def test_parsing_fuzzed_files_matches_reference_parser(spark, bodies):
    files = {
        file_id: f"{HEADER}\n{''.join(body)}" for file_id, body in enumerate(bodies)
    }
    parsed = parse(spark, files)
    assert collect_sorted_tuples(parsed, "file_id", "status") == [
        (file_id, reference_parse_file(content)[0])
        for file_id, content in files.items()
    ]
    assert collect_sorted_tuples(
        deliveries.extract_loaded_records(parsed)
    ) == reference_raw_records(files)


def test_large_files_and_long_fields_are_not_truncated(spark):
    name = 'a "quoted", long\nname ' * 20_000
    records = [
        f'2020,,"{name.replace('"', '""')}"',
        *['2020,,"Ash - Birch",1:0,2,3,4'] * 50_000,
    ]
    loaded = deliveries.extract_loaded_records(
        parse(spark, {1: "\n".join([HEADER, *records])})
    )
    assert tuple(loaded.selectExpr("count(*)", "max(length(match_name))").first()) == (
        50_001,
        len(name),
    )


def test_loads_file_contents_from_parquet_table(spark, odd_dir, files, tmp_path):
    loaded = run_file_load(
        spark,
        f"{odd_dir}/result_files.parquet",
        f"{tmp_path}/raw",
        f"{tmp_path}/rejected",
    )
    assert collect_sorted_tuples(loaded) == reference_raw_records(files)


def test_unpacked_files_preserve_ids_and_records(spark, odd_dir, files):
    assert collect_sorted_tuples(
        ingest.read_result_files(spark, odd_dir)
    ) == reference_raw_records(files)


def test_loads_directory_and_quarantines_invalid_files(spark, tmp_path, files):
    (tmp_path / "in" / "2020 é 5%").mkdir(parents=True)
    contents_by_id = {file_id: content or "" for file_id, content in files.items()}
    assert "" in contents_by_id.values()
    for file_id, content in contents_by_id.items():
        (tmp_path / "in" / "2020 é 5%" / f"{file_id}.csv").write_bytes(content.encode())
    loaded = run_file_load(
        spark, f"{tmp_path}/in", f"{tmp_path}/raw", f"{tmp_path}/rejected"
    )
    assert sorted(repr(row[1:]) for row in collect_sorted_tuples(loaded)) == sorted(
        repr(row[1:]) for row in reference_raw_records(files)
    )
    statuses = [
        (content, reference_parse_file(content)[0])
        for content in contents_by_id.values()
    ]
    rejected = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/rejected"), "content", "status"
    )
    assert rejected == sorted(file for file in statuses if file[1] != "loaded")


def test_infers_narrowest_column_types(spark, odd_dir, files):
    type_patterns = {
        "empty": "",
        "integer": r"[+-]?[0-9]+",
        "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
        "text": "(?s).*",
    }
    expected = []
    for file_id, content in sorted(files.items()):
        _, header, records = reference_parse_file(content)
        for index, name in enumerate(header):
            values = [record[index] for record in records if record[index]]
            inferred_type = next(
                dtype
                for dtype, pattern in type_patterns.items()
                if all(re.fullmatch(pattern, value) for value in values)
            )
            expected.append((file_id, index + 1, name, inferred_type, len(values)))
    assert {column[3] for column in expected} == set(type_patterns)
    assert collect_sorted_tuples(ingest.infer_file_schemas(spark, odd_dir)) == expected
