import random
from itertools import groupby

import pytest

from matchframe.plans import streams
from matchframe.plans.ingest import run_assembly, run_file_load, run_salvage
from matchframe.schemas import RAW_FIELDS
from matchframe.sources import deliveries, pieces
from matchframe.sources.manifest import FileManifest
from tests.support.plain_csv import (
    reference_raw_records,
    reference_parse_file,
    reference_salvage_records,
)
from tests.support.rows import collect_sorted_tuples

HEADER = ",".join(RAW_FIELDS)
UNQUOTED_RECORD = "2020,2020-08-03,Ash - Birch,2:0,1.8,3.4,4.5\n"
QUOTED_RECORD = '2020,,"É ""Ash""\r\n\n, B - Birch",1:1,2,3,"4"\r\n'
PIECE_BYTES, MAX_PIECE_BYTES = 37, 400

# Synthetic CSV files, both valid and deliberately malformed.
CASES = [
    "",
    "short",
    "\r\n" * 100,
    HEADER,
    f"{HEADER}\n{UNQUOTED_RECORD * 40}",
    f"\ufeff{'\n' * 90}{HEADER}\r\n{(QUOTED_RECORD + UNQUOTED_RECORD + '\n' * 50) * 9}",
    f"{HEADER}\n{f'\ufeff{UNQUOTED_RECORD}' * 9}",
    f'{HEADER}\n{UNQUOTED_RECORD}2020,,"{"a line\n" * 30}"',
    f'{HEADER}\n{UNQUOTED_RECORD * 9}2020,"torn\n{UNQUOTED_RECORD * 40}{QUOTED_RECORD * 9}',
    f"{HEADER}\n{UNQUOTED_RECORD * 9}1,2,3,4,5,6,7,8\n{UNQUOTED_RECORD * 9}end\r",
    f"season,date,match_name,result\n{'2020,,Ash - Birch,1:0\n' * 20}",
    f"season,date\n{'2020,2020-08-03\n' * 20}",
]


def generate_fuzzed_files(count):
    rng = random.Random(7)
    valid_fragments = [
        UNQUOTED_RECORD,
        QUOTED_RECORD,
        "\n",
        "\r\n",
        "a,b\n",
        '"a,\n"\n',
        '""\n',
        "\r,\n",
    ]
    for i in range(count):
        fragments = valid_fragments + ['"', '""', ",", "\r", "a"] * (i % 2)
        yield f"{HEADER}\n{''.join(rng.choices(fragments, k=12))}"


@pytest.fixture(scope="module")
def files():
    return dict(enumerate([*CASES, *generate_fuzzed_files(80)]))


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    path = tmp_path_factory.mktemp("deliveries")
    for file_id, content in files.items():
        (path / f"file_id={file_id}.csv").write_bytes(content.encode())
    return str(path)


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_BYTES", PIECE_BYTES)
    monkeypatch.setattr(pieces, "MAX_PIECE_BYTES", MAX_PIECE_BYTES)


def reassemble_files(chunks):
    sorted_chunks = collect_sorted_tuples(
        chunks.fillna(0), "file_id", "lines_before", "content"
    )
    return {
        file_id: "".join(content for *_, content in file_chunks)
        for file_id, file_chunks in groupby(sorted_chunks, lambda row: row[0])
    }


def test_chunks_are_size_bounded_distributed_and_lossless(
    spark, files, folder, small_pieces
):
    chunks = deliveries.to_deliveries(
        pieces.read_in_chunks(FileManifest.of(spark, folder)), "lines_before"
    )
    assert reassemble_files(chunks) == files
    chunk_stats = collect_sorted_tuples(
        chunks.selectExpr("file_id", "octet_length(content)", "spark_partition_id()")
    )
    assert max(size for _, size, _ in chunk_stats) <= MAX_PIECE_BYTES
    malformed_file_id = next(
        file_id for file_id, content in files.items() if "torn" in content
    )
    assert (
        len(
            {
                partition_id
                for file_id, _, partition_id in chunk_stats
                if file_id == malformed_file_id
            }
        )
        > 1
    )


def test_chunked_file_statuses_and_record_numbers_match_reference_parser(
    spark, files, folder, small_pieces
):
    parsed = deliveries.load_deliveries(spark, folder)
    statuses = [
        (file_id, reference_parse_file(content)[0])
        for file_id, content in files.items()
    ]
    assert len({status for _, status in statuses}) == 5
    assert (
        collect_sorted_tuples(parsed.select("file_id", "status").distinct()) == statuses
    )
    assert collect_sorted_tuples(
        deliveries.extract_loaded_records(parsed)
    ) == reference_raw_records(files)


def test_rejected_chunks_are_quarantined_unchanged_and_can_be_salvaged(
    spark, files, folder, small_pieces, tmp_path
):
    run_file_load(spark, folder, f"{tmp_path}/raw", f"{tmp_path}/rejected")
    invalid_files = {
        file_id: content
        for file_id, content in files.items()
        if reference_parse_file(content)[0] != "loaded"
    }
    assert reassemble_files(spark.read.parquet(f"{tmp_path}/rejected")) == invalid_files
    assert collect_sorted_tuples(
        run_salvage(
            spark, f"{tmp_path}/rejected", f"{tmp_path}/kept", f"{tmp_path}/lost"
        )
    ) == reference_salvage_records(files)


def test_archive_rows_and_ids_are_independent_of_chunk_size(
    spark, folder, tmp_path, request
):
    expected = collect_sorted_tuples(
        run_assembly(spark, folder, f"{tmp_path}/whole", f"{tmp_path}/whole-aside")
    )
    request.getfixturevalue("small_pieces")
    assert (
        expected
        and collect_sorted_tuples(
            run_assembly(spark, folder, f"{tmp_path}/cut", f"{tmp_path}/cut-aside")
        )
        == expected
    )


def test_file_with_oversized_record_is_rejected(spark, small_pieces, tmp_path):
    content = f'{HEADER}\n2020,,"{"a line\n" * MAX_PIECE_BYTES}"\n{UNQUOTED_RECORD}'
    (tmp_path / "file_id=1.csv").write_text(content)
    rejected = deliveries.get_rejected_files(
        deliveries.load_deliveries(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(rejected.select("status").distinct()) == [
        ("bad_quoting",)
    ]
    assert reassemble_files(rejected) == {1: content}


def test_stream_reads_large_files_in_chunks_and_logs_each_file_once(
    spark, files, folder, small_pieces, tmp_path
):
    ingest_log = streams.follow_files(spark, folder, f"{tmp_path}/job")
    parsed_files = {
        file_id: reference_parse_file(content) for file_id, content in files.items()
    }
    expected = [
        (file_id, status, len(records))
        for file_id, (status, _, records) in parsed_files.items()
    ]
    assert collect_sorted_tuples(ingest_log, "file_id", "status", "records") == expected
    assert (
        not spark.read.parquet(f"{tmp_path}/job/rejected_files")
        .filter("lines_before > 0")
        .isEmpty()
    )


def test_large_file_is_chunked_when_loaded_by_file_path(spark, small_pieces, tmp_path):
    content = f"{HEADER}\n{(QUOTED_RECORD + UNQUOTED_RECORD) * 9}"
    (tmp_path / "a é+5%.csv").write_bytes(content.encode())
    parsed = deliveries.load_deliveries(spark, f"{tmp_path}/a é+5%.csv")
    assert parsed.count() > 1
    assert collect_sorted_tuples(
        deliveries.extract_loaded_records(parsed)
    ) == reference_raw_records({parsed.first().file_id: content})
