import csv
import inspect

import pytest

from matchframe import cli
from matchframe.plans.ingest import MalformedRowError
from matchframe.schemas import CLEANED_MATCHES_SCHEMA, MATCH_FEATURES_SCHEMA, RAW_FIELDS
from tests.support.rows import SAMPLE_RAW_MATCHES, make_raw_row, collect_sorted_tuples


@pytest.fixture
def run(spark):
    return lambda *args: cli.run(
        spark, cli.build_parser().parse_args([str(arg) for arg in args])
    )


def write_raw_csv(path, rows):
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, RAW_FIELDS, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return path


def read_part_files(folder):
    return [
        row
        for part_file in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


@pytest.mark.parametrize("name", [*cli.BATCH_JOBS, *cli.STREAMING_JOBS])
def test_command_arguments_match_job_signature(name):
    job, arguments = (cli.BATCH_JOBS | cli.STREAMING_JOBS)[name]
    parsed = cli.build_parser().parse_args(
        [name, *[arg for arg in arguments if not arg.startswith("-")]]
    )
    parsed.job = inspect.signature(job).bind
    assert (
        cli.run(None, parsed).arguments.keys()
        == inspect.signature(job).parameters.keys()
    )


def test_builds_features_from_raw_csv(run, tmp_path):
    run(
        "clean",
        write_raw_csv(tmp_path / "raw.csv", SAMPLE_RAW_MATCHES),
        tmp_path / "cleaned",
        "--points",
        "3,1,0",
    )
    run("features", tmp_path / "cleaned", tmp_path / "features", "--points", "3,1,0")
    assert (
        list(read_part_files(tmp_path / "cleaned")[0]) == CLEANED_MATCHES_SCHEMA.names
    )
    features = {row["date"]: row for row in read_part_files(tmp_path / "features")}
    fifth_match = features["2019-08-31 00:00:00"]
    assert (
        len(features),
        list(fifth_match),
        fifth_match["ht_points"],
        fifth_match["ht_wins"],
    ) == (10, MATCH_FEATURES_SCHEMA.names, "9", "3")


def test_clean_fails_on_malformed_row_unless_rejects_path_is_set(run, tmp_path):
    cleaned_dir = tmp_path / "cleaned"
    malformed_csv = write_raw_csv(
        tmp_path / "new.csv", [make_raw_row(), make_raw_row(result="postponed")]
    )
    run("clean", write_raw_csv(tmp_path / "old.csv", SAMPLE_RAW_MATCHES), cleaned_dir)
    with pytest.raises(MalformedRowError, match="result: malformed"):
        run("clean", malformed_csv, cleaned_dir)
    assert len(read_part_files(cleaned_dir)) == 10
    assert collect_sorted_tuples(
        run("validate", malformed_csv, tmp_path / "quarantine"), "field", "value"
    ) == [("result", "postponed")]
    run("clean", malformed_csv, cleaned_dir, "--rejects", tmp_path / "rejected")
    assert len(read_part_files(cleaned_dir)) == 1
    assert [row["result"] for row in read_part_files(tmp_path / "rejected")] == [
        "postponed"
    ]


@pytest.mark.parametrize("name", ["Ash - Birch", '"Ash - Birch\nTown"'])
def test_rejects_lines_with_wrong_field_count(run, tmp_path, name):
    # Synthetic lines that deliberately have too few and too many fields.
    short_line = "2019/2020,2019-08-04,C - D,1:1"
    long_line = "2019/2020,2019-08-05,E - F,0:1,2,10,3.40,4.50"
    valid_line = f"2019/2020,2019-08-03,{name},2:0,1.80,3.40,4.50"
    source = tmp_path / "raw.csv"
    source.write_text(
        "\n".join([",".join(RAW_FIELDS), valid_line, short_line, long_line, valid_line])
    )
    with pytest.raises(
        MalformedRowError, match=f"row 1, line: unreadable: {short_line}"
    ):
        run("clean", source, tmp_path / "cleaned")
    cleaned = run(
        "clean", source, tmp_path / "cleaned", "--rejects", tmp_path / "rejected"
    )
    assert collect_sorted_tuples(cleaned, "match_id", "match_name") == [
        (0, name.strip('"')),
        (3, name.strip('"')),
    ]
    rejected = sorted(
        (row["match_id"], row["unreadable_line"])
        for row in read_part_files(tmp_path / "rejected")
    )
    assert rejected == [("1", short_line), ("2", long_line)]
    assert collect_sorted_tuples(
        run("validate", source, tmp_path / "faults"), "field", "value"
    ) == [("line", short_line), ("line", long_line)]


def test_loaded_files_can_be_cleaned_and_exported(run, tmp_path):
    (tmp_path / "in").mkdir()
    write_raw_csv(tmp_path / "in" / "2019.csv", SAMPLE_RAW_MATCHES[:6])
    write_raw_csv(tmp_path / "in" / "2020.csv", SAMPLE_RAW_MATCHES[6:])
    run("load-files", tmp_path / "in", tmp_path / "raw", tmp_path / "bad_files")
    assert (
        run("clean", tmp_path / "raw", tmp_path / "cleaned")
        .select("match_id")
        .distinct()
        .count()
        == 10
    )
    checksums = run("export", tmp_path / "cleaned", tmp_path / "published")
    assert collect_sorted_tuples(checksums, "season", "match_count") == [
        (2019, 6),
        (2020, 4),
    ]


def test_runs_query_by_name(run, spark, odd_dir, tmp_path):
    run("query", "standings", odd_dir, "--output", tmp_path)
    assert "rank" in spark.read.parquet(str(tmp_path)).columns
