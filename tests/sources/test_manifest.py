import pytest

from matchframe.plans import streams
from matchframe.queries.inputs import load_table
from matchframe.sources import deliveries, manifest
from matchframe.sources.manifest import FileManifest
from matchframe.streaming.batches import TriggerConfig, list_batch_files
from tests.support.plain_csv import reference_raw_records
from tests.support.rows import read_rows, collect_sorted_tuples

VISIBLE_PATHS = [
    "a.csv",
    "b c+é 5%.csv",
    "x/1.tsv",
    "x/2.txt",
    "_season=1/a.csv",
    "w/x/y/z/deep.csv",
]
VISIBLE_PATHS += [f"many/{i}/{i}.csv" for i in range(12)]
HIDDEN_PATHS = [".draft.csv", "_log.csv", "_temporary/a.csv", "x/.old/a.csv"]


@pytest.fixture
def folder(tmp_path):
    for name in VISIBLE_PATHS + HIDDEN_PATHS:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "x" / "nothing.csv").touch()
    (tmp_path / "x" / "nothing.txt").touch()
    return str(tmp_path)


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount the temporary directory in ViewFS and return a URI that only Hadoop can resolve."""
    mount_table = f"mount{abs(hash(tmp_path))}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.mark.parametrize("folders_per_task", [64, 2])
def test_distributed_manifest_matches_spark_reader_and_includes_empty_files(
    spark, folder, monkeypatch, folders_per_task
):
    monkeypatch.setattr(manifest, "_FOLDERS_PER_TASK", folders_per_task)
    native_df = (
        spark.read.format("binaryFile")
        .options(**deliveries.get_folder_read_options("*.{c,t}sv"))
        .load(folder)
    )
    expected = sorted(
        [
            *collect_sorted_tuples(native_df, "path", "length", "content"),
            (f"file:{folder}/x/nothing.csv", 0, b""),
        ]
    )
    file_manifest = FileManifest.of(spark, folder, "*.{c,t}sv")
    assert (
        collect_sorted_tuples(
            file_manifest.with_contents(), "path", "length", "content"
        )
        == expected
    )
    assert (file_manifest.count, file_manifest.size) == (
        len(VISIBLE_PATHS),
        sum(length for _, length, _ in expected),
    )
    assert (
        file_manifest.with_contents()
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_reads_empty_directory_and_single_file(spark, tmp_path):
    assert deliveries.read_deliveries(spark, str(tmp_path)).collect() == []
    (tmp_path / "one.csv").write_text("text")
    assert collect_sorted_tuples(
        deliveries.read_deliveries(spark, f"{tmp_path}/one.csv"), "content"
    ) == [("text",)]


def test_oversized_file_error_includes_file_name(spark, folder, monkeypatch):
    monkeypatch.setattr(manifest, "MAX_FILE_BYTES", 15)
    with pytest.raises(ValueError, match="deep.csv is too large"):
        deliveries.read_deliveries(spark, folder)


def test_hadoop_fallback_reads_same_files(spark, folder, mounted):
    assert FileManifest.of(spark, mounted) is None
    direct_df, hadoop_df = (
        deliveries.read_deliveries(spark, path) for path in (folder, mounted)
    )
    assert collect_sorted_tuples(hadoop_df, "content") == collect_sorted_tuples(
        direct_df, "content"
    )


def test_unpacks_files_to_hadoop_only_filesystem(spark, odd_dir, mounted):
    deliveries.unpack_deliveries(
        load_table(spark, odd_dir, "result_files"), f"{mounted}/files"
    )
    unpacked = deliveries.read_deliveries(
        spark, f"{mounted}/files", deliveries.UNPACKED_GLOB
    )
    files = {
        row["file_id"]: row["content"] for row in read_rows(odd_dir, "result_files")
    }
    assert collect_sorted_tuples(
        deliveries.extract_loaded_records(deliveries.parse_deliveries(unpacked))
    ) == reference_raw_records(files)


def test_micro_batch_lists_only_its_own_files(spark, tmp_path, configure):
    configure("spark.sql.streaming.fileSource.log.compactInterval", 2)
    (tmp_path / "in").mkdir()
    for name in ("a+b 5%.csv", "c.csv", "é.csv"):
        (tmp_path / "in" / name).write_text("" if name != "c.csv" else "season")
    ingest_log = streams.follow_files(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/job",
        pace=TriggerConfig(files_per_batch=1),
    )
    batches = [
        collect_sorted_tuples(list_batch_files(spark, f"{tmp_path}/job", batch_id))
        for batch_id in range(3)
    ]
    assert sorted(batches) == [
        [name] for name in collect_sorted_tuples(ingest_log, "file_name")
    ]
    assert [
        status for _, status in collect_sorted_tuples(ingest_log, "file_name", "status")
    ] == ["empty", "missing_column", "empty"]
