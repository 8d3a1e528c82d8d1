from pathlib import Path

import pytest

from matchframe.ml import encoding
from matchframe.ml.encoding import CategoryEncoder
from matchframe.sources.csv_files import read_csv, write_csv
from matchframe.sources.files import Location, list_replaced_outputs
from matchframe.sources.tables import write_table
from tests.support.rows import collect_sorted_tuples


def out_of_space(*_):
    raise OSError("out of space")


@pytest.fixture
def output(spark, tmp_path):
    write_csv(spark.range(3), f"{tmp_path}/out put")
    return f"{tmp_path}/out put"


def test_failed_write_preserves_existing_output_and_removes_staging_files(
    spark, output
):
    with pytest.raises(Exception, match="out of space"):
        write_csv(
            spark.range(0, 1000, 1, 4).selectExpr(
                "IF(id < 999, id, raise_error('out of space')) AS id"
            ),
            output,
        )
    assert collect_sorted_tuples(read_csv(spark, output)) == [(0,), (1,), (2,)]
    assert (
        list_replaced_outputs(spark, output)
        == list(Path(output).parent.glob(".*/*/part-*"))
        == []
    )


def test_failed_commit_rolls_back_to_previous_output(spark, output, monkeypatch):
    original_move_to = Location.move_to

    def fail_staging_move(source, target):
        if "draft-" in source.address():
            raise OSError("refused")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", fail_staging_move)
    with pytest.raises(OSError, match="refused"):
        write_csv(spark.range(5), output)
    assert read_csv(spark, output).count() == 3


def test_replaced_outputs_are_retained_in_write_order(spark, output):
    write_csv(read_csv(spark, output).filter("id > 0"), output)
    write_csv(spark.range(1), output)
    assert [
        read_csv(spark, folder).count()
        for folder in [*list_replaced_outputs(spark, output), output]
    ] == [3, 2, 1]


def test_parquet_table_survives_failed_write_and_supports_self_overwrite(
    spark, tmp_path
):
    path = f"{tmp_path}/table"
    table_df = write_table(spark.range(3), path)
    with pytest.raises(Exception, match="out of space"):
        write_table(
            table_df.selectExpr("IF(id < 2, id, raise_error('out of space')) AS id"),
            path,
        )
    assert collect_sorted_tuples(spark.read.parquet(path)) == [(0,), (1,), (2,)]
    assert collect_sorted_tuples(write_table(table_df.filter("id > 0"), path)) == [
        (1,),
        (2,),
    ]
    assert [
        spark.read.parquet(folder).count()
        for folder in list_replaced_outputs(spark, path)
    ] == [3]


def test_encoder_save_replaces_both_tables_or_neither(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/encoder"
    old_encoder, new_encoder = (
        CategoryEncoder.fit(spark.range(cardinality), ["id"]) for cardinality in (2, 5)
    )
    old_encoder.save(path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="out of space"):
        patch.setattr(encoding, "small_table", out_of_space)
        new_encoder.save(path)
    retained_encoder = CategoryEncoder.load(spark, path)
    assert retained_encoder.width == retained_encoder.indicators.count() == 2
    new_encoder.save(path)
    updated_encoder = CategoryEncoder.load(spark, path)
    assert updated_encoder.width == updated_encoder.indicators.count() == 5
