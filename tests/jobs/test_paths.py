"""Test that misconfigured paths cannot make a job overwrite its input data."""

import pytest
from matchframe.plans.ingest import run_cleaning, run_file_load, run_validation
from matchframe.sources.files import check_no_path_overlap


@pytest.mark.parametrize("job", [run_cleaning, run_validation])
@pytest.mark.parametrize(
    "output", ["{}/input", "file://{}/input/", "{}/other/../input", "{}"]
)
def test_job_does_not_overwrite_input(spark, tmp_path, job, output):
    part_file = tmp_path / "input" / "part-0.csv"
    part_file.parent.mkdir()
    part_file.write_text("season,date,match_name,result,h_odd,d_odd,a_odd\n")
    with pytest.raises(ValueError, match="would replace"):
        job(spark, str(part_file.parent), output.format(tmp_path))
    assert part_file.exists()


@pytest.mark.parametrize("job", [run_cleaning, run_file_load])
@pytest.mark.parametrize("rejects", ["output", "output/rejected"])
def test_rejects_path_must_not_overlap_output_path(spark, tmp_path, job, rejects):
    with pytest.raises(ValueError, match="would replace"):
        job(spark, f"{tmp_path}/input", f"{tmp_path}/output", f"{tmp_path}/{rejects}")


def test_sibling_paths_with_common_prefix_do_not_overlap(spark, tmp_path):
    check_no_path_overlap(
        spark,
        [f"{tmp_path}/results.csv"],
        [f"{tmp_path}/results", f"{tmp_path}/results-rejected", None],
    )
