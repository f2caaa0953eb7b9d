"""End-to-end tests for the batch and dashboard builds, from input files to published output."""

import csv
import json
import shutil
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from careworth.catalog import all_queries
from careworth.cli import main
from careworth.plans.dashboard.records import build_dashboard
from careworth.plans.publishing.build import build_reports, compute_output_totals
from careworth.plans.publishing.downloads import read_downloads
from careworth.plans.publishing.outputs import MASTER_CSV, publish_bi_extract
from careworth.plans.publishing.reports import MASTER_REPORTS, read_published_master
from careworth.plans.revisions.refresh import refresh_reports
from careworth.plans.scoring.measures import pivot_facility_measures
from careworth.sources.csv_files import LayoutError
from careworth.sources.sinks import overwrite_table
from tests.comparing import assert_rows
from tests.nine_hospitals import TABLES, write_downloads
from tests.tables import read_tables, write_tables


def read_part_files(directory: Path) -> str:
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(directory.glob("part-*"))
    )


def read_json_lines(directory: Path) -> list[dict]:
    return [json.loads(line) for line in read_part_files(directory).splitlines()]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Publish the nine-hospital dataset over the partial output of an interrupted build."""
    output_dir = tmp_path_factory.mktemp("published")
    for leftover in (
        f"{MASTER_CSV}/part-9.csv",
        "bundle/focus_list/part-9.parquet",
        "notes.txt",
    ):
        (output_dir / leftover).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / leftover).write_text("half written")
    downloads = write_downloads(tmp_path_factory.mktemp("downloads"))
    return output_dir, build_reports(spark, downloads, str(output_dir))


def test_build_overwrites_all_outputs_and_preserves_unrelated_files(spark, built):
    output_dir, build = built
    hospitals = (9, 28, 5, 291.727)
    states = (5, 8, 3, 173.894)
    focus = (2, 13, 2, 36.727)
    expected = [
        ("csv/hospital_value_master", *hospitals),
        ("csv/focus_hospitals", *focus),
        ("bundle/hospital_value", *hospitals),
        ("extract/hospital_value", 9, 15, 5, 291.727),
        *((f"{subdir}/focus_list", *focus) for subdir in ("bundle", "extract")),
        *(
            (f"{subdir}/state_benchmarks", *states)
            for subdir in ("csv", "bundle", "extract")
        ),
    ]
    assert_rows(
        compute_output_totals(spark, str(output_dir), build.outputs), expected, 0.0005
    )
    assert tuple(build.summary) == (
        "01-01-2024 to 12/31/2024",
        " to ",
        " to ",
        " to ",
        9,
        5,
        2,
    )
    assert (output_dir / "notes.txt").exists()


def test_benchmark_csv_matches_expected_text(built):
    assert read_part_files(built[0] / "csv/state_benchmarks").splitlines() == [
        "State,Hospitals,Avg_Experience,Avg_Readmission,Avg_HAI_SIR,Avg_MSPB,Avg_Quality,Avg_Value",
        "OR,2,4.5,12.0,0.0,0.8,90.0,125.0",
        "FL,2,2.5,17.0,1.0,1.125,46.667,42.833",
        "NY,2,2.0,20.0,2.0,0.55,33.333,6.061",
        "AL,1,4.0,14.0,0.5,,76.667,",
        "AS,1,,,,,,",
    ]


def test_focus_csv_is_sorted_in_review_order(built):
    reader = csv.DictReader(
        read_part_files(built[0] / "csv/focus_hospitals").splitlines()
    )
    assert [(row["Facility ID"], row["Focus_Flag"]) for row in reader] == [
        ("100002", "High spend / low experience"),
        ("330006", "Low value (bottom 20%)"),
    ]


def test_reports_match_between_published_master_and_source_tables(
    spark, data_dir, tmp_path
):
    build_reports(
        spark,
        write_downloads(tmp_path / "in", read_tables(data_dir)),
        f"{tmp_path}/out",
    )
    master_df = read_published_master(spark, f"{tmp_path}/out")
    assert all("/bundle/hospital_value/" in file for file in master_df.inputFiles())

    def assert_report_matches(name):
        actual_df = MASTER_REPORTS[name](master_df)
        expected_df = all_queries()[name](spark, data_dir)
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows(actual_df, expected_df.collect())

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_report_matches, MASTER_REPORTS))


def test_missing_column_fails_before_any_write(spark, tmp_path):
    downloads = write_downloads(
        tmp_path / "in", without=("infection.score", "infection.end_date")
    )
    with pytest.raises(LayoutError, match="End Date, Score"):
        build_reports(spark, downloads, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_failed_build_leaves_run_summary_empty(spark, built, tmp_path):
    output_dir = shutil.copytree(built[0], tmp_path / "out")
    (output_dir / "extract/focus_list/notes.txt").write_text("in the way")
    with pytest.raises(FileExistsError):
        build_reports(spark, write_downloads(tmp_path / "in"), str(output_dir))
    assert spark.read.parquet(f"{output_dir}/run_summary").isEmpty()


def test_refresh_is_incomplete_when_dashboard_write_fails(
    spark, built, tmp_path, empty_dir
):
    output_dir = shutil.copytree(built[0], tmp_path / "out")
    (output_dir / "dashboard").mkdir()
    (output_dir / "dashboard/records").write_text("in the way")
    with pytest.raises(FileExistsError):
        refresh_reports(
            spark, write_downloads(tmp_path / "in"), empty_dir, str(output_dir)
        )
    with pytest.raises(FileNotFoundError, match="no finished build"):
        read_published_master(spark, str(output_dir))


@pytest.mark.parametrize("other_file", ["table", "table/notes.txt"])
def test_overwrite_refuses_to_replace_unrelated_files(spark, tmp_path, other_file):
    (tmp_path / other_file).parent.mkdir(exist_ok=True)
    (tmp_path / other_file).write_text("somebody's work")
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(1), f"{tmp_path}/table")
    assert (tmp_path / other_file).read_text() == "somebody's work"


def test_spending_file_without_measure_or_date_columns_uses_all_rows(spark, tmp_path):
    omitted = (
        "spending.measure_id",
        "spending.start_date",
        "spending.end_date",
        "roster.phone",
    )
    sources = read_downloads(spark, write_downloads(tmp_path, without=omitted))
    mspb_by_facility = dict(pivot_facility_measures(sources, ["mspb"]).collect())
    assert mspb_by_facility["380004"] == pytest.approx((0.80 + 9.99) / 2)


def test_dashboard_builds_from_master_csv_only(built, tmp_path):
    main(
        [
            "dashboard",
            "--master-csv",
            str(built[0] / MASTER_CSV),
            "--output",
            str(tmp_path),
        ]
    )
    records = read_json_lines(tmp_path / "records")
    assert "".join(record["Facility Name"][0] for record in records) == "ABCDEFGHI"
    assert records[0] == {
        "Facility Name": "Alpha Medical",
        "State": "AL",
        "Hospital Ownership": None,
        "Hospital Type": None,
        "Experience_Star": 4,
        "Readmission_Rate": 14,
        "HAI_SIR_Avg": 0.5,
        "MSPB": None,
        "Quality": 76.667,
        "Value_Score": None,
        "Focus_Flag": "Ok / review later",
    }
    facets = sorted(
        read_json_lines(tmp_path / "facets"), key=lambda facet: facet["sort_position"]
    )
    assert [facet["facet_value"] for facet in facets] == ["AL", "AS", "FL", "NY", "OR"]
    (kpis,) = read_json_lines(tmp_path / "baseline_kpis")
    assert list(kpis.values()) == [9, 5, 2, 2.75, 1.03, 58.3]


def test_dashboard_rejects_master_with_missing_columns(spark, built, tmp_path):
    with pytest.raises(LayoutError, match="Value_Score"):
        build_dashboard(spark, f"{built[0]}/csv/state_benchmarks", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


PREVIOUS_APP_SCRIPT = """
import sys
from careworth.plans.publishing.outputs import publish_bi_extract
from careworth.session import start_session

settings = {"spark.sql.warehouse.dir": sys.argv[1], "spark.sql.shuffle.partitions": "2"}
print(publish_bi_extract(start_session("local[2]", settings), sys.argv[2]).inputFiles()[0])
"""


def test_bi_extract_overwrites_previous_app_output_in_same_location(spark, tmp_path):
    script_args = [
        spark.conf.get("spark.sql.warehouse.dir"),
        write_tables(tmp_path, **TABLES),
    ]
    previous_file = subprocess.check_output(
        [sys.executable, "-c", PREVIOUS_APP_SCRIPT, *script_args],
        cwd=Path(__file__).parents[1],
    )
    subset_dir = write_tables(
        tmp_path, **TABLES | {"hospital_roster": TABLES["hospital_roster"][:4]}
    )
    republished_df = publish_bi_extract(spark, subset_dir)
    extract_dirs = {Path(file).parent for file in republished_df.inputFiles()}
    assert extract_dirs == {Path(previous_file.decode()).parent}
    assert republished_df.count() == 4
