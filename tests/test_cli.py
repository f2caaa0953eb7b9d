"""End-to-end tests for the CLI across successive data releases."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from careworth.catalog import all_queries
from careworth.cli import main
from tests.nine_hospitals import write_downloads
from tests.tables import rows, write_tables


def test_build_refresh_and_slice(spark, tmp_path, capsys):
    common_args = [
        "--input",
        write_downloads(tmp_path / "in"),
        "--output",
        f"{tmp_path}/out",
    ]
    common_args += ["--id-width", "6"]
    main(["build", *common_args, "--verify"])
    assert "value_count: 6" in capsys.readouterr().out

    revision_date = datetime(2023, 5, 1)
    columns = "revision_id received_at published_at change_type facility_id"
    for revision_id, facility_id in enumerate(["330006", "10001"], start=1):
        delete_rows = rows(
            columns, (revision_id, revision_date, revision_date, "delete", facility_id)
        )
        feeds_dir = write_tables(tmp_path / facility_id, roster_revisions=delete_rows)
        main(["refresh", *common_args, "--feeds", feeds_dir])
        assert f"value_count: {6 - revision_id}" in capsys.readouterr().out

    master_csv = f"{tmp_path}/out/csv/hospital_value_master"
    for source_args in (
        ["--master-csv", master_csv],
        ["--published", f"{tmp_path}/out"],
    ):
        main(["slice", *source_args, "--search", "medical"])
        stdout = capsys.readouterr().out
        assert [name for name in ("Alpha", "Bay", "Dune", "Fir") if name in stdout] == [
            "Dune"
        ]
    main(["report", "focus_list", "--published", f"{tmp_path}/out"])
    assert "Bay General" in capsys.readouterr().out


def test_list_run_and_save_named_query(spark, nine_dir, tmp_path, capsys):
    main(["list"])
    assert "hospital_regions" in capsys.readouterr().out
    main(
        [
            "query",
            "hospital_regions",
            "--data",
            nine_dir,
            "--save",
            f"{tmp_path}/regions",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/regions").count() == 9


def test_build_exits_with_error_when_input_files_are_missing(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["build", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert exc_info.value.code == 1
    assert "There is no CSV file" in capsys.readouterr().err


def test_documented_queries_match_catalog():
    text = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^- \*\*`(\w+)`", text, re.MULTILINE)) == list(
        all_queries()
    )
