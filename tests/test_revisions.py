"""Tests that refreshes match full rebuilds on revised tables and merges are order-independent."""

import json
import re
import shutil
from pathlib import Path

import pytest

from careworth.operators.staging import local_table
from careworth.plans.revisions import refresh
from careworth.plans.scoring.master import build_hospital_metrics
from careworth.sources.datasets import READMISSION_RATE_ID
from careworth.sources.keyed_table import KeyedTable
from careworth.sources.tables import read_sources
from tests.brute_force import group_by_key
from tests.comparing import assert_rows, run_sql, sql_records
from tests.scanning import count_input_records
from tests.tables import rows, write_tables

FEEDS = ("measure_revisions", "roster_revisions")
ACCEPTED_MEASURE_REVISIONS = "checked_measure_revisions WHERE outcome = 'accepted'"


def as_raw(row: dict) -> dict:
    """Serialize a parsed row to text that round-trips, adding an ID suffix that cleaning strips."""
    raw = {
        name: repr(value) if isinstance(value, float) else value
        for name, value in row.items()
    }
    facility_id = row["facility_id"]
    return raw | {
        "facility_id": facility_id if facility_id is None else f"{facility_id}.0"
    }


def write_revised_tables(source_dir: str, output_dir: Path) -> str:
    """Write the source tables with their revisions already merged by DuckDB."""
    query = """SELECT *, score AS star_rating FROM merge_measure_revisions
                   WHERE regexp_matches(measure_id, 'MSPB|STAR_RATING|HWR|SIR')"""
    measures = sorted(sql_records(source_dir, query), key=lambda row: row["origin_id"])
    tables = group_by_key(measures, lambda row: f"{row['dataset']}_measures")
    tables["hospital_roster"] = sql_records(source_dir, "FROM merge_roster_revisions")
    return write_tables(
        output_dir, **{name: map(as_raw, rows) for name, rows in tables.items()}
    )


def query_standings(source_dir: str, key_column: str = "facility_id") -> dict:
    query = f"SELECT {key_column}, (focus_flag, value_score) FROM scored_hospitals"
    return dict(run_sql(source_dir, query).fetchall())


def test_refresh_scans_measure_table_once_for_both_builds(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        hospital_roster=[{"facility_id": "1"}],
        infection_measures=rows(
            "facility_id measure_id score", ("1", "HAI_1_SIR", "0.5")
        )
        * 1000,
    )
    assert (
        1000
        <= count_input_records(
            spark, lambda: refresh.refresh_and_republish(spark, source_dir)
        )
        < 1100
    )


def test_refresh_scans_readmissions_once_for_rate_and_national_comparison(
    spark, tmp_path
):
    measure = rows("facility_id measure_id score", ("1", READMISSION_RATE_ID, "14"))
    source_dir = write_tables(
        tmp_path,
        hospital_roster=[{"facility_id": "1"}],
        readmission_measures=measure * 1000,
    )
    assert (
        1000
        <= count_input_records(
            spark, lambda: refresh.refresh_and_republish(spark, source_dir)
        )
        < 1100
    )


def test_facilities_missing_from_roster_keep_metrics_from_any_dataset(spark, tmp_path):
    readmissions = rows(
        "facility_id measure_id score compared_to_national",
        ("1", READMISSION_RATE_ID, "10", None),
        ("1", READMISSION_RATE_ID, "20", "Worse"),
        ("1", READMISSION_RATE_ID, None, "Better"),
        ("3", READMISSION_RATE_ID, "12", "Same"),
        ("4", READMISSION_RATE_ID, None, None),
        (None, READMISSION_RATE_ID, "99", "Worse"),
    )
    spending = rows(
        "facility_id measure_id score", ("1", "MSPB-1", "1.5"), ("5", "MSPB-1", "2")
    )
    source_dir = write_tables(
        tmp_path,
        hospital_roster=[
            {"facility_id": facility_id} for facility_id in ("1", "2", "1", None)
        ],
        readmission_measures=readmissions,
        spending_measures=spending,
    )
    metrics_df = build_hospital_metrics(read_sources(spark, source_dir), unlisted=True)
    columns = (
        "facility_id",
        "row_no",
        "mspb",
        "readmission_rate",
        "readmission_vs_national",
    )
    expected = [
        ("1", 1, 1.5, 15.0, "Worse"),
        ("2", 2, None, None, None),
        ("3", None, None, 12.0, "Same"),
        ("4", None, None, None, None),
        ("5", None, 2.0, None, None),
    ]
    assert_rows(metrics_df.select(*columns), expected)


@pytest.mark.parametrize(
    "key", ["1", None], ids=["a later row has one", "no row has one"]
)
def test_reporting_period_uses_rows_with_null_facility_id(spark, tmp_path, key):
    measures = rows(
        "facility_id measure_id start_date end_date",
        (key, "HAI_1_LOWER", "01/01/2020", "12/31/2020"),
        (None, "HAI_1_SIR", "N/A", " 12/31/2024 "),
        (None, "HAI_2_SIR", "01/01/2024", None),
        (key, "HAI_1_SIR", "01/01/2021", "12/31/2021"),
    )
    roster = [{"facility_id": "1"}] * 2
    source_dir = write_tables(
        tmp_path / "in", hospital_roster=roster, infection_measures=measures
    )
    refresh.refresh_and_republish(spark, source_dir, f"{tmp_path}/out")
    summary_df = spark.read.parquet(f"{tmp_path}/out/run_summary")
    assert_rows(
        summary_df, [(" to ", " to ", " to ", "01/01/2024 to 12/31/2024", 1, 0, 0)]
    )


def test_keyed_table_upserts_across_appends_compactions_and_interrupted_write(
    spark, tmp_path
):
    schema = "key INT, version INT"
    table, expected = KeyedTable(spark, str(tmp_path), schema, ["key"], ["version"]), {}
    assert_rows(table.read(), [])
    for step, version in enumerate([5, 3, 8, 8, 1, 9]):
        if step == 2:
            # Simulate a partial snapshot left by an interrupted writer.
            (tmp_path / "generation-9/snapshot").mkdir(parents=True)
            (tmp_path / "generation-9/snapshot/part-0.parquet").write_text(
                "half written"
            )
        keys = range(step, step + 3)
        table.upsert(local_table(spark, [(key, version) for key in keys] * 2, schema))
        expected |= {key: max(version, expected.get(key, 0)) for key in keys}
        assert_rows(table.read(), expected.items())
    assert (tmp_path / "generation-1/changes").exists()
    assert (tmp_path / "generation-10/snapshot/_SUCCESS").exists()
