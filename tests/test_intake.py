"""Tests for source file validation and ingestion, using Python's CSV reader as the reference."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careworth.functions.csv_text import csv_records, csv_values
from careworth.functions.text import BLANK_MARKERS
from careworth.operators.staging import local_table
from careworth.plans.intake.checks import check_file_headers
from careworth.plans.intake.loading import (
    ROSTER_CELLS,
    ingest_measure_files,
    ingest_roster_files,
)
from careworth.sources.datasets import DATASETS, MEASURE_DATASETS
from careworth.streaming.file_intake import stream_file_intake
from tests.brute_force import group_by_key
from tests.comparing import assert_matches_sql, assert_rows
from tests.tables import read_tables, rows, write_tables

DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}


class Delivery:
    """A source file parsed with the ``csv`` module to derive expected ingestion results."""

    def __init__(self, file_id, dataset, file_name, content):
        self.file_id = file_id
        self.identity = (dataset, file_name, content)
        self.dataset = DATASETS_BY_NAME.get(dataset)
        buffer = io.StringIO(
            (content or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        self.header, *self.records = [
            record for record in csv.reader(buffer) if record
        ] or [[]]
        self.repaired = dataset == "spending" and any(
            not name.strip() or name.startswith("Unnamed") for name in self.header[:1]
        )
        if self.repaired:
            self.header[0] = "Facility ID"
        self.missing = None
        if not self.dataset:
            self.status = "unknown_dataset"
        elif not self.header:
            self.status = "empty"
        else:
            self.missing = "|".join(
                sorted(set(self.dataset.required_headers) - set(self.header))
            )
            self.status = "missing_columns" if self.missing else "ok"
        numbered = dict(enumerate(self.records, start=1)) if self.status == "ok" else {}
        self.overlong = [
            n for n, record in numbered.items() if len(record) > len(self.header)
        ]
        self.loaded = {
            n: self._cells(r) for n, r in numbered.items() if n not in self.overlong
        }

    def _cells(self, record):
        padded = record + [""] * len(self.header)
        present_headers = {
            c: h for c, h in self.dataset.headers.items() if h in self.header
        }
        values = {
            column: padded[self.header.index(header)]
            for column, header in present_headers.items()
        }
        return {
            column: None if value in BLANK_MARKERS else value
            for column, value in values.items()
        }


def deliveries(data_dir):
    return [Delivery(**row) for row in read_tables(data_dir)["source_files"]]


def assert_quarantined(spark, output_dir, files):
    expected = [
        (file.file_id, None, file.status) for file in files if file.status != "ok"
    ]
    expected += [
        (file.file_id, n, "overlong_record") for file in files for n in file.overlong
    ]
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert_rows(quarantine_df.select("file_id", "record_no", "reason"), expected)


def test_header_checks(spark, any_dir):
    expected = [
        (file.file_id, file.status, file.repaired, file.missing or None)
        + (
            (len(file.records), len(file.overlong))
            if file.status == "ok"
            else (None, None)
        )
        for file in deliveries(any_dir)
    ]
    assert_rows(check_file_headers(spark, any_dir), expected)


def test_ingest_roster_files(spark, any_dir, tmp_path):
    files = [
        file
        for file in deliveries(any_dir)
        if file.dataset is DATASETS_BY_NAME["roster"]
    ]
    expected = [
        (file.file_id, record_no, *(values[column] for column in ROSTER_CELLS))
        for file in files
        for record_no, values in file.loaded.items()
    ]
    assert_rows(ingest_roster_files(spark, any_dir, str(tmp_path)), expected)
    assert_quarantined(spark, tmp_path, files)


def test_ingest_measure_files(spark, any_dir, tmp_path):
    files = [file for file in deliveries(any_dir) if file.dataset in MEASURE_DATASETS]
    tables = {dataset.table: [] for dataset in MEASURE_DATASETS}
    for file in files:
        for record_no, values in file.loaded.items():
            row = {
                "row_no": file.file_id * 10_000 + record_no,
                "measure_id": "MSPB-1",
                **values,
            }
            tables[file.dataset.table].append(row)
    expected_sql = """SELECT row_no // 10000 AS file_id, row_no % 10000 AS record_no,
                          * EXCLUDE (row_no, raw_measure_id)
                   FROM scoring_rows WHERE facility_id IS NOT NULL"""
    loaded_df = ingest_measure_files(spark, any_dir, f"{tmp_path}/out")
    assert_matches_sql(
        loaded_df, write_tables(tmp_path / "parsed", **tables), expected_sql
    )
    assert_quarantined(spark, tmp_path / "out", files)


def test_intake_log_deduplicates_files(spark, any_dir):
    expected = [
        (
            min(delivery.file_id for delivery in [file, *duplicates]),
            dataset,
            name,
            1 + len(duplicates),
        )
        + (file.status, len(file.loaded), len(file.overlong))
        for (dataset, name, _), (file, *duplicates) in group_by_key(
            deliveries(any_dir), lambda file: file.identity
        ).items()
    ]
    assert_rows(stream_file_intake(spark, any_dir), expected)


def test_measure_id_defaults_only_when_column_is_missing(spark, tmp_path):
    contents = [",Score\n1,0.5\n", ",Score,Measure ID\n2,0.5\n3,0.5,\n4,0.5, MSPB-1\n"]
    files = rows(
        "dataset file_name content", *(("spending", "s.csv", text) for text in contents)
    )
    loaded_df = ingest_measure_files(spark, write_tables(tmp_path, source_files=files))
    assert_rows(
        loaded_df.select("facility_id", "measure_id"),
        [("1", "MSPB-1"), ("4", "MSPB-1")],
    )


def parse(spark, content):
    file_df = local_table(spark, [(content,)], "text STRING").select(
        csv_records("text").alias("all")
    )
    records_df = file_df.selectExpr("explode(`all`) AS record").select(
        csv_values("record")
    )
    return [fields for (fields,) in records_df.collect()]


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(',"\n\r\\ aé', max_size=5), min_size=1, max_size=4), max_size=5
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_arbitrary_records_round_trip(spark, records, line_ending, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(records)
    assert parse(spark, buffer.getvalue()) == records


@pytest.mark.parametrize(
    "content, records",
    [
        ('5" pipe,x\nnext', [['5" pipe', "x"], ["next"]]),
        ("a\rb\r\n\r\n \n,", [["a\rb"], [" "], ["", ""]]),
        ('"' + 'x""\n' * 100_000 + '",y', [['x"\n' * 100_000, "y"]]),
    ],
    ids=["stray quote", "line endings", "very long field"],
)
def test_parses_csv_edge_cases(spark, content, records):
    assert parse(spark, content) == records
