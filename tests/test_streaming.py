"""Tests that final stream output is unaffected by arrival order, batching, crashes or restarts."""

import os
import random
import re

import pytest
from pyspark.errors import StreamingQueryException
from careworth.sources import bucketed_table
from careworth.sources.bucketed_table import BucketedTable
from careworth.sources.tables import stream_table
from careworth.streaming.file_intake import FileIngestionJob
from careworth.streaming.revision_intake import LatestMeasuresJob, RevisionIngestionJob
from tests.comparing import assert_matches_sql, assert_rows
from tests.tables import read_tables, write_rows


def run_with_crash_and_late_data(spark, make_job, table, source_dir, tmp_path):
    """Stream a table's rows in random order over three micro-batches, with a crash and restart.

    The job crashes after the second batch is written but before it is committed. The third
    arrives afterward with a modification time years before the others, like a restored file.
    """
    rows = read_tables(source_dir)[table]
    random.Random(0).shuffle(rows)

    def write_part_file(part):
        write_rows(
            tmp_path / f"in/{table}.parquet/part-{part}.parquet", table, rows[part::3]
        )

    def read_stream():
        return stream_table(spark, f"{tmp_path}/in", table, files_per_batch=1)

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the batch was committed")

    write_part_file(0)
    write_part_file(1)
    job = make_job(f"{tmp_path}/out")
    original_store, job.store = job.store, store_and_crash
    with pytest.raises(StreamingQueryException, match="stopped before"):
        job.catch_up(read_stream())
    write_part_file(2)
    os.utime(tmp_path / f"in/{table}.parquet/part-2.parquet", (86_400, 86_400))
    job = make_job(f"{tmp_path}/out")
    resumed_query = job.start(read_stream())
    resumed_query.awaitTermination()
    assert not re.search(
        "Python|Pandas|Arrow", resumed_query._jsq.explainInternal(False)
    )
    return job


def test_revision_ingestion_handles_crash_and_late_data(spark, awkward_dir, tmp_path):
    def make_job(output_dir):
        return RevisionIngestionJob(spark, output_dir)

    job = run_with_crash_and_late_data(
        spark, make_job, "measure_revisions", awkward_dir, tmp_path
    )
    assert_matches_sql(job.read(), awkward_dir, "FROM stream_revision_intake")
    accepted_sql = (
        "SELECT revision_id FROM checked_measure_revisions WHERE outcome = 'accepted'"
    )
    assert_matches_sql(
        job.accepted.read().select("revision_id"), awkward_dir, accepted_sql
    )


def test_latest_measures_handles_crash_and_late_data(spark, awkward_dir, tmp_path):
    def make_job(output_dir):
        return LatestMeasuresJob(spark, output_dir)

    job = run_with_crash_and_late_data(
        spark, make_job, "measure_revisions", awkward_dir, tmp_path
    )
    assert_matches_sql(job.read(), awkward_dir, "FROM stream_latest_measures")


def test_running_job_ingests_new_files(spark, awkward_dir, tmp_path):
    table = "measure_revisions"
    table_dir = tmp_path / "measure_revisions.parquet"
    rows = read_tables(awkward_dir)[table]
    job = RevisionIngestionJob(spark)
    write_rows(table_dir / "first.parquet", table, rows[::2])
    query = job.start(
        stream_table(spark, str(tmp_path), table), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_rows(tmp_path / "second.parquet", table, rows[1::2])
        (tmp_path / "second.parquet").rename(table_dir / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.read(), awkward_dir, "FROM stream_revision_intake")


def test_file_ingestion_handles_crash_and_late_data(spark, awkward_dir, tmp_path):
    def make_job(output_dir):
        return FileIngestionJob(spark, output_dir)

    job = run_with_crash_and_late_data(
        spark, make_job, "source_files", awkward_dir, tmp_path
    )
    baseline_job = FileIngestionJob(spark)
    expected_log = baseline_job.catch_up(
        stream_table(spark, awkward_dir, "source_files")
    ).collect()
    assert_rows(job.read(), expected_log)
    assert job.records.read().count() == sum(
        entry.records_loaded for entry in expected_log
    )
    for table in ("records", "quarantine"):
        actual_df, expected_df = (
            getattr(j, table).read().drop("batch") for j in (job, baseline_job)
        )
        assert_rows(actual_df, expected_df.collect())


def test_duplicate_file_reassigns_records_to_lowest_file_id(spark, tmp_path):
    job = FileIngestionJob(spark, f"{tmp_path}/out")
    source_file = {
        "dataset": "spending",
        "file_name": "a.csv",
        "content": ",Score\n7,1\n8,1,1\n",
    }
    for file_id in (9, 1):
        part_path = tmp_path / f"source_files.parquet/{file_id}.parquet"
        write_rows(part_path, "source_files", [{"file_id": file_id, **source_file}])
        log_df = job.catch_up(stream_table(spark, str(tmp_path), "source_files"))
    assert_rows(log_df, [(1, "spending", "a.csv", 2, "ok", 1, 1)])
    assert_rows(job.records.read().select("file_id", "facility_id"), [(1, "7")])
    assert_rows(job.quarantine.read().select("file_id", "raw_text"), [(1, "8,1,1")])


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed_table, "ROWS_PER_BUCKET", 10)
    table = BucketedTable(spark, f"{tmp_path}/table", "id BIGINT, square BIGINT", "id")
    table.write_once(spark.range(100).selectExpr("id", "id * id AS square"))
    table.write_once(spark.range(100).selectExpr("id", "0L AS square"))
    matched_df = table.rows_for(spark.range(98, 101))
    assert_rows(matched_df, [(98, 98**2), (99, 99**2)])
    assert len(matched_df.inputFiles()) <= 3 < len(table.read().inputFiles())
    assert table.rows_for(spark.range(0)).isEmpty()
