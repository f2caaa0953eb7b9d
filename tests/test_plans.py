"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest

from careworth.catalog import all_queries
from careworth.plans.scoring.master import build_hospital_metrics
from careworth.plans.scoring.measures import (
    experience_by_hospital,
    spending_by_hospital,
)
from careworth.session import settings_applied
from careworth.sources.tables import read_sources

MAX_JIT_METHOD_BYTES = 8000


def explain(rows, mode="formatted"):
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), mode
    )


@pytest.fixture
def steps_of(spark, nine_dir, monkeypatch):
    """Provide a function that runs a query and lists its staged, written and returned DataFrames."""
    df_class, captured_dfs = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda rows: captured_dfs.append(rows) or checkpoint(rows),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda rows: captured_dfs.append(rows) or write(rows)),
    )
    return lambda name: [all_queries()[name](spark, nine_dir), *captured_dfs]


def test_measure_scans_use_predicate_pushdown_and_column_pruning(spark, nine_dir):
    survey_plan = explain(experience_by_hospital(spark, nine_dir))
    assert (
        "In(measure_id, [H_HSP_RATING_STAR_RATING,H_RECMND_STAR_RATING])" in survey_plan
    )
    assert not re.search("question|footnote|start_date", survey_plan)
    assert "StringContains(measure_id,MSPB-1)" in explain(
        spending_by_hospital(spark, nine_dir)
    )


def test_partial_aggregation_precedes_shuffles_and_joins_do_not_reshuffle(
    spark, nine_dir
):
    plan = explain(build_hospital_metrics(read_sources(spark, nine_dir)), "simple")
    exchange_children = re.findall(r"Exchange .*\n(.*)", plan)
    assert len(exchange_children) == 3
    assert all("partial" in node.lower() for node in exchange_children)


def test_report_prunes_unused_roster_columns(steps_of):
    scans = re.findall(
        "ReadSchema: .*", "".join(map(explain, steps_of("state_benchmarks")))
    )
    assert "ReadSchema: struct<row_no:bigint,facility_id:string,state:string>" in scans
    assert len(scans) == 5


@pytest.mark.parametrize(
    "name",
    [
        "focus_list",
        "hospital_peer_ranks",
        "top_hospitals_per_state",
        "better_alternatives",
        "rescore_within_type",
        "threshold_scenarios",
        "dashboard_slice_preview",
        "cross_filter_kpis",
        "scatter_sample",
        "roster_history",
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_full_group_windows(
    steps_of, as_if_large, name
):
    for plan in (explain(df, "simple") for df in steps_of(name)):
        assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
        for window in re.findall(r"Window \[.*", plan):
            has_group_limit = "row_number" in window and re.search(
                "WindowGroupLimit.*Partial", plan
            )
            assert has_group_limit or "_slice" in window or "_pieces" in window


@pytest.mark.parametrize(
    "name",
    [
        "value_master",
        "missing_value_audit",
        "approx_facility_counts",
        "reporting_period_audit",
        "merge_measure_revisions",
        "ingest_measure_files",
    ],
)
def test_codegen_for_raw_rows_fits_jit_method_limit(spark, steps_of, name):
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = "".join(explain(df, "codegen") for df in steps_of(name))
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        <= MAX_JIT_METHOD_BYTES
    )
