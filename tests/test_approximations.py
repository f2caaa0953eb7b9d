"""Tests that sketches stay within their documented error bounds and sampling is deterministic."""

import numpy as np
import pytest

from careworth.plans.audits import sketches
from careworth.plans.dashboard.charts import sample_per_flag
from tests.brute_force import group_by_key
from tests.comparing import run_sql


def assert_near_rank(value, values, probability, rank_error):
    values = np.array(values)
    assert np.isclose(values, value, rtol=0, atol=1e-9).any()
    assert (values < value - 1e-9).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= value + 1e-9).sum() >= (probability - rank_error) * len(
        values
    ) - 1


def test_approx_measure_quantiles_are_within_rank_error(spark, any_dir):
    statement = """SELECT (dataset, measure_id), list(score) FROM measure_rows
                   WHERE measure_id IS NOT NULL AND score IS NOT NULL GROUP BY 1"""
    values = dict(run_sql(any_dir, statement).fetchall())
    actual = sketches.approx_measure_quantiles(spark, any_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(values)
    for dataset, measure, count, *quantiles in actual:
        assert count == len(values[dataset, measure])
        assert quantiles == sorted(quantiles)
        for quantile, probability in zip(
            quantiles, (0.05, 0.2, 0.5, 0.8, 0.95), strict=True
        ):
            assert_near_rank(quantile, values[dataset, measure], probability, 0.005)


def test_approx_facility_counts_are_within_tolerance(spark, any_dir):
    statement = """SELECT (dataset, measure_id), (count(*), count(DISTINCT facility_id))
                   FROM measure_rows WHERE facility_id || measure_id || score IS NOT NULL
                   GROUP BY ROLLUP (dataset, measure_id) HAVING count(*) > 0"""
    exact = dict(run_sql(any_dir, statement).fetchall())
    actual = sketches.approx_facility_counts(spark, any_dir).collect()
    assert len(actual) == len(exact)
    for dataset, measure, row_count, estimate in actual:
        expected_rows, expected_facilities = exact[dataset, measure]
        assert (row_count, estimate) == (
            expected_rows,
            pytest.approx(expected_facilities, rel=0.05, abs=2),
        )


def test_heavy_hitter_counts_are_within_tolerance(spark, any_dir):
    statement = """SELECT (dataset, facility_id), count(*),
                          sum(count(*)) OVER (PARTITION BY dataset)
                   FROM measure_rows WHERE facility_id IS NOT NULL GROUP BY dataset, facility_id"""
    actual = {
        row[:2]: row[2:]
        for row in sketches.approx_heavy_facilities(spark, any_dir).collect()
    }
    for key, count, total in run_sql(any_dir, statement).fetchall():
        if key in actual or count > 0.01 * total:
            assert count >= 0.005 * total
            assert actual.pop(key) == (pytest.approx(count, abs=0.005 * total), total)
    assert not actual


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    facility_id_expr = """CASE WHEN id % 1000 < 11 THEN 'just over' WHEN id % 1000 < 15 THEN 'under half'
                  ELSE string(id) END AS facility_id"""
    df = spark.range(400_000, numPartitions=8).selectExpr(
        "'survey' AS dataset", facility_id_expr
    )
    (heavy_hitter,) = sketches.sketch_heavy_hitter_facilities(df).collect()
    assert tuple(heavy_hitter) == (
        "survey",
        "just over",
        pytest.approx(4400, abs=2000),
        400_000,
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    metric_exprs = [f"1D AS {name}" for name in ("mspb", "quality", "value_score")]
    master_df = spark.range(300).selectExpr(
        "string(id) AS facility_id",
        "'any' AS focus_flag",
        "'' AS facility_name",
        *metric_exprs,
    )
    sample = set(sample_per_flag(master_df, 20).collect())
    assert set(sample_per_flag(master_df.repartition(5), 20).collect()) == sample
    assert set(sample_per_flag(master_df, 20, seed=1).collect()) != sample
