"""Tests for generic operators against brute-force results, on data with ties, nulls and skew."""

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    desc,
    percentile,
    spark_partition_id,
    zeroifnull,
)

from careworth.operators import clustering, dominance, least_squares, quantiles
from careworth.operators.clipping import iterative_sigma_clip
from careworth.operators.components import connected_components
from careworth.operators.counting import with_distinct_count
from careworth.operators.joins import lookup_join, null_safe_join
from careworth.operators.ordering import (
    RunningAggregate,
    with_position,
    with_running_aggregates,
)
from careworth.operators.picking import first_per_key, latest_per_key, top_n_per_group
from careworth.operators.staging import local_table, stage
from careworth.session import settings_applied
from tests import brute_force
from tests.comparing import assert_rows


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame of 3,000 rows, half of which have a null group key."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, pmod(hash(id), 40)) AS team",
        "if(id % 17 = 0, NULL, double(pmod(hash(id, 1), 300)) / 4) AS x",
    )


def largest_partition_share(df):
    sizes = [
        count for _, count in stage(df).groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_deduplication_preserves_entire_rows(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 3, "y")]
    df = local_table(spark, rows, "k STRING, n INT, v STRING")
    assert_rows(first_per_key(df, ["k"], "n"), [("a", 1, None), (None, 3, "y")])
    assert_rows(
        latest_per_key(df.union(df), ["k"], ["n"]), [("a", 2, "x"), (None, 3, "y")]
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group_with_small_and_large_limits(skewed, as_if_large, count):
    ranked_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY x, id) AS n"
    )
    expected = ranked_df.where(f"n <= {count}").collect()
    assert_rows(top_n_per_group(skewed, ["team"], ["x", "id"], count), expected)


def test_positions_match_sorted_output_order(skewed, either_size):
    order_by = [desc("x"), "id"]
    sorted_rows = skewed.orderBy(*order_by).collect()
    expected = [(position, *row) for position, row in enumerate(sorted_rows, start=1)]
    assert list(map(tuple, with_position(skewed, order_by).collect())) == expected


@pytest.mark.parametrize("by", [["team"], []])
def test_running_aggregates_match_window_functions(skewed, either_size, by):
    window = Window.partitionBy(*by).orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum("x").over(preceding)),
        F.max("x").over(preceding),
        F.min("x").over(following),
    )
    aggregates = dict(
        a=RunningAggregate("sum", "x"),
        b=RunningAggregate("max", "x"),
        c=RunningAggregate("min", "x", "after"),
    )
    assert_rows(
        with_running_aggregates(skewed, by, ["id"], **aggregates), expected_df.collect()
    )


def test_skewed_key_is_spread_across_partitions(spark, skewed, as_if_large):
    teams_df = skewed.groupBy("team").count()
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "24"}):
        assert (
            largest_partition_share(null_safe_join(skewed, teams_df, ["team"], "inner"))
            >= 0.5
        )
        assert (
            largest_partition_share(
                lookup_join(skewed, teams_df, ["team"], spread_by="id")
            )
            < 0.15
        )
        counts_df = with_running_aggregates(
            skewed, ["team"], ["id"], n=RunningAggregate("sum", "1")
        )
        assert largest_partition_share(counts_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, skewed, either_size, how):
    rows = [(None, "none"), (1, "one"), (1, "uno"), (99, "unused")]
    lookup_df = local_table(spark, rows, "team INT, label STRING")
    expected = null_safe_join(skewed, lookup_df, ["team"], how).collect()
    assert_rows(lookup_join(skewed, lookup_df, ["team"], how, spread_by="id"), expected)


def test_lookup_join_rejects_joins_unsafe_for_salting(spark, skewed):
    with pytest.raises(TypeError):
        lookup_join(skewed, spark.range(3).toDF("team"), ["team"], spread_by="id")
    with pytest.raises(ValueError):
        lookup_join(skewed, skewed.select("team"), ["team"], "full", spread_by="id")


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    def explain_join(label):
        lookup_df = local_table(spark, [(1, label)], "team INT, label STRING")
        joined_df = lookup_join(skewed, lookup_df, ["team"], spread_by="id")
        return joined_df._jdf.queryExecution().simpleString()

    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "ShuffledHashJoin" not in explain_join("short")
        assert "ShuffledHashJoin" in explain_join("long" * 300)


@settings(
    max_examples=25,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.one_of(st.none(), st.sampled_from([0.0, 1.0]), st.floats(-1e6, 1e6)),
        max_size=60,
    ),
    st.sampled_from([0, 0.1, 0.2, 0.3, 0.5, 0.99, 1]),
)
def test_exact_quantiles_match_numpy(spark, as_if_large, values, q):
    df = local_table(spark, [(value,) for value in values], "x DOUBLE")
    non_null = [value for value in values if value is not None]
    expected = pytest.approx(np.quantile(non_null, q), abs=1e-6) if non_null else None
    assert quantiles.exact_quantiles(df, [("x", q)]) == [expected]


def test_quantiles_stay_exact_over_multiple_refinement_passes(spark, as_if_large):
    df = stage(
        spark.range(300_003, numPartitions=16).selectExpr(
            "double(id) AS ascending",
            "exp(randn(1) * 8) AS long_tailed",
            "if(id % 3 = 0, 0.3D, rand(2)) AS a_third_tied",
            "if(id % 9000 = 0, rand(3), NULL) AS sparse",
        )
    )
    pdf = df.toPandas()
    quantile_specs = [(name, q) for name in df.columns for q in (0, 0.001, 0.2, 0.5, 1)]
    expected = [pdf[name].quantile(q) for name, q in quantile_specs]
    assert quantiles.exact_quantiles(df, quantile_specs) == pytest.approx(
        expected, rel=1e-12
    )


def test_quantiles_by_group_match_builtin_percentile(skewed, either_size):
    probabilities = {"lowest": 0, "p30": 0.3, "median": 0.5, "highest": 1}
    expected_df = skewed.groupBy("team").agg(
        *(percentile("x", q) for q in probabilities.values())
    )
    assert_rows(
        quantiles.quantiles_by_group(skewed, ["team"], "x", probabilities),
        expected_df.collect(),
    )


def test_distinct_counts_with_groups_spanning_multiple_bitmask_words(
    skewed, either_size
):
    groups_df = skewed.select("x").distinct()
    expected = skewed.groupBy("x").agg(count_distinct("team")).collect()
    assert len(expected) > 128
    assert_rows(
        with_distinct_count(groups_df, skewed, ["x"], "team", "teams"), expected
    )


def test_connected_components_of_chain_and_star_graphs(spark, either_size):
    chain = list(pairwise(range(150)))
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = [*chain, *star, *chain[:5], (500, 501), (501, 502), (502, 500), (700, 701)]
    df = local_table(
        spark, [*edges, (9000, 9000), (None, 3)], "source BIGINT, target BIGINT"
    )
    components = brute_force.group_by_key(
        connected_components(df).collect(), lambda row: row.component
    )
    members = sorted(sorted(row.node for row in group) for group in components.values())
    assert members == sorted(map(sorted, brute_force.components(edges)))


@pytest.mark.parametrize("shape", ["cloud", "lattice", "one chain", "one frontier"])
def test_dominance_tiers_match_brute_force_across_tiles(spark, as_if_large, shape):
    rng = random.Random(shape)
    coords = {
        "cloud": [(rng.random(), rng.random()) for _ in range(400)],
        "lattice": [(rng.randrange(4), rng.randrange(60)) for _ in range(400)],
        "one chain": [(i, -i) for i in range(150)],
        "one frontier": [(i, i) for i in range(100)],
    }[shape]
    points = [(None, float(x), float(y)) for x, y in coords] + [
        ("b", 1.0, 2.0),
        ("b", 2.0, 1.0),
    ]
    df = local_table(spark, points, "g STRING, x DOUBLE, y DOUBLE")
    expected = [
        (*point, tier)
        for point, tier in brute_force.compute_pareto_tiers(points).items()
    ]
    assert_rows(dominance.compute_dominance_tiers(df, "g", "x", "y"), expected)


def test_sigma_clipping_iterates_until_convergence(spark):
    values = [1.0, 2.0] * 40 + [10.0**power for power in range(1, 7)]
    rows = [(x, 7.1, None) for x in values]
    df = local_table(spark, rows, "x DOUBLE, same DOUBLE, none DOUBLE")
    expected = [("x", 6, 80, 6, 1, 2, 1.5), ("same", 0, 86, 0, 7.1, 7.1, 7.1)]
    assert_rows(iterative_sigma_clip(df, df.columns), expected)


@pytest.mark.parametrize("direct_effects", [1000, 0])
@pytest.mark.parametrize("numeric", ["x", "constant"])
def test_least_squares_with_collinear_effects(
    spark, monkeypatch, direct_effects, numeric
):
    monkeypatch.setattr(least_squares, "DIRECT_EFFECTS", direct_effects)
    df = spark.range(60, numPartitions=1).selectExpr(
        "id",
        "sin(id) + id % 3 AS y",
        "50 + 9 * cos(id * id) AS x",
        "0.1D AS constant",
        "string(nullif(id % 3, 0)) AS a",
        "string(id % 3 = 1) AS nested_in_a",
        "string(id = 7) AS rare",
    )
    factors = ["a", "nested_in_a", "rare"]
    result_pdf = least_squares.with_fitted_values(
        df, "y", numeric, factors, "id"
    ).toPandas()
    expected = brute_force.least_squares(
        result_pdf["y"], result_pdf[numeric], [result_pdf[f] for f in factors]
    )
    assert len(result_pdf) == 60
    assert result_pdf["fitted"].tolist() == pytest.approx(expected, abs=1e-9)


def test_k_means_with_fewer_distinct_points_than_clusters(spark):
    df = spark.range(30).selectExpr("id", "double(id % 3) AS x")
    result_df = (
        clustering.k_means(df, ["x"], 5, "id")
        .select("x", "cluster", "distance")
        .distinct()
    )
    assert_rows(result_df.drop("x"), [(0, 0), (1, 0), (2, 0)])


def test_k_means_reinitializes_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "_seed_centres", lambda *_: np.array([[0.0], [900.0], [999.0]])
    )
    df = spark.range(30).selectExpr("id", "id % 3 * 10 + id / 100 AS x")
    result_df = (
        clustering.k_means(df, ["x"], 3, "id")
        .selectExpr("id % 3", "cluster")
        .distinct()
    )
    assert sorted(cluster for _, cluster in result_df.collect()) == [0, 1, 2]
