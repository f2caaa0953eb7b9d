"""Report tests on seven synthetic hospitals, with hand-calculated expected values.

Readmission rates range from 10 to 20, and there is no infection data. The value scores are 16, 40,
56, 100, 100 and 100, so the low-value cutoff is 40. Ash and Cedar tie on every scored metric.
"""

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations
from statistics import correlation

import pytest

from careworth.catalog import all_queries
from careworth.operators.staging import local_table
from careworth.plans.dashboard.slices import create_single_view, view_top_states
from careworth.plans.reports.explanations import (
    adjust_states_for_mix,
    flag_exit_targets,
)
from careworth.plans.reports.peers import find_alternatives
from careworth.plans.scoring.summary import score_parameters
from careworth.rules import HIGH_SPEND as HIGH
from careworth.rules import LOW_VALUE as LOW
from careworth.rules import NOT_FLAGGED as OK
from tests.comparing import assert_rows
from tests.nine_hospitals import OVERALL
from tests.tables import rows, write_tables

HOSPITALS = rows(
    """facility_id facility_name state county hospital_type ownership overall_rating
       experience_star mspb readmission_rate quality value_score focus_flag""",
    ("A", "Ash", "TX", "Hill", "Acute", "Public", 5, 5, 1.0, 10, 100, 100, OK),
    ("B", "Birch", "TX", "Hill", "Acute", "Private", 4, 4, 0.8, 12, 80, 100, OK),
    ("C", "Cedar", "TX", "Hill", "Acute", "Private", 4, 5, 1.0, 10, 100, 100, OK),
    ("D", "Dogwood", "TX", "Hill", "Acute", "Public", 1, 2, 1.25, 20, 20, 16, HIGH),
    ("E", "Elm", "NY", "Lake", "Rural", "Public", 1, 2, 1.25, 10, 70, 56, HIGH),
    ("F", "Fir", "NY", None, "Rural", "Public", None, 1, 0.5, None, 20, 40, LOW),
    ("G", "Gum", None, None, "Rural", None, None, 3, None, None, 60, None, OK),
)


def of(facility_id, columns):
    (hospital,) = (row for row in HOSPITALS if row["facility_id"] == facility_id)
    return tuple(hospital[column] for column in columns.split())


def expected_correlations():
    metrics = "mspb experience_star readmission_rate hai_sir_avg quality overall_rating".split()
    scopes = {
        "South": HOSPITALS[:4],
        "Northeast": HOSPITALS[4:6],
        "Other": HOSPITALS[6:],
    }
    for scope, hospitals in {"All": HOSPITALS, **scopes}.items():
        for metric_x, metric_y in combinations(metrics, 2):
            pairs = [(row.get(metric_x), row.get(metric_y)) for row in hospitals]
            pairs = [pair for pair in pairs if None not in pair]
            coefficient = correlation(*zip(*pairs)) if len(pairs) >= 3 else None
            yield scope, metric_x, metric_y, len(pairs), coefficient


# Total, scored and flagged counts, then mean experience, spending and value of scored hospitals.
ALL_KPIS = (7, 6, 3, 19 / 6, 5.8 / 6, 412 / 6)
TX_KPIS = (4, 4, 1, 4, 1.0125, 79)
NY_KPIS = (2, 2, 2, 1.5, 0.875, 48)
PRIVATE_KPIS = (2, 2, 0, 4.5, 0.9, 100)
TX_PUBLIC_KPIS = (2, 2, 1, 3.5, 1.125, 58)
# Mean experience, readmission, infection ratio, spending, quality and value.
TX_MEANS = (4, 13, None, 1.0125, 75, 79)
NY_MEANS = (1.5, 10, None, 0.875, 45, 48)
GUM_MEANS = (3, None, None, None, 60, None)
# Quality, value and flag for the hospitals affected by each weight scenario.
REWEIGHTED = {
    **dict.fromkeys(["equal", "infection_double", "no_infection"], {}),
    "experience_double": {"D": (80 / 3, 64 / 3, HIGH), "E": (60, 48, HIGH)},
    "readmission_double": {"D": (40 / 3, 32 / 3, HIGH), "E": (80, 64, HIGH)},
    "no_readmission": {"D": (40, 32, HIGH), "E": (40, 32, HIGH), "F": (20, 40, OK)},
    "no_experience": {
        "D": (0, 0, HIGH),
        "E": (100, 80, HIGH),
        **dict.fromkeys("FG", (None, None, OK)),
    },
}
SCORE_COLUMNS = "quality value_score focus_flag"
TOP_LISTS = {("TX", "best"): "ABCD", ("TX", "worst"): "DABC"}
TOP_LISTS |= {("NY", "best"): "EF", ("NY", "worst"): "FE"}

EXPECTED = {
    "flag_breakdown": [(HIGH, 2, 2 / 3), (LOW, 1, 1 / 3)],
    "region_benchmarks": [
        (1, "South", 4, *TX_MEANS),
        (2, "Northeast", 2, *NY_MEANS),
        (3, "Other", 1, *GUM_MEANS),
    ],
    "geography_benchmarks": [
        (
            "nation",
            None,
            None,
            None,
            7,
            3,
            22 / 7,
            12.4,
            None,
            5.8 / 6,
            450 / 7,
            412 / 6,
        ),
        ("region", "South", None, None, 4, 1, *TX_MEANS),
        ("state", "South", "TX", None, 4, 1, *TX_MEANS),
        ("county", "South", "TX", "Hill", 4, 1, *TX_MEANS),
        ("region", "Northeast", None, None, 2, 2, *NY_MEANS),
        ("state", "Northeast", "NY", None, 2, 2, *NY_MEANS),
        ("county", "Northeast", "NY", "Lake", 1, 1, 2, 10, None, 1.25, 70, 56),
        ("region", "Other", None, None, 1, 0, *GUM_MEANS),
    ],
    "facet_benchmarks": [
        (None, None, None, *ALL_KPIS),
        (None, "Public", None, 4, 4, 3, 2.5, 1.0, 53),
        (None, None, "Rural", 3, *NY_KPIS[1:]),
        (None, "Public", "Rural", *NY_KPIS),
        *(
            ("NY", owner, kind, *NY_KPIS)
            for owner in (None, "Public")
            for kind in (None, "Rural")
        ),
        (None, "Private", None, *PRIVATE_KPIS),
        *(
            (state, owner, kind, *kpis)
            for state, kind in [("TX", None), ("TX", "Acute"), (None, "Acute")]
            for owner, kpis in [
                (None, TX_KPIS),
                ("Private", PRIVATE_KPIS),
                ("Public", TX_PUBLIC_KPIS),
            ]
        ),
    ],
    "score_coverage": [
        ("TX", "Acute", 4, 0, 0, 0, 4, 0, 0, 1),
        ("NY", "Rural", 2, 0, 0, 0, 2, 0, 1, 1),
        (None, "Rural", 1, 1, 0, 0, 0, 0, 0, 0),
    ],
    "rating_agreement": [
        (5, OK, 1, 1, 1, 100, 100),
        (4, OK, 2, 2, 1, 90, 100),
        (1, HIGH, 2, 2, 1, 45, 36),
        (None, LOW, 1, 1, 0.5, 20, 40),
        (None, OK, 1, 0, 0.5, 60, None),
    ],
    "hospital_peer_ranks": [
        *((facility, "TX", "Acute", 100, 1, 1, 1, 100, 100 / 79) for facility in "ABC"),
        ("D", "TX", "Acute", 16, 6, 4, 4, 100 / 6, 16 / 79),
        ("E", "NY", "Rural", 56, 4, 1, 1, 50, 56 / 48),
        ("F", "NY", "Rural", 40, 5, 2, 2, 100 / 3, 40 / 48),
    ],
    "top_hospitals_per_state": [
        (
            *key,
            rank,
            *of(
                facility,
                "facility_id facility_name quality mspb value_score focus_flag",
            ),
        )
        for key, ranked_ids in TOP_LISTS.items()
        for rank, facility in enumerate(ranked_ids, start=1)
    ],
    "better_alternatives": [
        ("D", 1.25, 20, 3, "A", 1.0, 100),
        ("E", 1.25, 70, 0, None, None, None),
        ("F", 0.5, 20, 0, None, None, None),
    ],
    "rescore_within_type": [
        ("A", "Acute", 100, None, 100, 100, 66.4, OK, OK),
        ("B", "Acute", 80, None, 80, 100, 66.4, OK, OK),
        ("C", "Acute", 100, None, 100, 100, 66.4, OK, OK),
        ("D", "Acute", 0, None, 20, 16, 66.4, HIGH, HIGH),
        ("E", "Rural", None, None, 40, 32, 33.6, HIGH, HIGH),
        ("F", "Rural", None, None, 20, 40, 33.6, OK, LOW),
        ("G", "Rural", None, None, 60, None, 33.6, OK, OK),
    ],
    "weight_scenarios": [
        (
            scenario,
            key,
            *changes.get(key, of(key, SCORE_COLUMNS)),
            key == "F" and "F" in changes,
        )
        for scenario, changes in REWEIGHTED.items()
        for key in "ABCDEFG"
    ],
    "threshold_scenarios": [
        (
            stars,
            spend,
            percentile,
            cutoff,
            *(without_high_spend if stars == 1 else with_high_spend),
        )
        for stars in (1, 2, 3)
        for spend in (105, 110, 115)
        for percentile, cutoff, without_high_spend, with_high_spend in [
            (10, 28, (0, 1, 1, 0, 2), (2, 0, 2, 0, 1)),
            (20, 40, (0, 2, 2, 0, 1), (2, 1, 3, 0, 0)),
            (30, 48, (0, 2, 2, 0, 1), (2, 1, 3, 0, 0)),
        ]
    ],
    "value_quantiles_by_state": [
        ("TX", 4, 41.2, 66.4, 100, 100, 100, 0.25),
        ("NY", 2, 41.6, 43.2, 48, 52.8, 54.4, 0.5),
    ],
    "metric_correlations": list(expected_correlations()),
    # Dogwood's readmission rate equals the upper IQR fence, so it is not an outlier.
    "measure_outliers": [("D", "mspb", "Acute", 1.25, 0.78125, 1.23125, "high")],
    "scatter_density": [
        (50, 50, 2, 0, 100),
        (40, 40, 1, 0, 100),
        (62, 10, 1, 1, 16),
        (62, 35, 1, 1, 56),
        (25, 10, 1, 1, 40),
    ],
    "dashboard_slice_scatter": [
        *(
            (1, n, *of(key, "mspb quality facility_name"))
            for n, key in enumerate("ABCDEF", 1)
        ),
        (2, 5, 1.25, 70, "Elm"),
    ],
    "dashboard_slice_top_states": [
        (1, 1, "TX", 4, 79),
        (1, 2, "NY", 2, 48),
        (2, 1, "NY", 1, 56),
    ],
    "cross_filter_kpis": [
        (1, *ALL_KPIS),
        (2, *NY_KPIS),
        (3, 1, 1, 1, 2, 1.25, 16),
        (4, 0, 0, 0, None, None, None),
    ],
    "flag_exit_targets": [
        ("D", HIGH, "read_n", -76, 1.25, 0.499, 2, 3, 20, 50.001),
        ("E", HIGH, "exp_n", 40 - 440 / 7, 1.25, 1.1, 2, 3, 70, None),
        ("F", LOW, "exp_n", 20 - 440 / 7, 0.5, 0.499, 1, None, 20, 20.001),
    ],
    "mix_adjusted_state_value": [("TX", 4, 79, 79, 1), ("NY", 2, 48, 48, 1)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run every report on the seven hospitals. Each is small, so several run concurrently."""
    raw_rows = [
        {column: str(value) for column, value in row.items()} for row in HOSPITALS
    ]

    def make_measures(measure_id, value_column, metric):
        return [
            {**row, "measure_id": measure_id, value_column: row[metric]}
            for row in raw_rows
        ]

    source_dir = write_tables(
        tmp_path_factory.mktemp("seven"),
        hospital_roster=raw_rows,
        spending_measures=make_measures("MSPB-1", "score", "mspb"),
        survey_measures=make_measures(OVERALL, "star_rating", "experience_star"),
        readmission_measures=make_measures("Hybrid_HWR", "score", "readmission_rate"),
        dashboard_views=rows(
            "state search_text", ("", None), ("NY", " L "), ("ZZ", "")
        ),
        report_selections=rows(
            "facility_id state", ("", None), ("", "NY"), ("D", "TX"), ("D", "NY")
        ),
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(all_queries()[name], spark, source_dir)
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(results, name):
    assert_rows(results[name].result(), EXPECTED[name])


def test_meeting_quality_or_spending_exit_targets_clears_both_flags(spark, data_dir):
    cutoff = score_parameters(spark, data_dir).first().value_cutoff

    def is_flagged(stars, quality, mspb):
        return (stars or 5) <= 2 and mspb > 1.1 or quality / mspb <= cutoff

    flagged_rows = flag_exit_targets(spark, data_dir).collect()
    assert any(row.target_star and row.target_quality for row in flagged_rows)
    for row in flagged_rows:
        assert is_flagged(row.experience_star, row.quality, row.mspb)
        stars, quality = (
            row.target_star or row.experience_star,
            row.target_quality or row.quality,
        )
        assert not is_flagged(stars, quality, row.mspb)
        assert row.quality == 0 or not is_flagged(
            row.experience_star, row.quality, row.target_mspb
        )


def test_state_value_is_adjusted_for_hospital_type_mix(spark):
    hospitals = [("A", "TX", "Acute", 90.0), ("B", "TX", "Acute", 90.0)]
    hospitals += [("C", "NY", "Acute", 120.0), ("D", "NY", None, 40.0)]
    hospitals += [("E", None, None, 20.0), ("F", "NY", None, None)]
    schema = (
        "facility_id STRING, state STRING, hospital_type STRING, value_score DOUBLE"
    )
    adjusted_df = adjust_states_for_mix(local_table(spark, hospitals, schema))
    assert_rows(adjusted_df, [("TX", 2, 90, 100, 0.9), ("NY", 2, 80, 65, 80 / 65)])


def test_top_states_breaks_tie_at_rank_15_by_row_order(spark):
    scores = {"ZZ": 50.0, "AA": 50.0} | {f"S{n}": 60.0 + n for n in range(14)}
    records_df = local_table(
        spark,
        [
            (index, "", state, "", "", score)
            for index, (state, score) in enumerate(scores.items())
        ],
        "row_no LONG, facility_name STRING, state STRING, ownership STRING, hospital_type STRING,"
        " value_score DOUBLE",
    )
    top_states = sorted(
        view_top_states(records_df, create_single_view(spark)).collect()
    )
    assert [row.state for row in top_states] == [
        *(f"S{n}" for n in range(13, -1, -1)),
        "ZZ",
    ]


def test_alternatives_break_quality_ties_by_spending_then_roster_order(spark):
    peers = [("dearer", 0.9, 80.0), ("first", 0.8, 80.0), ("second", 0.8, 80.0000001)]
    peers += [
        ("not cheaper", 1.2, 99.0),
        ("flagged", 1.2, 30.0),
        ("as good", 1.0, 80.0),
    ]
    master_df = local_table(
        spark,
        [(index, *peer, LOW if index > 3 else OK) for index, peer in enumerate(peers)],
        "row_no LONG, facility_id STRING, mspb DOUBLE, quality DOUBLE, focus_flag STRING",
    ).selectExpr(
        "*", "'TX' state", "'Hill' county", "'Acute' hospital_type", "1D value_score"
    )
    actual_df = find_alternatives(master_df).select(
        "facility_id", "cheaper_peers", "alternative_id"
    )
    assert_rows(actual_df, [("flagged", 4, "first"), ("as good", 3, None)])
