"""Tests for the fitted models against NumPy, held-out rows and simulated hospitals."""

import numpy as np
import pandas as pd
import pytest

from careworth.operators import least_squares
from careworth.operators.staging import local_table, stage
from careworth.plans.models import predictions, reliability, structure
from careworth.plans.scoring.master import ORDERED_MASTER_COLUMNS, load_master
from careworth.rules import COMPONENTS, NOT_FLAGGED
from tests.comparing import assert_rows, run_sql

PROFILE_COLUMNS = [*COMPONENTS, "mspb"]


def join_reference_master(result_df, data_dir, condition) -> pd.DataFrame:
    """Join the result to the filtered DuckDB master, asserting that their facility IDs match."""
    master_pdf = run_sql(data_dir, f"FROM scored_hospitals WHERE {condition}").df()
    result_pdf = result_df.toPandas()
    assert sorted(result_pdf["facility_id"]) == sorted(master_pdf["facility_id"])
    return result_pdf.merge(master_pdf, on="facility_id", suffixes=("", "_in_master"))


@pytest.fixture(scope="module")
def master(spark, data_dir):
    return stage(load_master(spark, data_dir, *ORDERED_MASTER_COLUMNS))


def test_clustering_captures_rare_outliers(spark):
    profiles = np.random.default_rng(0).normal(size=(20_000, 4))
    profiles[[5, 7000, 19_000], [1, 2, 3]] = 999
    hospitals = pd.DataFrame(profiles, columns=PROFILE_COLUMNS).assign(
        value_score=profiles[:, 0]
    )
    master_df = spark.createDataFrame(
        hospitals.assign(facility_id=hospitals.index.astype(str))
    )
    clusters = structure.cluster_peers(stage(master_df)).collect()
    assert sum(row.distance**2 for row in clusters) <= 0.2 * profiles.size
    assert_rows(structure.cluster_peers(stage(master_df.repartition(3))), clusters)


def test_expected_spending_converges_with_iterative_solver(master, monkeypatch):
    two_states_df = stage(master.where("state IN ('CA', 'TX')").coalesce(1))
    direct_solution = structure.estimate_expected_spending(two_states_df).collect()
    monkeypatch.setattr(least_squares, "DIRECT_EFFECTS", 0)
    assert_rows(
        structure.estimate_expected_spending(two_states_df),
        direct_solution,
        tolerance=1e-7,
    )
    monkeypatch.setattr(least_squares, "_PATIENCE", 0)
    with pytest.raises(ArithmeticError, match="stalled"):
        structure.estimate_expected_spending(two_states_df)


@pytest.mark.parametrize(
    "components",
    [
        [(1, 2, 3), (2, 3, 5)],
        [(1, 2, 7), (2, 3, 7), (4, 1, 7)],
        [(1, 1, 1), (1, -1, -1), (-1, 1, -1), (-1, -1, 1)],
    ],
    ids=["too few", "constant", "uncorrelated"],
)
def test_undefined_pca_weights_are_null(spark, components):
    df = local_table(spark, components, "exp_n DOUBLE, read_n DOUBLE, hai_n DOUBLE")
    expected = [(name, len(components), None, None, None) for name in COMPONENTS]
    assert_rows(structure.fit_pca_weights(df), expected)


def test_held_out_labels_do_not_leak_into_training(master):
    relabelled_df = master.selectExpr(
        "* EXCEPT (overall_rating)",
        "if(row_no % 5 = 0, 6 - overall_rating, overall_rating) AS overall_rating",
    )
    original_predictions, relabelled_predictions = (
        set(predictions.predict_ratings(df).hospitals.drop("overall_rating").collect())
        for df in (master, relabelled_df)
    )
    assert original_predictions == relabelled_predictions


@pytest.mark.parametrize(
    "model",
    [
        structure.cluster_peers,
        lambda df: predictions.predict_ratings(df).hospitals,
        lambda df: predictions.predict_flags(df).hospitals,
    ],
    ids=["clusters", "ratings", "risks"],
)
def test_models_are_independent_of_partitioning(master, model):
    assert_rows(model(stage(master.repartition(5))), model(master).collect())


def test_models_fall_back_with_insufficient_training_data(master):
    def collect_distinct(prediction, column):
        return {value for (value,) in prediction.hospitals.select(column).collect()}

    holdout_df = master.where("row_no % 5 = 0")
    flagged_df = master.where(f"focus_flag <> '{NOT_FLAGGED}'")
    assert collect_distinct(
        predictions.predict_ratings(holdout_df), "predicted_rating"
    ) == {3}
    assert collect_distinct(predictions.predict_flags(holdout_df), "risk") == {0}
    assert collect_distinct(predictions.predict_flags(flagged_df), "risk") == {1}


@pytest.mark.parametrize("folder", ["nine_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "model, column",
    [
        (structure.peer_clusters, "distance"),
        (predictions.overall_rating_model, "predicted_rating"),
        (predictions.unscored_focus_risk, "risk"),
        (reliability.reliability_adjusted_quality, "upper_bound"),
    ],
)
def test_models_return_finite_values_for_edge_case_inputs(
    spark, request, folder, model, column
):
    values = [
        x
        for (x,) in model(spark, request.getfixturevalue(folder))
        .select(column)
        .collect()
    ]
    assert bool(values) == (folder != "empty_dir")
    assert np.isfinite(np.array(values, dtype=float)).all()


def test_adjusted_quality_recovers_simulated_ground_truth(spark):
    rng, size = np.random.default_rng(0), 6000
    covariance = 100 * np.array([[1, 0.5, 0.3], [0.5, 1, 0.4], [0.3, 0.4, 1]])
    means = np.array([60, 50, 80])
    true_scores = rng.multivariate_normal(means, covariance, size)
    cases = rng.choice([10, 50, 1000], (size, 3))
    age_years = rng.choice([0, 0, 0, 2], (size, 3))
    autocorr = 0.8**age_years
    past_scores = (
        means
        + autocorr * (true_scores - means)
        + rng.normal(0, 10 * np.sqrt(1 - autocorr**2))
    )
    observed_scores = past_scores + rng.normal(0, np.sqrt(2000 / cases))
    observed_scores[rng.random((size, 3)) < 0.3] = np.nan
    input_pdf = pd.DataFrame(observed_scores, columns=COMPONENTS)
    input_pdf = input_pdf.assign(
        quality=input_pdf.mean(axis=1), quality_components=input_pdf.count(axis=1)
    )
    for index, name in enumerate(COMPONENTS):
        input_pdf[f"{name}_cases"] = cases[:, index]
        input_pdf[f"{name}_day"] = 19_000 - 365 * age_years[:, index]
    df = spark.createDataFrame(input_pdf.reset_index(names="facility_id")).replace(
        np.nan, None
    )

    result_pdf = (
        reliability.adjust_for_reliability(stage(df)).orderBy("facility_id").toPandas()
    )
    true_quality = pd.Series(true_scores.mean(axis=1))
    covered = true_quality.between(result_pdf["lower_bound"], result_pdf["upper_bound"])
    mse = (
        result_pdf[["quality", "adjusted_quality"]]
        .sub(true_quality, axis=0)
        .dropna()
        .pow(2)
        .mean()
    )
    assert (
        covered.groupby(result_pdf["quality_components"])
        .mean()
        .between(0.91, 0.985)
        .all()
    )
    assert mse["adjusted_quality"] < 0.5 * mse["quality"]
