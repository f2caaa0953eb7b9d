"""Exploratory models of hospital metrics: peer clusters, PCA weights and expected spending."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, lit

from careworth.catalog import query
from careworth.functions.numeric import correlation, safe_divide
from careworth.operators.clustering import k_means
from careworth.operators.least_squares import with_fitted_values
from careworth.operators.staging import local_table
from careworth.plans.scoring.master import IS_SCORED, load_master
from careworth.rules import COMPONENTS, FACETS, FLOAT_TOLERANCE, ORDERING_DECIMALS

_PROFILE_COLUMNS = (*COMPONENTS, "mspb")


def _standardize(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Scale the columns to mean 0 and standard deviation 1; constant columns become 0."""
    (moments,) = df.selectExpr(
        *(f"struct(avg({c}), stddev_pop({c}), min({c}) < max({c}))" for c in columns)
    ).collect()
    scaled_columns = {
        name: (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(columns, moments)
    }
    return df.withColumns(scaled_columns)


def cluster_peers(master: DataFrame, count: int = 5) -> DataFrame:
    """Cluster fully scored hospitals by components and spending; cluster 1 has the best value."""
    profiles = _standardize(
        master.dropna(subset=[*_PROFILE_COLUMNS, "value_score"]), _PROFILE_COLUMNS
    )
    clustered_df = k_means(profiles, _PROFILE_COLUMNS, count, "facility_id")
    cluster_scores = clustered_df.groupBy("cluster").agg(
        F.round(avg("value_score"), ORDERING_DECIMALS)
    )
    ranked_clusters = [
        cluster
        for cluster, _ in sorted(cluster_scores.collect(), key=lambda c: (-c[1], c[0]))
    ]
    cluster_id = array_position(lit(ranked_clusters or [0]), col("cluster")).alias(
        "cluster_id"
    )
    return clustered_df.select("facility_id", "value_score", cluster_id, "distance")


def fit_pca_weights(master: DataFrame) -> DataFrame:
    """Derive quality component weights from the first principal component.

    The statistics are null when it is undefined: too few hospitals, a constant component, or no
    unique largest eigenvalue.
    """
    correlation_exprs = [correlation(*pair) for pair in combinations(COMPONENTS, 2)]
    complete_df = master.dropna(subset=COMPONENTS)
    ((hospital_count, *correlations),) = complete_df.agg(
        F.count("*"), *correlation_exprs
    ).collect()
    component_stats = [(None, None, None)] * len(COMPONENTS)
    if None not in correlations:
        matrix = np.eye(len(COMPONENTS))
        matrix[np.triu_indices(len(COMPONENTS), 1)] = correlations
        eigenvalues, eigenvectors = np.linalg.eigh(matrix, UPLO="U")
        if eigenvalues[-1] - eigenvalues[-2] > FLOAT_TOLERANCE:
            pc1 = np.where(
                abs(eigenvectors[:, -1]) > FLOAT_TOLERANCE, eigenvectors[:, -1], 0
            )
            loadings = (pc1 * np.sign(pc1[pc1 != 0][0])).tolist()
            component_stats = [
                (loading, loading**2, float(eigenvalues[-1]) / len(COMPONENTS))
                for loading in loadings
            ]
    return local_table(
        master.sparkSession,
        [
            (name, hospital_count, *stats)
            for name, stats in zip(COMPONENTS, component_stats)
        ],
        "component STRING, hospitals BIGINT, loading DOUBLE, weight DOUBLE, explained_share DOUBLE",
    )


def estimate_expected_spending(master: DataFrame) -> DataFrame:
    """Compare scored hospitals' spending with predictions from quality, state, type and owner."""
    fitted_df = with_fitted_values(
        master.filter(IS_SCORED), "mspb", "quality", FACETS, "facility_id"
    )
    return fitted_df.select(
        "facility_id",
        "mspb",
        col("fitted").alias("expected_mspb"),
        safe_divide("mspb", "fitted").alias("spending_index"),
    )


@query
def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fully scored hospital to one of five k-means clusters."""
    return cluster_peers(
        load_master(spark, data_dir, "facility_id", *_PROFILE_COLUMNS, "value_score")
    )


@query
def learned_quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA-derived weight of each quality component."""
    return fit_pca_weights(load_master(spark, data_dir, *COMPONENTS))


@query
def expected_spending_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed-to-expected spending ratio for each scored hospital."""
    columns = ("facility_id", *FACETS, "mspb", "quality", "value_score")
    return estimate_expected_spending(load_master(spark, data_dir, *columns))
