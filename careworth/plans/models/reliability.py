"""Estimate each hospital's latent quality and its credible interval by empirical Bayes.

The unadjusted quality score weights a rate from 25 cases the same as one from 5,000, and treats a
hospital with one component the same as one with three. This model assumes that the three latent
components are jointly normal across hospitals, and that each reported value is a noisy observation:

* sampling variance is inversely proportional to the case count;
* observations from earlier periods are discounted, because quality drifts over time;
* a missing component is inferred from its correlation with the others.

Population parameters come from a global aggregation, and the estimates are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, unix_date, when

from careworth.catalog import query
from careworth.functions.literals import sql_double
from careworth.functions.text import parse_date, number
from careworth.plans.scoring.master import (
    derive_metrics,
    join_facility_tables,
    score_hospitals,
)
from careworth.plans.scoring.measures import (
    NUMERIC_MEASURE_FIELDS,
    RATIO_COLUMNS,
    pivot_facility_measures,
    pivot_infection_details,
)
from careworth.plans.scoring.roster import deduplicate_roster
from careworth.rules import COMPONENTS
from careworth.sources.datasets import (
    INFECTION,
    INFECTION_KINDS,
    READMISSION,
    ROSTER,
    SURVEY,
    Dataset,
)
from careworth.sources.tables import Sources, read_sources

_COMPONENT_DATASETS = dict(zip(COMPONENTS, (SURVEY, READMISSION, INFECTION)))

# Bounds on the fraction of a component's variance attributed to sampling noise.
_NOISE_SHARE_BOUNDS = (0.01, 0.9)
_MIN_VARIANCE = 1e-6
_MIN_EIGENVALUE = 0.05
_MAX_AGE_YEARS = 50


def _has_score_in(dataset: Dataset) -> Column:
    return expr(f"dataset = '{dataset.name}' AND score IS NOT NULL")


def gather_evidence(sources: Sources) -> DataFrame:
    """Return each hospital's components with case counts (``_cases``) and end dates (``_day``).

    Infections use an effective case count: the expected infections that would give a single ratio
    the same precision as the hospital's mean ratio.
    """
    end_day = unix_date(parse_date("end_date"))
    extra_aggs = [
        avg(when(_has_score_in(READMISSION), number("denominator"))).alias(
            "read_n_cases"
        )
    ]
    for name, dataset in _COMPONENT_DATASETS.items():
        extra_aggs.append(
            F.max(when(_has_score_in(dataset), end_day)).alias(f"{name}_day")
        )
    joined_df = join_facility_tables(
        deduplicate_roster(sources[ROSTER]),
        pivot_facility_measures(sources, NUMERIC_MEASURE_FIELDS, extras=extra_aggs),
        pivot_infection_details(sources[INFECTION], "expected"),
    )
    inverse_counts = " + ".join(
        f"nvl2({ratio}, try_divide(1, expected_{kind}), 0)"
        for ratio, kind in zip(RATIO_COLUMNS, INFECTION_KINDS)
    )
    metrics = derive_metrics(joined_df).selectExpr(
        "*",
        "completed_surveys AS exp_n_cases",
        f"try_divide(pow(hai_sir_count, 2), {inverse_counts}) AS hai_n_cases",
    )
    evidence_columns = [
        f"{name}{suffix}" for name in COMPONENTS for suffix in ("", "_cases", "_day")
    ]
    return score_hospitals(
        metrics, ["facility_id", "quality", "quality_components", *evidence_columns]
    )


def _inverse_cases_sql(name: str) -> str:
    return f"if({name} IS NOT NULL AND {name}_cases > 0, 1 / {name}_cases, NULL)"


@dataclass(frozen=True)
class _ComponentStats:
    """Population parameters for one component, including latent variance and sampling noise."""

    name: str
    mean: float
    variance: float
    noise_per_case: float
    usual_inverse_cases: float
    usual_day: int | None

    @classmethod
    def fit(cls, name: str, mean: float, moments: Row) -> _ComponentStats:
        """Separate latent variance from noise by regressing squared deviations on 1 / cases."""
        mean_inverse_cases = moments.inverse_cases or 1.0
        total_var = max(moments.variance, _MIN_VARIANCE)
        noise_var = total_var * float(
            np.clip(
                (moments.slope or 0) * mean_inverse_cases / total_var,
                *_NOISE_SHARE_BOUNDS,
            )
        )
        return cls(
            name,
            mean,
            total_var - noise_var,
            noise_var / mean_inverse_cases,
            mean_inverse_cases,
            moments.day,
        )

    @property
    def years_old(self) -> str:
        years = f"({sql_double(self.usual_day)} - {self.name}_day) / 365.25D"
        return f"least(greatest({years}, 0), {_MAX_AGE_YEARS})"

    def with_reading(self, df: DataFrame, persistence: float) -> DataFrame:
        """Add the observation's age-adjusted ``deviation`` and ``precision``, both 0 if missing."""
        mean_inverse_cases = sql_double(self.usual_inverse_cases)
        sampling_var = f"{sql_double(self.noise_per_case)} * nvl({_inverse_cases_sql(self.name)}, {mean_inverse_cases})"
        drift_var = f"{sql_double(self.variance)} * (1 - kept * kept)"
        decay_df = df.selectExpr(
            "*", f"pow({sql_double(persistence)}, {self.years_old}) AS kept"
        )
        return decay_df.selectExpr(
            "* EXCEPT (kept)",
            f"nvl(({self.name} - {sql_double(self.mean)}) / kept, 0) AS deviation",
            f"nvl2({self.name}, kept * kept / ({drift_var} + {sampling_var}), 0) AS precision",
        )


def _fit_population(evidence: DataFrame) -> tuple[list[_ComponentStats], np.ndarray]:
    """Estimate the parameters and latent covariance matrix of the components that have data."""
    (all_means,) = evidence.selectExpr(
        *(f"avg({name})" for name in COMPONENTS)
    ).collect()
    means = {
        name: mean for name, mean in zip(COMPONENTS, all_means) if mean is not None
    }
    if not means:
        return [], np.empty((0, 0))
    moment_exprs = [
        f"""struct(var_pop({name}) AS variance,
                   avg({_inverse_cases_sql(name)}) AS inverse_cases,
                   regr_slope(pow({name} - {sql_double(mean)}, 2),
                              {_inverse_cases_sql(name)}) AS slope,
                   mode({name}_day, true) AS day) AS {name}"""
        for name, mean in means.items()
    ]
    covariances_sql = ", ".join(
        f"coalesce(covar_pop({a}, {b}), 0)" for a, b in combinations(means, 2)
    )
    (moments,) = evidence.selectExpr(
        *moment_exprs, f"array({covariances_sql}) AS shared"
    ).collect()
    components = [
        _ComponentStats.fit(name, mean, moments[name]) for name, mean in means.items()
    ]

    # Pairwise estimates use different hospital subsets, so the matrix may not be positive definite.
    stddevs = np.sqrt([component.variance for component in components])
    covariance = np.diag(stddevs**2)
    covariance[np.triu_indices(len(components), 1)] = moments.shared
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(stddevs, stddevs), UPLO="U"
    )
    correlation = (
        eigenvectors * np.maximum(eigenvalues, _MIN_EIGENVALUE)
    ) @ eigenvectors.T
    scale = stddevs / np.sqrt(np.diag(correlation))
    return components, correlation * np.outer(scale, scale)


def _with_posterior(
    evidence: DataFrame,
    components: list[_ComponentStats],
    covariance: np.ndarray,
    persistence: float,
) -> DataFrame:
    """Add posterior ``adjusted_quality`` and ``variance`` via one Kalman update per observation."""
    indices = range(len(components))
    pairs = list(combinations_with_replacement(indices, 2))

    def cov(i: int, j: int) -> str:
        return f"cov_{min(i, j)}_{max(i, j)}"

    state_df = evidence.selectExpr(
        "*",
        *(f"0D AS mean_{i}" for i in indices),
        *(f"{sql_double(covariance[i, j])} AS {cov(i, j)}" for i, j in pairs),
    )
    for k, component in enumerate(components):
        gain = f"precision / (1 + precision * {cov(k, k)}) AS gain"
        observed_df = component.with_reading(state_df, persistence)
        state_df = observed_df.selectExpr(
            "*", gain, f"deviation - mean_{k} AS surprise"
        ).selectExpr(
            *evidence.columns,
            *(f"mean_{i} + gain * {cov(i, k)} * surprise AS mean_{i}" for i in indices),
            *(
                f"{cov(i, j)} - gain * {cov(i, k)} * {cov(k, j)} AS {cov(i, j)}"
                for i, j in pairs
            ),
        )
    total_mean = " + ".join(
        f"{sql_double(components[i].mean)} + mean_{i}" for i in indices
    )
    total_variance = " + ".join(cov(i, j) for i in indices for j in indices)
    return state_df.selectExpr(
        *evidence.columns,
        f"try_divide({total_mean or 0}, {len(components)}) AS adjusted_quality",
        f"try_divide({total_variance or 0}, {len(components) ** 2}) AS variance",
    )


def adjust_for_reliability(
    evidence: DataFrame, confidence: float = 0.95, persistence: float = 0.8
) -> DataFrame:
    """Compute the posterior of each hospital's mean over all components from staged evidence.

    ``reliability`` is the fraction of prior variance explained by a hospital's observations.

    Args:
        confidence: the probability that true quality lies within the credible interval.
        persistence: the one-year autocorrelation of a latent component.
    """
    components, covariance = _fit_population(evidence)
    prior_variance = sql_double(covariance.mean() if components else None)
    stale_flags = [
        f"bigint({c.name} IS NOT NULL AND {c.years_old} > 0)" for c in components
    ]
    margin = (
        f"{sql_double(NormalDist().inv_cdf((1 + confidence) / 2))} * sqrt(variance)"
    )
    return _with_posterior(evidence, components, covariance, persistence).selectExpr(
        "facility_id",
        "quality",
        "quality_components",
        f"{' + '.join(stale_flags) or '0L'} AS stale_components",
        "adjusted_quality",
        "sqrt(variance) AS standard_error",
        f"adjusted_quality - {margin} AS lower_bound",
        f"adjusted_quality + {margin} AS upper_bound",
        f"greatest(1 - variance / {prior_variance}, 0) AS reliability",
    )


@query
def reliability_adjusted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's reliability-adjusted quality and 95% credible interval."""
    return adjust_for_reliability(gather_evidence(read_sources(spark, data_dir)))
