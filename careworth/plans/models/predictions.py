"""Predict ratings for unrated hospitals and flag risk for unscored hospitals.

Both models are linear, are fitted by MLlib on all training rows, and are applied as one column
expression. Every fifth roster row is held out for evaluation.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careworth.catalog import query
from careworth.functions.geography import REGION_STATES
from careworth.functions.literals import sql_double
from careworth.operators.ordering import RunningAggregate, with_running_aggregates
from careworth.plans.scoring.master import IS_FLAGGED, IS_SCORED, load_master
from careworth.rules import COMPONENTS, DEFAULT_RULES
from careworth.session import new_scratch_path
from careworth.sources.sinks import overwrite_table

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5
_MIDDLE_RATING = 3.0
# Round coefficients so that predictions do not depend on task completion order.
_COEFFICIENT_DECIMALS = 6

# Features are never null, and are clamped where an outlier could distort the fit.
_QUALITY_FEATURE = "greatest(least(quality / 100, 1), 0)"
_RATING_FEATURES = (
    _QUALITY_FEATURE,
    *(
        f"greatest(least(coalesce({name} - quality, 0) / 100, 1), -1)"
        for name in COMPONENTS
    ),
    *(f"{name} IS NULL" for name in COMPONENTS),
    "greatest(least(coalesce(recommend_star - experience_star, 0), 4), -4)",
    "if(mspb > 0, least(mspb, 2), 1)",
)
_RISK_FEATURES = (
    _QUALITY_FEATURE,
    f"(experience_star <= {DEFAULT_RULES.star_limit}) IS TRUE",
    *(f"region = '{region}'" for region in REGION_STATES),
)


@dataclass(frozen=True)
class PredictionResult:
    """Per-hospital predictions and a single row of test set metrics."""

    hospitals: DataFrame
    evaluation: DataFrame


def _split(master: DataFrame, label_sql: str, unlabelled_split: str) -> DataFrame:
    """Filter to hospitals with a quality score and add ``label`` and ``data_split``."""
    split_sql = f"""CASE WHEN label IS NULL THEN '{unlabelled_split}'
                     WHEN row_no % {HOLD_OUT_EVERY} = 0 THEN 'test'
                     ELSE 'train' END AS data_split"""
    labelled_df = master.filter("quality IS NOT NULL").selectExpr(
        "*", f"double({label_sql}) AS label"
    )
    return labelled_df.selectExpr("*", split_sql)


def _fit_linear(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
) -> str:
    """Fit the estimator and return its linear predictor as SQL."""
    feature_exprs = [f"double({feature})" for feature in features]
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    model = estimator.fit(train_df.select("label", vector.alias("features")))
    weights = [model.intercept, *model.coefficients.toArray()]
    return " + ".join(
        f"{sql_double(round(weight, _COEFFICIENT_DECIMALS))} * {expr}"
        for weight, expr in zip(weights, ["1", *feature_exprs])
    )


def area_under_curve(df: DataFrame, score_column: str, is_positive: str) -> DataFrame:
    """Return one row with the exact ROC AUC, counting ties as half; null if only one class."""
    score_counts = df.groupBy(score_column).agg(
        F.expr(f"count_if({is_positive}) AS positives"),
        F.expr(f"count_if(NOT {is_positive}) AS negatives"),
    )
    ranked_df = with_running_aggregates(
        score_counts, [], [score_column], outranked=RunningAggregate("sum", "negatives")
    )
    u_statistic_sql = "sum(positives * (outranked + negatives / 2))"
    return ranked_df.selectExpr(
        "coalesce(sum(positives + negatives), 0) AS test_rows",
        f"try_divide({u_statistic_sql}, double(sum(positives)) * sum(negatives)) AS area_under_curve",
    )


def predict_ratings(master: DataFrame) -> PredictionResult:
    """Predict the publisher's 1 to 5 star rating by ridge regression on the scored measures."""
    split_df = _split(
        master, "if(overall_rating BETWEEN 1 AND 5, overall_rating, NULL)", "unrated"
    )
    train_df = split_df.filter("data_split = 'train'")
    ((min_label, max_label),) = train_df.selectExpr(
        "min(label)", "max(label)"
    ).collect()
    if min_label == max_label:
        rating_sql = sql_double(min_label or _MIDDLE_RATING)
    else:
        ridge = LinearRegression(regParam=1e-3, solver="normal")
        rating_sql = (
            f"greatest(least({_fit_linear(ridge, train_df, _RATING_FEATURES)}, 5), 1)"
        )
    hospitals = split_df.selectExpr(
        "facility_id",
        "data_split",
        "label AS overall_rating",
        f"{rating_sql} AS predicted_rating",
    )
    evaluation = hospitals.filter("data_split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "sqrt(avg(pow(predicted_rating - overall_rating, 2))) AS rms_error",
    )
    return PredictionResult(hospitals, evaluation)


def predict_flags(master: DataFrame) -> PredictionResult:
    """Predict flag probability by logistic regression on features that exclude spending."""
    split_df = _split(master, f"if({IS_SCORED}, {IS_FLAGGED}, NULL)", "unscored")
    train_df = split_df.filter("data_split = 'train'")
    ((train_count, positive_rate),) = train_df.selectExpr(
        "count(*)", "coalesce(avg(label), 0)"
    ).collect()
    if positive_rate in (0, 1):
        risk_sql = sql_double(positive_rate)
    else:
        # This L2 penalty (a standard normal prior) keeps coefficients finite on separable classes.
        logistic = LogisticRegression(regParam=1 / train_count)
        risk_sql = (
            f"1 / (1 + exp(-({_fit_linear(logistic, train_df, _RISK_FEATURES)})))"
        )
    hospitals = split_df.selectExpr(
        "facility_id", "data_split", "label = 1 AS was_flagged", f"{risk_sql} AS risk"
    )
    test_df = hospitals.filter("data_split = 'test'")
    return PredictionResult(hospitals, area_under_curve(test_df, "risk", "was_flagged"))


def _record_evaluation(
    prediction: PredictionResult, output_dir: str | None
) -> DataFrame:
    """Write and log a model's evaluation metrics, and return its predictions."""
    path = f"{output_dir or new_scratch_path(prediction.hospitals.sparkSession, 'model')}/evaluation"
    (evaluation,) = overwrite_table(prediction.evaluation, path).collect()
    log.info("Held-out evaluation, stored at %s: %s", path, evaluation.asDict())
    return prediction.hospitals


@query
def overall_rating_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the predicted publisher rating for each hospital with a quality score.

    The test set RMSE is logged and written to ``evaluation``.
    """
    input_columns = (
        "overall_rating",
        "experience_star",
        "recommend_star",
        "mspb",
        *COMPONENTS,
    )
    master = load_master(
        spark, data_dir, "row_no", "facility_id", "quality", *input_columns
    )
    return _record_evaluation(predict_ratings(master), output_dir)


@query
def unscored_focus_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the flag probability for each hospital with a quality score, ignoring its spending.

    This ranks hospitals with no spending data, to which neither flag rule applies. The test set
    ROC AUC is logged and written to ``evaluation``.
    """
    input_columns = ("region", "experience_star", "value_score", "focus_flag")
    master = load_master(
        spark, data_dir, "row_no", "facility_id", "quality", *input_columns
    )
    return _record_evaluation(predict_flags(master), output_dir)
