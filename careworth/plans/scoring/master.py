"""Build the master table: every hospital's quality, value score and review flag.

Scoring needs two global aggregations: the min/max bounds that scale readmissions and infections,
and the low-value cutoff. The joined metrics are therefore staged once, the bounds are observed in
the same pass, and downstream steps read the staged rows instead of rescanning the sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from careworth.catalog import query
from careworth.functions.geography import region_of
from careworth.functions.literals import sql_double, sql_text
from careworth.functions.numeric import (
    count_non_null,
    safe_divide,
    row_mean,
    scale_inverted,
    scale_to_percent,
)
from careworth.operators.joins import lookup_join
from careworth.operators.quantiles import exact_quantiles, quantiles_by_group
from careworth.operators.staging import stage_with_metrics
from careworth.plans.scoring.measures import (
    MEASURE_FIELDS,
    NUMERIC_MEASURE_FIELDS,
    pivot_facility_measures,
    with_experience_star,
    with_infection_average,
)
from careworth.plans.scoring.roster import DESCRIPTIVE_COLUMNS, deduplicate_roster
from careworth.rules import (
    COMPONENTS,
    DEFAULT_RULES,
    HIGH_SPEND,
    NOT_FLAGGED,
    MAX_STAR_RATING,
    ScoringRules,
)
from careworth.sources.datasets import ROSTER
from careworth.sources.tables import Sources, read_sources

MASTER_COLUMNS = (
    "facility_id",
    *DESCRIPTIVE_COLUMNS,
    "mspb",
    "experience_star",
    "completed_surveys",
    "recommend_star",
    "readmission_rate",
    "readmission_vs_national",
    "hai_sir_avg",
    "hai_sir_count",
    "region",
    "size_proxy",
    *COMPONENTS,
    "quality",
    "quality_components",
    "value_score",
    "focus_flag",
)
# Master columns plus the roster's ``row_no``, for outputs that preserve roster order.
ORDERED_MASTER_COLUMNS = ("row_no", *MASTER_COLUMNS)

# SQL predicates on a master row.
IS_LISTED = "row_no IS NOT NULL"
IS_SCORED = "value_score IS NOT NULL"
IS_FLAGGED = f"focus_flag <> {sql_text(NOT_FLAGGED)}"

SCALING_BOUNDS = {
    "min_readmission": "min(readmission_rate)",
    "max_readmission": "max(readmission_rate)",
    "min_hai_sir": "min(hai_sir_avg)",
    "max_hai_sir": "max(hai_sir_avg)",
}
SCORE_INPUTS = ("mspb", "experience_star", "readmission_rate", "hai_sir_avg")


def join_facility_tables(
    hospitals: DataFrame, *tables: DataFrame, how: str = "left"
) -> DataFrame:
    """Join hospitals to tables with one row per facility, leaving nulls where there is no match.

    All inputs are already aggregated by ``facility_id``, so a left sort-merge join adds no shuffle.
    """
    for table in tables:
        hospitals = hospitals.join(table.hint("merge"), "facility_id", how)
    return hospitals


def join_measure_values(
    hospitals: DataFrame,
    sources: Sources,
    id_width: int | None = None,
    unlisted: bool = False,
) -> DataFrame:
    """Join all ``MEASURE_FIELDS`` to hospitals; ``unlisted`` adds non-roster facilities with measures.

    String fields are aggregated separately because they would turn the numeric hash aggregate into
    a sort aggregate. Spark eliminates that second join when its column is unused. It cannot
    eliminate the full outer joins used for ``unlisted``, so in that case a dataset's numeric and
    string fields are aggregated together and each dataset is scanned once.
    """
    sort_agg_fields = [
        name for name in MEASURE_FIELDS if name not in NUMERIC_MEASURE_FIELDS
    ]
    if unlisted:
        text_datasets = {MEASURE_FIELDS[name].dataset for name in sort_agg_fields}
        sort_agg_fields = [
            name
            for name, field in MEASURE_FIELDS.items()
            if field.dataset in text_datasets
        ]
    hash_agg_fields = [name for name in MEASURE_FIELDS if name not in sort_agg_fields]
    tables = [
        pivot_facility_measures(sources, names, id_width)
        for names in (hash_agg_fields, sort_agg_fields)
    ]
    if unlisted:
        return join_facility_tables(
            hospitals, join_facility_tables(*tables, how="full"), how="full"
        )
    return join_facility_tables(hospitals, *tables)


def derive_metrics(measures: DataFrame) -> DataFrame:
    """Add row-level derived columns: experience and infection metrics, region and size proxy."""
    return with_infection_average(with_experience_star(measures)).withColumns(
        {"region": region_of("state"), "size_proxy": F.expr("hospital_type")}
    )


def build_hospital_metrics(
    sources: Sources, id_width: int | None = None, unlisted: bool = False
) -> DataFrame:
    """Return every roster hospital with its unscaled metrics. ``id_width`` zero-pads the IDs.

    ``unlisted`` adds facilities found only in the measure files; ``IS_LISTED`` is false for them.
    """
    hospitals = deduplicate_roster(sources[ROSTER], id_width)
    return derive_metrics(join_measure_values(hospitals, sources, id_width, unlisted))


def is_high_spend(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return a predicate for poor experience with high spending; false if either value is null."""
    star_limit = sql_double(rules.star_limit)
    spend_limit = sql_double(rules.spend_limit)
    return F.expr(f"(experience_star <= {star_limit} AND mspb > {spend_limit}) IS TRUE")


def focus_flag(
    rules: ScoringRules = DEFAULT_RULES,
    value: str = "value_score",
    cutoff: str = "value_cutoff",
) -> Column:
    """Return the flag for the first rule that a hospital matches."""
    return (
        when(is_high_spend(rules), HIGH_SPEND)
        .when(F.expr(f"{value} <= {cutoff}"), rules.low_value_flag)
        .otherwise(NOT_FLAGGED)
    )


def _prune_columns(metrics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select scoring inputs and requested columns; Spark cannot prune through a checkpoint."""
    required_columns = {*SCORE_INPUTS, *columns}
    return metrics.selectExpr(
        *(name for name in metrics.columns if name in required_columns)
    )


def _with_scores(metrics: DataFrame, rules: ScoringRules) -> DataFrame:
    """Add component, quality and value scores. Requires the ``SCALING_BOUNDS`` columns."""
    component_exprs = {
        "exp_n": scale_to_percent("experience_star", MAX_STAR_RATING),
        "read_n": scale_inverted(
            "readmission_rate", "min_readmission", "max_readmission"
        ),
        "hai_n": scale_inverted("hai_sir_avg", "min_hai_sir", "max_hai_sir"),
    }
    quality_exprs = {
        "quality": row_mean(COMPONENTS, rules.weights),
        "quality_components": count_non_null(COMPONENTS),
    }
    scaled = metrics.withColumns(component_exprs).withColumns(quality_exprs)
    return scaled.withColumn("value_score", safe_divide("quality", "mspb"))


def score_hospitals(
    metrics: DataFrame,
    columns: Sequence[str] = ORDERED_MASTER_COLUMNS,
    rules: ScoringRules = DEFAULT_RULES,
    is_staged: bool = False,
) -> DataFrame:
    """Score and flag hospitals relative to each other and return the requested columns.

    In addition to ``metrics`` and master columns, ``columns`` may include ``value_cutoff`` and the
    ``SCALING_BOUNDS``. Only the required source columns are read, and the cutoff is computed only
    if it or the flag is requested. Set ``is_staged`` to avoid materializing staged metrics again.
    """
    agg_exprs = {
        name: F.expr(sql)
        for name, sql in {"size": "count(*)", **SCALING_BOUNDS}.items()
    }
    staged = _prune_columns(metrics, columns)
    if is_staged:
        (stats,) = staged.agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        ).collect()
    else:
        staged, stats = stage_with_metrics(staged, **agg_exprs)
    bound_exprs = [f"{sql_double(stats[name])} AS {name}" for name in SCALING_BOUNDS]
    master = _with_scores(staged.selectExpr("*", *bound_exprs), rules)
    if {"focus_flag", "value_cutoff"} & set(columns):
        (cutoff,) = exact_quantiles(
            master, [("value_score", rules.bottom_share)], stats["size"]
        )
        master = master.selectExpr("*", f"{sql_double(cutoff)} AS value_cutoff")
        master = master.withColumn("focus_flag", focus_flag(rules))
    return master.selectExpr(*columns)


def score_within_groups(
    staged: DataFrame, group_key: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score each hospital within its peer group and add the group's ``value_cutoff``.

    ``staged`` is read three times and must have ``group_key``, ``facility_id`` and ``SCORE_INPUTS``.
    """
    bounds = staged.groupBy(group_key).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in SCALING_BOUNDS.items())
    )
    scored = _with_scores(
        lookup_join(staged, bounds, [group_key], spread_by="facility_id"), rules
    )
    cutoffs = quantiles_by_group(
        scored, [group_key], "value_score", {"value_cutoff": rules.bottom_share}
    )
    return lookup_join(scored, cutoffs, [group_key], "left", spread_by="facility_id")


def load_master(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Score the source tables in ``data_dir`` and return the requested master columns."""
    return score_hospitals(
        build_hospital_metrics(read_sources(spark, data_dir)), columns
    )


@query
def value_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital: roster details, metrics, quality, value score and review flag.

    Every other report is a view of this table.
    """
    return load_master(spark, data_dir, *MASTER_COLUMNS)
