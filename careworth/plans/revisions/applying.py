"""Apply revisions to the roster, measure rows or aggregated measure values."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careworth.functions.literals import sql_text
from careworth.operators.joins import lookup_join
from careworth.plans.revisions.feeds import VERSION_COLUMNS
from careworth.plans.scoring.measures import MEASURE_FIELDS
from careworth.plans.scoring.roster import DESCRIPTIVE_COLUMNS

MEASURE_KEY = ("dataset", "facility_id", "measure_id")
MEASURE_VALUES = ("score", "completed_surveys", "compared_to_national")

# SQL predicate on the output of ``apply_roster_revisions``.
IS_OPEN = "outcome <> 'closed'"


def apply_roster_revisions(
    hospitals: DataFrame, winners: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Merge the latest revisions (``winners``) into the roster, retaining closed hospitals.

    ``outcome`` is ``kept``, ``updated``, ``inserted`` or ``closed``. An upsert replaces the whole
    row, nulls included. ``row_no`` is null for an inserted hospital.

    ``passthrough_cols`` names extra columns to select from either side. A row with neither a
    ``row_no`` nor a ``change_type`` only supplies those columns; it does not add or change a hospital.
    """
    outcome = """CASE WHEN change_type IS NULL THEN 'kept'
                      WHEN change_type = 'delete' THEN 'closed'
                      WHEN row_no IS NULL THEN 'inserted'
                      ELSE 'updated' END AS outcome"""
    merged_cols = [
        f"nvl2(change_type, new.{name}, old.{name}) AS {name}"
        for name in DESCRIPTIVE_COLUMNS
    ]
    return (
        hospitals.alias("old")
        .join(winners.alias("new"), "facility_id", "full")
        .filter("row_no IS NOT NULL OR change_type = 'upsert'")
        .selectExpr(
            "row_no",
            "facility_id",
            *merged_cols,
            outcome,
            "revision_id",
            *passthrough_cols,
        )
    )


def revise_measure_rows(file_rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Union the latest revisions (``winners``) with the file rows whose keys have no revision."""
    revised_keys = winners.select(*MEASURE_KEY)
    unrevised = lookup_join(
        file_rows, revised_keys, MEASURE_KEY, "left_anti", spread_by="row_no"
    )

    def select_with_origin(
        df: DataFrame, origin: str, origin_id_col: str, measure_id_col: str
    ) -> DataFrame:
        return df.selectExpr(
            "dataset",
            f"'{origin}' AS origin",
            f"{origin_id_col} AS origin_id",
            "facility_id",
            f"{measure_id_col} AS measure_id",
            *MEASURE_VALUES,
        )

    return select_with_origin(unrevised, "file", "row_no", "raw_measure_id").union(
        select_with_origin(winners, "revision", "revision_id", "measure_id")
    )


def get_latest_measure_values(
    revisions: DataFrame,
    group_cols: Sequence[str] = ("facility_id",),
    names: Collection[str] = MEASURE_FIELDS,
) -> DataFrame:
    """Return a ``revised`` struct of the latest measure values for each facility with a revision.

    A field that was never revised is null; one revised to a missing number has a null ``value``.
    The latest revision replaces all rows of its measure, so its value can be used directly without
    joining the source rows to the feed. ``revisions`` may be a streaming DataFrame.
    """
    latest_exprs = [
        f"""max_by(named_struct('value', {field.cell}), struct({", ".join(VERSION_COLUMNS)}))
            FILTER (WHERE dataset = '{field.dataset.name}'
                      AND measure_id = {sql_text(field.measure)}) AS {name}"""
        for name, field in MEASURE_FIELDS.items()
        if name in names
    ]
    return revisions.groupBy(*group_cols).agg(
        expr(f"struct({', '.join(latest_exprs)}) AS revised")
    )


def with_revised_measures(df: DataFrame) -> DataFrame:
    """Apply revised measure values to rows already joined to ``get_latest_measure_values``."""
    names = df.schema["revised"].dataType.names
    return df.withColumns(
        {
            name: expr(f"nvl2(revised.{name}, revised.{name}.value, {name})")
            for name in names
        }
    )
