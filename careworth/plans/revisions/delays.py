"""Revision arrival latency, used to decide how soon after a release to rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from careworth.catalog import query
from careworth.operators.quantiles import quantiles_by_group
from careworth.operators.staging import stage
from careworth.plans.revisions.feeds import valid_measure_revisions
from careworth.sources.tables import read_table

_RELEASE_KEY = ["dataset", "published_quarter"]
_DELAY_PERCENTILES = {
    "median_hours": 0.5,
    "p90_hours": 0.9,
    "p99_hours": 0.99,
    "max_hours": 1,
}


def profile_delays(feed: DataFrame) -> DataFrame:
    """Compute exact percentiles of whole hours from publication to arrival, excluding replays."""
    delays = valid_measure_revisions(feed).selectExpr(
        "revision_id",
        "dataset",
        "trunc(date(published_at), 'quarter') AS published_quarter",
        "(received_at - published_at) div INTERVAL 1 HOUR AS hours",
    )
    delays = stage(delays.distinct().drop("revision_id"))
    revision_counts = delays.groupBy(*_RELEASE_KEY).agg(count("*").alias("revisions"))
    return revision_counts.join(
        quantiles_by_group(delays, _RELEASE_KEY, "hours", _DELAY_PERCENTILES),
        _RELEASE_KEY,
    )


@query
def revision_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dataset and quarter with its revision count and delay percentiles."""
    return profile_delays(read_table(spark, data_dir, "measure_revisions"))
