"""Force small test tables through the code paths used for large tables."""

from contextlib import contextmanager

import pytest

from careworth.operators import components, dominance, joins, quantiles
from careworth.session import settings_applied


@contextmanager
def shrunken_limits(spark):
    """Disable automatic broadcast joins and partition coalescing, and lower per-task limits."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, settings_applied(spark, conf_overrides):
        patch.setattr(quantiles, "SORT_LIMIT", 10)
        patch.setattr(joins, "ROWS_PER_SALT", 20)
        patch.setattr(components, "EDGES_PER_TASK", 20)
        patch.setattr(dominance, "POINTS_PER_TILE", 40)
        yield
