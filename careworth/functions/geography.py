"""Map US state codes to regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_element_at

from careworth.functions.literals import sql_string_list
from careworth.functions.text import trimmed

# Postal abbreviations for the states in the four US census regions and for the territories.
REGION_STATES = {
    "Northeast": "CT ME MA NH RI VT NJ NY PA",
    "Midwest": "IL IN MI OH WI IA KS MN MO NE ND SD",
    "South": "DE FL GA MD NC SC VA DC WV AL KY MS TN AR LA OK TX",
    "West": "AZ CO ID MT NV NM UT WY AK CA HI OR WA",
    "Territory": "AS GU MP PR VI",
}
OTHER_REGION = "Other"

_REGION_BY_STATE = ", ".join(
    sql_string_list([state, region])
    for region, states in REGION_STATES.items()
    for state in states.split()
)


def region_of(state: str) -> Column:
    """Look up the region of a trimmed, case-sensitive state code; ``Other`` if unknown or null."""
    region = try_element_at(expr(f"map({_REGION_BY_STATE})"), trimmed(state))
    return coalesce(region, lit(OTHER_REGION))
