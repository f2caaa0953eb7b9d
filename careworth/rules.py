"""Weights and thresholds for the value score and review flags."""

from __future__ import annotations

from dataclasses import dataclass

# Review flag labels used in published output.
HIGH_SPEND = "High spend / low experience"
LOW_VALUE_TEMPLATE = "Low value (bottom {percent:g}%)"
NOT_FLAGGED = "Ok / review later"

MAX_STAR_RATING = 5.0
COMPONENTS = ("exp_n", "read_n", "hai_n")
# Columns that reports can be filtered by.
FACETS = ("state", "ownership", "hospital_type")

# Differences smaller than this are treated as floating-point noise.
FLOAT_TOLERANCE = 1e-9
# Decimal places used for sorting published lists, comparing peers and displaying values.
ORDERING_DECIMALS = 9
COMPARISON_DECIMALS = 6
PUBLISHED_DECIMALS = 3


@dataclass(frozen=True)
class ScoringRules:
    """Weights and thresholds for a build. The defaults reproduce the published scores.

    Attributes:
        weights: weights of experience, readmission and infections in the quality score.
        star_limit: an experience star rating at or below this threshold is poor.
        spend_limit: a spending ratio strictly above this threshold is high.
        bottom_share: the fraction of scored hospitals classified as low value.
    """

    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    star_limit: float = 2.0
    spend_limit: float = 1.10
    bottom_share: float = 0.20

    def __post_init__(self) -> None:
        if (
            len(self.weights) != len(COMPONENTS)
            or min(self.weights) < 0
            or not any(self.weights)
        ):
            raise ValueError(
                "weights must be three numbers, none negative and not all zero"
            )
        if not 0 <= self.bottom_share <= 1:
            raise ValueError("bottom_share must lie between 0 and 1")

    @property
    def low_value_flag(self) -> str:
        return LOW_VALUE_TEMPLATE.format(percent=self.bottom_share * 100)


DEFAULT_RULES = ScoringRules()
LOW_VALUE = DEFAULT_RULES.low_value_flag
