"""Definitions of the five published datasets: columns, CSV headers and scored measures."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# The publisher's IDs for the measures used in scoring.
SPENDING_RATIO_ID = "MSPB-1"
OVERALL_STAR_ID = "H_HSP_RATING_STAR_RATING"
RECOMMEND_STAR_ID = "H_RECMND_STAR_RATING"
READMISSION_RATE_ID = "Hybrid_HWR"
INFECTION_KINDS = range(1, 7)
INFECTION_RATIO_IDS = tuple(
    f"HAI_{infection_type}_SIR" for infection_type in INFECTION_KINDS
)
# Measure ID templates for the five values published for each infection type.
INFECTION_DETAILS = {
    "ratio": "HAI_{kind}_SIR",
    "observed": "HAI_{kind}_NUMERATOR",
    "expected": "HAI_{kind}_EXPECTED",
    "lower_limit": "HAI_{kind}_LOWER",
    "upper_limit": "HAI_{kind}_UPPER",
}

KEY_HEADER = "Facility ID"
# Prefix that DataFrame libraries assign to columns with no header.
UNNAMED_HEADER_PREFIX = "Unnamed"


@dataclass(frozen=True, eq=False)
class Dataset:
    """Metadata for one published source file.

    Attributes:
        name: the dataset name used in feeds and deliveries.
        table: the Parquet table holding its raw values, with a ``row_no`` for file order.
        file_name: the file name of the publisher's download.
        headers: mapping of column name to CSV header, in published order.
        optional: columns that may be missing from a file.
        value_column: the column holding each row's measure value.
        measures: the measure IDs used in scoring.
        trims_measure_id: whether to trim whitespace from measure IDs before matching.
        repairs_key_header: whether to treat an unnamed first column as the facility ID.
    """

    name: str
    table: str
    file_name: str
    headers: Mapping[str, str]
    optional: tuple[str, ...]
    value_column: str = "score"
    measures: tuple[str, ...] = ()
    trims_measure_id: bool = False
    repairs_key_header: bool = False

    @property
    def required_headers(self) -> list[str]:
        return sorted(
            header for name, header in self.headers.items() if name not in self.optional
        )

    @property
    def implied_measure(self) -> str | None:
        """The default measure ID for files without a measure column, or None if it is required."""
        return self.measures[0] if "measure_id" in self.optional else None


_KEY_HEADERS = {"facility_id": KEY_HEADER}
_MEASURE_HEADERS = {**_KEY_HEADERS, "measure_id": "Measure ID", "score": "Score"}
_PERIOD_HEADERS = {
    "footnote": "Footnote",
    "start_date": "Start Date",
    "end_date": "End Date",
}

ROSTER = Dataset(
    name="roster",
    table="hospital_roster",
    file_name="Hospital_General_Information.csv",
    headers={
        **_KEY_HEADERS,
        "facility_name": "Facility Name",
        "address": "Address",
        "city": "City/Town",
        "state": "State",
        "zip_code": "ZIP Code",
        "county": "County/Parish",
        "phone": "Phone",
        "hospital_type": "Hospital Type",
        "ownership": "Hospital Ownership",
        "emergency_services": "Emergency Services",
        "overall_rating": "Hospital overall rating",
    },
    optional=("phone",),
    value_column="overall_rating",
)
SPENDING = Dataset(
    name="spending",
    table="spending_measures",
    file_name="Medicare_Hospital_Spending_Per_Patient-Hospital.csv",
    headers={**_MEASURE_HEADERS, **_PERIOD_HEADERS},
    optional=("measure_id", "footnote", "start_date", "end_date"),
    measures=(SPENDING_RATIO_ID,),
    trims_measure_id=True,
    repairs_key_header=True,
)
SURVEY = Dataset(
    name="survey",
    table="survey_measures",
    file_name="HCAHPS-Hospital.csv",
    headers={
        **_KEY_HEADERS,
        "measure_id": "HCAHPS Measure ID",
        "question": "Question",
        "star_rating": "Patient Survey Star Rating",
        "answer_percent": "Answer Percent",
        "completed_surveys": "Number of Completed Surveys",
        **_PERIOD_HEADERS,
    },
    optional=("question", "answer_percent", "footnote"),
    value_column="star_rating",
    measures=(OVERALL_STAR_ID, RECOMMEND_STAR_ID),
)
READMISSION = Dataset(
    name="readmission",
    table="readmission_measures",
    file_name="Unplanned_Hospital_Visits-Hospital.csv",
    headers={
        **_MEASURE_HEADERS,
        "compared_to_national": "Compared to National",
        "denominator": "Denominator",
        **_PERIOD_HEADERS,
    },
    optional=("denominator", "footnote"),
    measures=(READMISSION_RATE_ID,),
    trims_measure_id=True,
)
INFECTION = Dataset(
    name="infection",
    table="infection_measures",
    file_name="Healthcare_Associated_Infections-Hospital.csv",
    headers={**_MEASURE_HEADERS, **_PERIOD_HEADERS},
    optional=("footnote",),
    measures=INFECTION_RATIO_IDS,
)

MEASURE_DATASETS = (SPENDING, SURVEY, READMISSION, INFECTION)
DATASETS = (ROSTER, *MEASURE_DATASETS)
