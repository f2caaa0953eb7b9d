"""Nine synthetic hospitals with hand-computed scores and one or two data quality issues each."""

from __future__ import annotations

import csv
from pathlib import Path

from careworth.sources.datasets import DATASETS
from tests.tables import rows

OVERALL = "H_HSP_RATING_STAR_RATING"
RECOMMEND = "H_RECMND_STAR_RATING"

TABLES = {
    "hospital_roster": rows(
        "facility_id facility_name state",
        ("010001", "Alpha Medical", "AL"),
        ("100002", "Bay General", "FL"),
        (" 100003 ", "Cove Hospital", "FL"),
        ("380004", "Dune Medical", "OR"),
        ("380005", "Elm Access", "OR"),
        ("330006", "Fir Medical", "NY"),
        ("330007", "Glen General", "NY"),
        ("640008", "Harbor Clinic", "AS"),
        ("990009", "Isle Hospital", ""),
        ("100002", "Bay Duplicate", "TX"),
        ("N/A", "No Key", "TX"),
    ),
    "spending_measures": rows(
        "facility_id measure_id score start_date end_date",
        ("10001", "MSPB-1", "1.00", "N/A", "12/31/2024"),
        ("100002.0", "MSPB-1", "1.25", " 01-01-2024", "06/30/2024"),
        ("100003", "MSPB-1", "0.75", "01-01-2019", None),
        ("100003", "MSPB-1", "1.25", None, None),
        ("380004", " MSPB-1 ", "0.80", None, None),
        ("380004", "OTHER", "9.99", None, None),
        ("380005", "MSPB-1", "Not Available", None, None),
        ("330006", "MSPB-1", "1.10", None, None),
        ("330007", "MSPB-1", "0", None, None),
        ("990009", "MSPB-1", "1.00", None, None),
    ),
    "survey_measures": rows(
        "facility_id measure_id star_rating completed_surveys",
        ("010001", OVERALL, "4", "500"),
        ("010001", RECOMMEND, "5", "500"),
        ("100002", OVERALL, "2", "300"),
        ("100002", OVERALL, "5", "999"),
        ("100003", OVERALL, "Not Available", "Not Available"),
        ("100003", OVERALL, "5", "999"),
        ("100003", RECOMMEND, "3", "120"),
        ("380004", OVERALL, "5", "1,200"),
        ("380005", RECOMMEND, "4", "80"),
        ("330006", OVERALL, "1", "200"),
        ("330007", OVERALL, "3", "150"),
        ("990009", f" {OVERALL}", "1", "50"),
    ),
    "readmission_measures": rows(
        "facility_id measure_id score compared_to_national",
        ("010001", "Hybrid_HWR", "14", "Same"),
        ("100002", "Hybrid_HWR", "18", "Worse"),
        ("100003", "Hybrid_HWR", "15", "Not Available"),
        ("100003", "Hybrid_HWR", "17", " Same "),
        ("380004", "Hybrid_HWR", "12", "Better"),
        ("330006", "Hybrid_HWR", "20", "Worse"),
        ("990009", "Hybrid_HWR", "14", "Same"),
        ("777777", "Hybrid_HWR", "99", "Worse"),
    ),
    "infection_measures": rows(
        "facility_id measure_id score",
        ("010001", "HAI_1_SIR", "0.5"),
        ("100002", "HAI_1_SIR", "1.0"),
        ("100002", "HAI_1_SIR", "2.0"),
        ("100002", "HAI_2_SIR", "0.5"),
        ("100003", "HAI_1_SIR", "Not Available"),
        ("380004", "HAI_3_SIR", "0.0"),
        ("380004", "HAI_3_NUMERATOR", "7"),
        ("330006", "HAI_5_SIR", "2.0"),
    ),
}


def write_downloads(
    output_dir: Path, tables=TABLES, without: tuple[str, ...] = ()
) -> str:
    """Write the five source CSV files, omitting each ``dataset.column`` listed in ``without``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for dataset in DATASETS:
        headers = {
            c: h
            for c, h in dataset.headers.items()
            if f"{dataset.name}.{c}" not in without
        }
        if dataset.repairs_key_header:
            headers["facility_id"] = ""
        records = sorted(tables[dataset.table], key=lambda row: row.get("row_no", 0))
        with open(
            output_dir / dataset.file_name, "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.DictWriter(file, headers, extrasaction="ignore").writerows(
                [headers, *records]
            )
    return str(output_dir)
