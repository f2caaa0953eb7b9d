"""Column names used in the published CSV and JSON outputs."""

from __future__ import annotations

from collections.abc import Iterable

from careworth.sources.datasets import ROSTER

# Maps column names to published headers. Roster columns keep their source headers.
_HEADERS = {
    **ROSTER.headers,
    "mspb": "MSPB",
    "experience_star": "Experience_Star",
    "completed_surveys": "Completed_Surveys",
    "recommend_star": "Recommend_Star",
    "readmission_rate": "Readmission_Rate",
    "readmission_vs_national": "Readmission_vs_National",
    "hai_sir_avg": "HAI_SIR_Avg",
    "hai_sir_count": "HAI_SIR_Count",
    "region": "Region",
    "size_proxy": "Size_Proxy",
    "exp_n": "Exp_n",
    "read_n": "Read_n",
    "hai_n": "HAI_n",
    "quality": "Quality",
    "quality_components": "Quality_Components",
    "value_score": "Value_Score",
    "focus_flag": "Focus_Flag",
    "hospitals": "Hospitals",
    "avg_experience": "Avg_Experience",
    "avg_readmission": "Avg_Readmission",
    "avg_hai_sir": "Avg_HAI_SIR",
    "avg_mspb": "Avg_MSPB",
    "avg_quality": "Avg_Quality",
    "avg_value": "Avg_Value",
}


def get_published_headers(columns: Iterable[str]) -> dict[str, str]:
    """Map each column to its published header, preserving order."""
    return {name: _HEADERS[name] for name in columns}
