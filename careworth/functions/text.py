"""Clean and parse raw cell text: blanks, missing-value labels, provider IDs, numbers and dates.

These expressions run on every raw row, so they use a regex-free fast path where possible. They are
also kept short: the JVM does not JIT-compile generated methods over 8,000 bytes, and interpreted
code runs at a quarter of the speed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

from careworth.functions.literals import sql_text, sql_string_list

# Empty-cell markers written by spreadsheets and DataFrame libraries. Matched without trimming.
BLANK_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Labels the publisher uses for suppressed values. Matched after trimming.
MISSING_LABELS = (
    "",
    "Not Available",
    "Not Applicable",
    "N/A",
    "NA",
    "-",
    "nan",
    "None",
)

_BLANK_MARKERS_SQL = sql_string_list(BLANK_MARKERS)
_NULL_MARKERS_SQL = sql_string_list(dict.fromkeys(BLANK_MARKERS + MISSING_LABELS))

# With (?U), \s matches every character with the Unicode White_Space property.
_PADDED_PATTERN = sql_text(r"(?U)\A\s|\s\z")
_TRIM_PATTERN = sql_text(r"(?sU)(\S(?:.*\S)?)")
_STRIP_FLOAT_SUFFIX_PATTERN = sql_text(r"(?sU)\A\s*+(.*?)(?:\.0)?(?<!\s)\s*+\z")
_MISSING_LABEL_PATTERN = sql_text(
    rf"(?U)\A\s*+(?:{'|'.join(map(re.escape, MISSING_LABELS))})\s*+\z"
)
_NUMBER_PATTERN = sql_text(
    r"(?U)\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_SHORT_DECIMAL_PATTERN = sql_text(r"\A-?+[0-9]{1,18}+(?:\.[0-9]*+)?+\z")
_DIGITS_PATTERN = sql_text(r"\A[0-9]++\z")
_MONTH_FIRST_DATE_PATTERN = sql_text(r"([0-9]{2})([/-])([0-9]{2})\2([0-9]{4})")
_DATE_PATTERN = sql_text(
    r"(?U)\A\s*+(?!.*0000)(?:[0-9]{2}([/-])[0-9]{2}\1[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\s*+\z"
)


def _trim_sql(column: str) -> str:
    return f"regexp_extract({column}, {_TRIM_PATTERN})"


def _is_trimmed_sql(column: str) -> str:
    """Build SQL to check that the first and last characters are visible ASCII.

    Most cells pass this check, which is much cheaper than trimming.
    """
    last_byte = f"substring(binary({column}), -1)"
    return f"({column} >= '!' AND {column} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F')"


def trimmed(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return expr(f"if({_is_trimmed_sql(column)}, {column}, {_trim_sql(column)})")


def blank_to_null(column: str) -> Column:
    """Replace blank markers with null, leaving other text unchanged."""
    return expr(f"if({column} IN ({_BLANK_MARKERS_SQL}), NULL, {column})")


def cleaned(column: str) -> Column:
    """Trim the text, replacing blank markers and missing-value labels with null."""
    return expr(
        f"""CASE WHEN {column} IN ({_NULL_MARKERS_SQL}) THEN NULL
                 WHEN {_is_trimmed_sql(column)} THEN {column}
                 WHEN NOT {column} RLIKE {_MISSING_LABEL_PATTERN} THEN {_trim_sql(column)} END"""
    )


def classify_cell(column: str) -> Column:
    """Classify a cell by the cleaning it needs: ``blank``, ``label``, ``padded`` or ``plain``."""
    return expr(
        f"""CASE WHEN {column} IS NULL OR {column} IN ({_BLANK_MARKERS_SQL}) THEN 'blank'
                 WHEN {column} IN ({_NULL_MARKERS_SQL}) THEN 'label'
                 WHEN {_is_trimmed_sql(column)} OR NOT {column} RLIKE {_PADDED_PATTERN} THEN 'plain'
                 WHEN {column} RLIKE {_MISSING_LABEL_PATTERN} THEN 'label'
                 ELSE 'padded' END"""
    )


def clean_id(column: str) -> Column:
    """Clean a provider ID and strip the ``.0`` suffix that spreadsheets append."""
    return expr(f"""CASE WHEN {column} IN ({_NULL_MARKERS_SQL}) THEN NULL
                 WHEN {_is_trimmed_sql(column)} AND NOT endswith({column}, '.0') THEN {column}
                 WHEN NOT {column} RLIKE {_MISSING_LABEL_PATTERN}
                 THEN regexp_extract({column}, {_STRIP_FLOAT_SUFFIX_PATTERN}) END""")


def zero_pad_id(column: str, width: int) -> Column:
    """Left-pad an all-digit ID with zeros to ``width``. Other and longer IDs are unchanged."""
    needs_padding = f"length({column}) < {width:d} AND {column} RLIKE {_DIGITS_PATTERN}"
    return expr(f"if({needs_padding}, lpad({column}, {width:d}, '0'), {column})")


def number(column: str) -> Column:
    """Parse the cell as a finite double, returning null if it is invalid.

    A plain cast would accept ``1d``, ``0x1p3`` and ``NaN``. The first branch is a fast path for
    short decimals, which need no trimming and cannot overflow.
    """
    parsed = f"double({_trim_sql(column)})"
    return expr(
        f"""CASE WHEN {column} RLIKE {_SHORT_DECIMAL_PATTERN} THEN double({column})
                 WHEN {column} RLIKE {_NUMBER_PATTERN}
                 THEN if(abs({parsed}) < double('inf'), {parsed}, NULL) END"""
    )


def parse_date(column: str) -> Column:
    """Parse a date in MM/DD/YYYY, MM-DD-YYYY or YYYY-MM-DD format, returning null if invalid."""
    iso_date = (
        f"regexp_replace({_trim_sql(column)}, {_MONTH_FIRST_DATE_PATTERN}, '$4-$1-$3')"
    )
    return expr(
        f"if({column} RLIKE {_DATE_PATTERN}, try_cast({iso_date} AS DATE), NULL)"
    )
