"""DuckDB SQL reference implementations used to verify each query's results independently.

Each statement is stored next to its query as ``<name>.sql``. It can reference any other statement
by name as a table and call the cell macros defined below. Both are expanded here to produce a
single statement that depends only on the source tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_BLANK_MARKERS_SQL = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""
_MISSING_LABELS_SQL = (
    "('', 'Not Available', 'Not Applicable', 'N/A', 'NA', '-', 'nan', 'None')"
)
_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# A macro can call those listed after it. "@" is the placeholder for the column name argument.
_CELL_MACROS = {
    "clean_id": r"regexp_replace(cleaned(@), '\.0$', '')",
    "to_number": f"""CASE WHEN regexp_full_match(trimmed(@), '{_DECIMAL_PATTERN}')
        AND isfinite(try_cast(trimmed(@) AS DOUBLE)) THEN try_cast(trimmed(@) AS DOUBLE) END""",
    "cleaned": f"CASE WHEN @ NOT IN {_BLANK_MARKERS_SQL} AND trimmed(@) NOT IN {_MISSING_LABELS_SQL} THEN trimmed(@) END",
    "unblanked": f"CASE WHEN @ NOT IN {_BLANK_MARKERS_SQL} THEN @ END",
    "trimmed": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
}


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def duckdb_sql(name: str) -> str:
    """Return the SQL for the named statement, including all its dependencies."""
    return expand_sql(f"SELECT * FROM {name}")


def expand_sql(statement: str) -> str:
    """Prepend the statement's dependencies as CTEs and expand the cell macros."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if name in statement_files() and name not in dependencies:
                body = statement_files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    sql = f"WITH {ctes}\nSELECT * FROM ({statement})" if dependencies else statement
    for macro_name, body in _CELL_MACROS.items():
        sql = re.sub(
            rf"\b{macro_name}\((\w+)\)",
            body.replace("\\", r"\\").replace("@", r"\1"),
            sql,
        )
    return sql
