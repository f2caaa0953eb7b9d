"""Helpers for writing small Parquet test datasets. All hospitals and values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from careworth.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def rows(columns: str, *values: Sequence) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple of values per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def write_rows(path: Path, table: str, records: Iterable[Mapping]) -> None:
    """Write records to Parquet. The first column defaults to a 1-based index, the rest to null."""
    fields = [field.split() for field in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    numbered_rows = [
        {schema.names[0]: row_number, **row}
        for row_number, row in enumerate(records, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write in reverse order, since results must not depend on physical row order.
    pq.write_table(pa.Table.from_pylist(numbered_rows[::-1], schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to a data directory, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_tables(data_dir: str | Path) -> dict[str, list[dict]]:
    """Return the rows of every table in a data directory, keyed by table name."""
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
