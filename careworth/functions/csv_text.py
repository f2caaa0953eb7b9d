"""Parse CSV text stored in a column.

``from_csv`` parses a single record with a known schema and does not expose its field count, so it
cannot split a file into records or detect extra fields. The patterns use possessive quantifiers
to keep matching linear and avoid JVM stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from careworth.functions.literals import sql_text

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_IN_FILE_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_IN_RECORD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,]*+"

_RECORD_PATTERN = sql_text(
    rf"\G(?:\A\ufeff)?+(?:\r?+\n)*+(?!\z)({_FIELD_IN_FILE_PATTERN}(?:,{_FIELD_IN_FILE_PATTERN})*+)"
)
_FIELD_PATTERN = sql_text(rf"({_FIELD_IN_RECORD_PATTERN}),")
_QUOTED_PREFIX_PATTERN = sql_text(r'(?s)\A"((?:[^"]++|"")*+)"?(.*)')
# Skips plain text, closed quoted fields and quotes inside a field; any remaining quote is unclosed.
_UNCLOSED_QUOTE_PATTERN = sql_text(
    rf'\A(?:[^"]++|(?<![^,]){_QUOTED_PATTERN}|(?<=[^,])")*+"'
)


def _split_fields_sql(record: str) -> str:
    return f"""if(contains({record}, '"'),
                  regexp_extract_all({record} || ',', {_FIELD_PATTERN}),
                  split({record}, ','))"""


def _unquote_sql(field: str) -> str:
    """Build SQL to unquote a field, preserving any malformed text after the closing quote."""
    quoted_text, suffix = (
        f"regexp_extract({field}, {_QUOTED_PREFIX_PATTERN}, {group})"
        for group in (1, 2)
    )
    return f"""CASE WHEN NOT startswith({field}, '"') THEN {field}
                    WHEN octet_length({field}) = octet_length(replace({field}, '"')) + 2
                    THEN replace({field}, '"')
                    ELSE replace({quoted_text}, '""', '"') || {suffix} END"""


def csv_records(content: str) -> Column:
    """Split file content into records, header first, skipping empty lines and a byte order mark."""
    return expr(f"regexp_extract_all({content}, {_RECORD_PATTERN})")


def csv_fields(record: str) -> Column:
    """Split a record into fields, keeping quotes so callers unquote only the fields they need."""
    return expr(_split_fields_sql(record))


def csv_value_at(fields: str, index: int) -> Column:
    """Return the unquoted field at a zero-based index, or null if it is empty or missing."""
    field = f"get({fields}, {index})"
    return expr(f"""if({field} IN ('', '""'), NULL, {_unquote_sql(field)})""")


def csv_values_at(fields: str, indices: str) -> Column:
    """Return the unquoted fields at an array of zero-based indices; missing fields are null."""
    selected_fields = f"transform({indices}, place -> get({fields}, place))"
    return expr(f"transform({selected_fields}, field -> {_unquote_sql('field')})")


def csv_values(record: str) -> Column:
    """Split a record into unquoted fields."""
    return expr(
        f"transform({_split_fields_sql(record)}, field -> {_unquote_sql('field')})"
    )


def csv_count_wide_records(records: str, max_fields: str) -> Column:
    """Count the records with more than ``max_fields`` fields."""
    return expr(
        f"array_size(filter({records}, one -> array_size({_split_fields_sql('one')}) > {max_fields}))"
    )


def csv_ends_inside_quotes(line: str, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field.

    ``starts_inside`` is true if the line continues a quoted field and false if it starts a record.
    """
    prefixed_line = f"""('"' || {line})""" if starts_inside else line
    return expr(
        f"""if(contains({line}, '"'), {prefixed_line} RLIKE {_UNCLOSED_QUOTE_PATTERN}, {starts_inside})"""
    )
