"""Format Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable


def sql_text(value: str) -> str:
    """Return a quoted and escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    printable_chars = (c if c.isprintable() else f"\\U{ord(c):08X}" for c in escaped)
    return f"'{''.join(printable_chars)}'"


def sql_string_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(sql_text, values))


def sql_double(value: float | None) -> str:
    """Return a full-precision double literal. Spark would parse a bare ``1.1`` as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"
