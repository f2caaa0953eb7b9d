"""Generic DataFrame operators with no hospital-specific logic.

Each operator assumes the data may be skewed and avoids sending all rows for a hot key to one task.
Column names must be plain SQL identifiers. Names that start with an underscore are reserved for
internal use.
"""
