"""Batch jobs and reports.

Each module defines DataFrame transformations and the named queries that apply them to the tables
in a data directory. An adjacent ``.sql`` file provides a DuckDB reference implementation of the
query with the same name; the tests compare their results.
"""
