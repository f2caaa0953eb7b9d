"""Validate and ingest delivered CSV files, each provided as one row containing the full text."""
