"""Batch pipeline that builds the published tables from raw downloads."""
