"""Data quality checks for raw data that is missing, malformed, duplicated or dropped pre-scoring."""
