"""Structured Streaming jobs that process the publisher's deliveries and revisions.

Each job is a class that owns one output directory: ``start`` attaches it to a stream and ``read``
returns its current result. Restarting on the same directory resumes without data loss or duplicates.

No job uses a watermark. Revisions arrive months late and replays can occur at any time, and none may
be dropped or double-counted, so state is retained indefinitely, on disk in RocksDB.
"""
