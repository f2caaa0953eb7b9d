"""Apply the publisher's revisions, rebuild, and report the changes.

The most recently published revision takes precedence for each key, with ties broken by highest ID.
Arrival order and duplicate deliveries do not affect the result.
"""
