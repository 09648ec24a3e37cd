"""Structured Streaming jobs that incrementally update stored tables from the feed.

``start_<name>`` starts a job on any streaming DataFrame. ``run_<name>`` backfills it from a
directory of input tables and returns the stored result. No job uses a watermark, because late data
must never be dropped; all state is kept in the stored tables.
"""
