"""Analyses implemented as DataFrame transformations.

Each module ends with ``run_<name>(spark, data_dir)`` functions that run an analysis on a directory
of input tables. ``sql/`` holds equivalent plain SQL queries that the tests use as a reference.
"""
