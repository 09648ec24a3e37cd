"""Batch jobs that write tables.

Each ``run_<name>(spark, data_dir, output_dir=None)`` runs a job and returns its stored output or a
summary of it. Omitting ``output_dir`` starts a trial run with temporary, session-scoped output.
"""
