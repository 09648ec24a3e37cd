"""Read input tables stored as ``<table>.parquet`` or ``<table>.csv`` in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotwise.schema import TABLES, Table, Tables
from slotwise.sources.csv_files import read_csv
from slotwise.sources.files import exists


def resolve_table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the table's file or directory path. Parquet takes precedence over CSV."""
    for suffix in ("parquet", "csv"):
        if exists(spark, path := f"{data_dir}/{table.name}.{suffix}"):
            return path
    raise FileNotFoundError(
        f"{data_dir} has no {table.name}.parquet or {table.name}.csv"
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table using its declared schema."""
    path = resolve_table_path(spark, data_dir, table)
    return read_files(spark, [path], table, is_csv=path.endswith(".csv"))


def read_files(
    spark: SparkSession, paths: Sequence[str], table: Table, is_csv: bool
) -> DataFrame:
    """Read the given files or directories using the table's declared schema."""
    if is_csv and paths:
        return read_csv(spark, paths, table)
    return spark.read.schema(table.ddl).parquet(*paths)


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read all six tables using their declared schemas."""
    return Tables(
        **{table.name: read_table(spark, data_dir, table) for table in TABLES}
    )
