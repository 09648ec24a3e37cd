"""Read and parse the CSV files delivered by external practices, line by line.

A delivery is one practice's export of the six tables. Ids are scoped to their delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnull,
    lit,
    replace,
    split,
    substring_index,
    when,
)

from slotwise.functions.csv_fields import (
    build_fast_path_pattern,
    split_fields,
    find_invalid_positions,
)
from slotwise.schema import CSV_LINES, TABLES, Table
from slotwise.sources.files import exists
from slotwise.sources.inputs import read_table
from slotwise.sources.scratch import stage


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines from ``deliveries/`` if it exists, otherwise from the ``csv_lines`` table."""
    if exists(spark, deliveries_dir := f"{data_dir}/deliveries"):
        return read_delivered_files(spark, deliveries_dir)
    return read_table(spark, data_dir, CSV_LINES)


def read_delivered_files(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Read the files ``<deliveries_dir>/<delivery_id>/<file_name>`` as numbered lines.

    Large files are read in blocks by multiple tasks, so each block's line numbers are offset by
    the line count of the preceding blocks.
    """
    lines = stage(
        spark.read.text(f"{deliveries_dir}/*/*").selectExpr(
            "monotonically_increasing_id() AS line_id",
            "_metadata.file_path",
            "_metadata.file_block_start",
            "value AS line_text",
        )
    )
    block_key = ["file_path", "file_block_start"]
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    block_offsets = (
        lines.groupBy(block_key)
        .agg(count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .select(*block_key, (cumulative_line_count - col("last_id")).alias("shift"))
    )
    return lines.join(block_offsets, block_key).selectExpr(
        "line_id",
        "bigint(split_part(file_path, '/', -2)) AS delivery_id",
        "split_part(file_path, '/', -1) AS file_name",
        "int(line_id + shift) AS line_no",
        "line_text",
    )


def filter_record_lines(
    lines: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return data lines with their ``table_name``, skipping headers, blanks and unknown files."""
    is_table_file = col("file_name").isin([f"{table.name}.csv" for table in tables])
    return (
        lines.filter(is_table_file)
        .filter("line_no > 1 AND line_text <> ''")
        .withColumn("table_name", substring_index("file_name", ".", 1))
        .drop("file_name")
    )


def parse_records(lines: DataFrame, tables: Sequence[Table] = TABLES) -> DataFrame:
    """Parse and validate the records of all tables against their schemas in a single pass.

    Adds these columns to the output of ``filter_record_lines``:

    - ``fields``: the text of each field, or null if the quoting or the number of fields is wrong;
    - ``unfit``: the zero-based positions of fields that are invalid for their column;
    - ``fault``: the first of ``malformed``, ``missing_required`` and ``unfit_value`` that applies.
    """

    def build_fast_path_sql(table: Table) -> str:
        return f"line_text RLIKE r'{build_fast_path_pattern(table)}'"

    def build_column_specs_sql(table: Table) -> str:
        structs = (
            f"('{field.type}' AS type, {field.max_length or 0} AS max_length)"
            for field in table.fields
        )
        return f"array({', '.join(structs)})"

    def build_missing_required_sql(table: Table) -> str:
        return " OR ".join(
            f"fields[{index}] = ''"
            for index, field in enumerate(table.fields)
            if field.required
        )

    is_fast_path = col("plain")
    fast_path_fields = split(replace("line_text", lit('"')), ",")
    invalid_positions = when(is_fast_path, array()).otherwise(
        find_invalid_positions("fields", "columns")
    )
    error_type = (
        when(is_fast_path, None)
        .when(isnull("fields"), "malformed")
        .when(
            build_per_table_expression(build_missing_required_sql, tables),
            "missing_required",
        )
        .when(expr("array_size(unfit) > 0"), "unfit_value")
    )
    return (
        filter_record_lines(lines, tables)
        .withColumns(
            {
                "plain": build_per_table_expression(build_fast_path_sql, tables),
                "columns": build_per_table_expression(build_column_specs_sql, tables),
            }
        )
        .withColumn(
            "fields",
            when(is_fast_path, fast_path_fields).otherwise(split_fields("line_text")),
        )
        .withColumn(
            "fields", expr("if(array_size(fields) = array_size(columns), fields, NULL)")
        )
        .withColumn("unfit", invalid_positions)
        .withColumn("fault", error_type)
        .drop("plain", "columns")
    )


def build_per_table_expression(
    build_sql: Callable[[Table], str], tables: Sequence[Table] = TABLES
) -> Column:
    """Build a CASE expression on ``table_name``, using ``build_sql`` for each table's branch."""
    cases = " ".join(f"WHEN '{table.name}' THEN {build_sql(table)}" for table in tables)
    return expr(f"CASE table_name {cases} END")


def cast_records(
    records: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast one table's records to its schema, prepending the ``keep`` columns and ``delivery_id``.

    Empty fields become null. Filter out malformed records and those with invalid values first.
    """
    cast_exprs = (
        f"try_cast(nullif(get(fields, {index}), '') AS {field.type}) AS {field.name}"
        for index, field in enumerate(table.fields)
    )
    return records.filter(f"table_name = '{table.name}'").selectExpr(
        *keep, "delivery_id", *cast_exprs
    )
