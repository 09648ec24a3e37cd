"""Data quality checks for the declared constraints, which file sources do not enforce.

Each check returns ``table_name``, ``constraint_name`` and ``violations``, with one row per
constraint even if it has no violations. Most take the output of ``parse_records``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit, when

from slotwise.functions.text import fold
from slotwise.operators.unions import union_by_name
from slotwise.schema import TABLES, Table, Tables, UniqueKey
from slotwise.sources.deliveries import (
    build_per_table_expression,
    parse_records,
    read_lines,
)
from slotwise.sources.inputs import read_tables

CONSTRAINT_TYPES = ("not_null", "length", "unique", "foreign_key")

_FOREIGN_KEYS = [(table, key) for table in TABLES for key in table.foreign_keys]
_UNIQUE_KEYS = [(table, key) for table in TABLES for key in table.unique_keys]


class ConstraintError(ValueError):
    """Raised when the input violates a constraint that the results depend on."""


def check_not_null(records: DataFrame) -> DataFrame:
    """Count well-formed records with an empty value, for each required column."""
    empty_counts = {
        (table.name, field.name): _build_count_sql(table, f"get(fields, {index}) = ''")
        for table in TABLES
        for index, field in enumerate(table.fields)
        if field.required
    }
    return _aggregate_constraint_counts(records, empty_counts)


def check_column_domains(records: DataFrame) -> DataFrame:
    """Count well-formed records that violate each column's type or length limit."""
    invalid_counts = {
        (table.name, field.name): _build_count_sql(
            table, f"array_contains(unfit, {index})"
        )
        for table in TABLES
        for index, field in enumerate(table.fields)
    }
    return _aggregate_constraint_counts(records, invalid_counts)


def check_unique_keys(records: DataFrame) -> DataFrame:
    """Count values duplicated within a delivery, for each unique key."""
    duplicate_counts = {
        (table.name, key.name): f"count_if(key = '{key.column}' AND holders > 1)"
        for table, key in _UNIQUE_KEYS
    }
    return _aggregate_constraint_counts(
        _aggregate_key_usage(
            _extract_key_occurrences(records).filter("reference IS NULL")
        ),
        duplicate_counts,
    )


def check_foreign_keys(records: DataFrame) -> DataFrame:
    """Count records whose parent is missing from their delivery, for each foreign key."""
    orphan_counts = {
        (table.name, key.name): f"coalesce(sum({key.name}), 0)"
        for table, key in _FOREIGN_KEYS
    }
    return _aggregate_constraint_counts(
        _aggregate_key_usage(_extract_key_occurrences(records)).filter("holders = 0"),
        orphan_counts,
    )


def find_invalid_deliveries(records: DataFrame) -> DataFrame:
    """Return each ``delivery_id`` that has a malformed record or a constraint violation."""
    # Exactly one record must define each key value: more means duplicates, none means orphans.
    key_violations = (
        _aggregate_key_usage(_extract_key_occurrences(records))
        .filter("holders <> 1")
        .select("delivery_id")
    )
    return (
        records.filter("fault IS NOT NULL")
        .select("delivery_id")
        .union(key_violations)
        .distinct()
    )


def normalize_unique_key(table: Table, key: UniqueKey) -> Column:
    """Normalize a typed unique key column for comparison."""
    return (
        fold(key.column)
        if table.field(key.column).type == "string"
        else col(key.column)
    )


def check_tables(
    tables: Tables, kinds: Collection[str] = CONSTRAINT_TYPES
) -> DataFrame:
    """Check typed tables for the constraint types in ``kinds``, labeled in the ``kind`` column.

    As in the record-level checks, unique keys count duplicated values and the others count rows.
    """

    def check_nulls(table: Table, df: DataFrame) -> Iterator[DataFrame]:
        required_columns = (field.name for field in table.fields if field.required)
        yield _aggregate_constraint_counts(
            df,
            {
                (table.name, name): f"count_if({name} IS NULL)"
                for name in required_columns
            },
        )

    def check_lengths(table: Table, df: DataFrame) -> Iterator[DataFrame]:
        too_long_counts = {
            (
                table.name,
                field.name,
            ): f"count_if(length({field.name}) > {field.max_length})"
            for field in table.fields
            if field.max_length
        }
        yield _aggregate_constraint_counts(df, too_long_counts)

    def check_duplicates(table: Table, df: DataFrame) -> Iterator[DataFrame]:
        for key in table.unique_keys:
            value_counts = df.groupBy(
                *tables.scope, normalize_unique_key(table, key).alias("value")
            ).count()
            yield _aggregate_constraint_counts(
                value_counts.filter("count > 1"),
                {(table.name, key.name): "count(value)"},
            )

    def check_orphans(table: Table, df: DataFrame) -> Iterator[DataFrame]:
        for key in table.foreign_keys:
            join_key = tables.key(key.column)
            orphans = (
                df.groupBy(join_key)
                .count()
                .dropna()
                .join(tables[key.parent], join_key, "anti")
            )
            yield _aggregate_constraint_counts(
                orphans, {(table.name, key.name): "coalesce(sum(count), 0)"}
            )

    checks = dict(
        zip(
            CONSTRAINT_TYPES,
            (check_nulls, check_lengths, check_duplicates, check_orphans),
        )
    )
    return union_by_name(
        result.withColumn("kind", lit(kind))
        for kind in kinds
        for table in TABLES
        for result in checks[kind](table, tables[table.name])
    )


def validate_constraints(tables: Tables) -> None:
    """Raise ``ConstraintError`` if a required column has nulls or a unique key has duplicates."""
    results = check_tables(tables, kinds=["not_null", "unique"]).drop("kind")
    failed_checks = [row for row in results.collect() if row.violations]
    if failed_checks:
        details = ", ".join(
            f"{table}.{name} ({count})" for table, name, count in failed_checks
        )
        raise ConstraintError(f"The input has missing or repeated values in {details}")


def _build_count_sql(table: Table, condition: str) -> str:
    return f"count(*) FILTER (WHERE table_name = '{table.name}' AND {condition})"


def _aggregate_constraint_counts(
    df: DataFrame, count_exprs: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Evaluate each SQL aggregate over ``df`` and return one row per (table, constraint)."""
    structs_sql = ", ".join(
        f"('{table}', '{name}', {count_sql})"
        for (table, name), count_sql in count_exprs.items()
    )
    return df.selectExpr(f"array({structs_sql}) AS results").selectExpr(
        "inline(results) AS (table_name, constraint_name, violations)"
    )


def _extract_key_occurrences(records: DataFrame) -> DataFrame:
    """Return a row for each valid value of a ``key`` column, as an ``id`` or normalized ``name``.

    ``reference`` names the foreign key that refers to the value, or is null if the record defines it.
    """

    def build_occurrences_sql(table: Table) -> str:
        key_columns = [(key.column, "string(NULL)") for key in table.unique_keys]
        key_columns += [(key.column, f"'{key.name}'") for key in table.foreign_keys]
        entries = []
        for column, reference in key_columns:
            index = table.columns.index(column)
            is_name = table.field(column).type == "string"
            value_sql = f"if(array_contains(unfit, {index}), NULL, nullif(get(fields, {index}), ''))"
            entries.append(f"('{column}', {reference}, {is_name}, {value_sql})")
        return f"array({', '.join(entries)})"

    occurrences = inline(build_per_table_expression(build_occurrences_sql)).alias(
        "key", "reference", "is_name", "text"
    )
    value_columns = {
        "id": expr("if(is_name, NULL, try_cast(text AS bigint))"),
        "name": when(col("is_name"), fold("text")),
    }
    return (
        records.select("delivery_id", occurrences)
        .filter("text IS NOT NULL")
        .withColumns(value_columns)
    )


def _aggregate_key_usage(occurrences: DataFrame) -> DataFrame:
    """Count defining records (``holders``) and foreign key references per delivery and key value.

    A single aggregation replaces one join per foreign key, and partial aggregation reduces a hot
    parent key to one row per task.
    """
    reference_counts = (
        expr(f"count_if(reference = '{key.name}') AS {key.name}")
        for _, key in _FOREIGN_KEYS
    )
    definition_count = expr("count_if(reference IS NULL) AS holders")
    return occurrences.groupBy("delivery_id", "key", "id", "name").agg(
        definition_count, *reference_counts
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_lines(spark, data_dir))


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered records with an empty required column."""
    return check_not_null(_read_records(spark, data_dir))


def run_check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered values that violate their column's type or length limit."""
    return check_column_domains(_read_records(spark, data_dir))


def run_check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IDs and specialty names duplicated within a delivery."""
    return check_unique_keys(_read_records(spark, data_dir))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered records that reference a missing parent."""
    return check_foreign_keys(_read_records(spark, data_dir))


def run_check_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every declared constraint on the six input tables."""
    return check_tables(read_tables(spark, data_dir))
