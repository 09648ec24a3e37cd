"""Load delivered CSV files into typed tables at three levels of validation.

``load_tables`` loads every parseable record, ``quarantine_bad_records`` loads records that satisfy
the table constraints, and ``save_tables`` loads only deliveries that are entirely valid.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, xxhash64

from slotwise.operators.joins import join_salted, spread
from slotwise.operators.unions import union_by_name
from slotwise.plans.constraints import normalize_unique_key, find_invalid_deliveries
from slotwise.plans.fact import slot_fact
from slotwise.plans.kpis import kpi_overview
from slotwise.schema import CSV_LINES, TABLES, Table, Tables
from slotwise.sources.deliveries import (
    parse_records,
    read_lines,
    filter_record_lines,
    cast_records,
)
from slotwise.sources.scratch import stage
from slotwise.sources.store import Store, open_store

_FILE_KEYS = ["delivery_id", "table_name"]

_log = logging.getLogger(__name__)


def load_tables(lines: DataFrame, store: Store) -> DataFrame:
    """Overwrite the six staging tables with parseable records and return a per-file load report.

    Records with empty required fields, duplicate keys or missing parents are still loaded.
    """
    records = _stage_records(parse_records(lines).drop("line_text"))
    records = records.withColumn("readable", expr("array_size(unfit) = 0"))
    empty_count_expr = "size(fields) - size(array_remove(fields, ''))"
    load_report = records.groupBy(_FILE_KEYS).agg(
        count("*").alias("records"),
        expr("count_if(fields IS NULL)").alias("malformed_records"),
        expr("count_if(NOT readable)").alias("unfit_records"),
        count_if("readable").alias("loaded_rows"),
        expr(f"sum(if(readable, {empty_count_expr}, 0))").alias("null_fields"),
    )
    staging = {
        table.name: cast_records(records.filter("readable"), table) for table in TABLES
    }
    store.replace_all({**staging, "load_report": load_report})
    store.commit()
    return store.read("load_report")


def quarantine_bad_records(lines: DataFrame, store: Store) -> DataFrame:
    """Overwrite the six tables with valid records, and quarantine and return the rejected ones.

    Deduplication keeps the first record for each key. Parent tables are validated before their
    children, so a rejection cascades to all dependent records.
    """
    records = _stage_records(parse_records(lines))
    quarantine_columns = (
        "line_id",
        "delivery_id",
        "table_name",
        "fault AS reason",
        "line_text",
    )
    rejected = [records.filter("fault IS NOT NULL").selectExpr(*quarantine_columns)]
    well_formed = records.filter("fault IS NULL")
    for table in TABLES:
        rows = cast_records(
            well_formed,
            table,
            ["line_id", "table_name", "line_no", "line_text", "fault"],
        )
        flagged = _flag_orphans(
            _flag_duplicates(rows, table), table, store, unmarked=rows
        )
        accepted = flagged.filter("fault IS NULL")
        store.replace(table.name, accepted.select("delivery_id", *table.columns))
        rejected.append(
            flagged.filter("fault IS NOT NULL").selectExpr(*quarantine_columns)
        )
    store.replace("quarantine", union_by_name(rejected))
    store.commit()
    return store.read("quarantine")


def save_tables(lines: DataFrame, store: Store) -> DataFrame:
    """Append each valid delivery to the six stored tables and return a per-file commit report.

    The ``deliveries`` table tracks loaded deliveries with a digest of their records. Unchanged
    deliveries are skipped, so the load is idempotent and resumable. A changed delivery is
    revalidated: the stored version is replaced in full, or deleted if the new one is invalid.
    """
    digests = pending = stage(_compute_delivery_digests(lines))
    if "deliveries" in store:
        pending = stage(digests.subtract(store.read("deliveries")))
        if (
            changed_count := store.read("deliveries")
            .join(pending, "delivery_id", "semi")
            .count()
        ):
            _log.warning(
                "%d stored deliveries have changed and are loaded again", changed_count
            )
            names = ["deliveries", *(table.name for table in TABLES)]
            store.replace_all(
                {n: store.read(n).join(pending, "delivery_id", "anti") for n in names}
            )

    valid_ids, tables = load_valid_deliveries(
        join_salted(lines, pending, ["delivery_id"], "line_id")
    )
    for table in TABLES:
        store.append(table.name, tables[table.name])
    store.append("deliveries", digests.join(valid_ids, "delivery_id"))
    store.commit()
    return _build_commit_report(lines, store)


def load_valid_deliveries(lines: DataFrame) -> tuple[DataFrame, Tables]:
    """Return the ids of the deliveries that satisfy all constraints, and their six typed tables."""
    records = _stage_records(
        parse_records(lines.select(CSV_LINES.columns)).drop("line_text")
    )
    delivery_ids = lines.select("delivery_id").distinct()
    valid_ids = stage(
        delivery_ids.join(find_invalid_deliveries(records), "delivery_id", "anti")
    )
    valid_records = join_salted(records, valid_ids, ["delivery_id"], "line_id")
    tables = {table.name: cast_records(valid_records, table) for table in TABLES}
    return valid_ids, Tables(**tables, scope=("delivery_id",))


def delivery_kpi_overview(lines: DataFrame) -> DataFrame:
    """Compute the headline KPIs for each valid delivery from that delivery's own tables."""
    valid_ids, tables = load_valid_deliveries(lines)
    tables = replace(tables, appointments_raw=spread(tables.appointments_raw))
    overview = kpi_overview(slot_fact(tables), by=tables.scope)
    return valid_ids.join(overview, "delivery_id", "left").fillna(
        0, ["total_appointments"]
    )


def _compute_delivery_digests(lines: DataFrame) -> DataFrame:
    """Compute a ``digest`` per delivery that is independent of line order and line ids."""
    line_hash = xxhash64("file_name", col("line_no") == 1, "line_text").cast(
        "decimal(28,0)"
    )
    return lines.groupBy("delivery_id").agg(F.sum(line_hash).alias("digest"))


def _stage_records(records: DataFrame) -> DataFrame:
    """Materialize records by table to avoid reparsing and enable partition pruning."""
    return stage(records, partition_by="table_name")


def _flag_duplicates(rows: DataFrame, table: Table) -> DataFrame:
    flagged = rows
    for key in table.unique_keys:
        key_value = normalize_unique_key(table, key).alias("_value")
        duplicate_keys = (
            rows.groupBy("delivery_id", key_value)
            .agg(expr("nullif(min(line_no), max(line_no))").alias("_first_line"))
            .filter("_first_line IS NOT NULL")
        )
        join_keys = ["delivery_id", "_value"]
        flagged = (
            join_salted(
                flagged.select("*", key_value),
                duplicate_keys,
                join_keys,
                "line_id",
                "left",
            )
            .withColumn(
                "fault", expr("if(line_no > _first_line, 'duplicate_key', fault)")
            )
            .drop("_value", "_first_line")
        )
    return flagged


def _flag_orphans(
    rows: DataFrame, table: Table, store: Store, unmarked: DataFrame
) -> DataFrame:
    for key in table.foreign_keys:
        join_keys = ["delivery_id", key.column]
        parents = store.read(key.parent).selectExpr(*join_keys, "true AS _found")
        rows = (
            join_salted(rows, parents, join_keys, "line_id", "left", probe=unmarked)
            .withColumn("fault", expr("coalesce(fault, if(_found, NULL, 'orphan'))"))
            .drop("_found")
        )
    return rows


def _build_commit_report(lines: DataFrame, store: Store) -> DataFrame:
    committed = store.read("deliveries").selectExpr("delivery_id", "true AS committed")
    commit_status = (
        lines.select("delivery_id")
        .distinct()
        .join(committed, "delivery_id", "left")
        .withColumn("table_name", explode(lit([table.name for table in TABLES])))
    )
    source_counts = (
        filter_record_lines(lines).groupBy(_FILE_KEYS).agg(count("*").alias("records"))
    )
    rows = (
        store.read(t.name).selectExpr("delivery_id", f"'{t.name}' table_name")
        for t in TABLES
    )
    stored_counts = (
        union_by_name(rows).groupBy(_FILE_KEYS).agg(count("*").alias("stored_rows"))
    )
    return (
        commit_status.join(source_counts, _FILE_KEYS, "left")
        .join(stored_counts, _FILE_KEYS, "left")
        .fillna({"committed": False, "records": 0, "stored_rows": 0})
    )


def run_load_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered files into staging tables and return per-file record counts."""
    lines = read_lines(spark, data_dir)
    return load_tables(lines, open_store(spark, output_dir, "load_tables"))


def run_quarantine_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the valid records and quarantine the rest with a rejection reason."""
    lines = read_lines(spark, data_dir)
    return quarantine_bad_records(
        lines, open_store(spark, output_dir, "quarantine_bad_records")
    )


def run_save_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each delivery atomically."""
    lines = read_lines(spark, data_dir)
    return save_tables(lines, open_store(spark, output_dir, "save_tables"))


def run_delivery_kpi_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, clean and summarize each delivery, and store the report."""
    report = delivery_kpi_overview(read_lines(spark, data_dir))
    store = open_store(spark, output_dir, "delivery_kpi_overview")
    return store.save("delivery_kpi_overview", report)
