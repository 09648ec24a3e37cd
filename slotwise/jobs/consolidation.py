"""Consolidate the practices' deliveries into six network-wide tables.

Source IDs are local to each delivery, so they are replaced with surrogate keys that are unique
across the network. Specialties are deduplicated by name; no other records are merged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from slotwise.functions.text import fold
from slotwise.jobs.loading import load_valid_deliveries
from slotwise.operators.joins import join_salted, join_summary
from slotwise.operators.numbering import with_row_number
from slotwise.operators.unions import union_by_name
from slotwise.schema import FEED, SLOTS, SPECIALTIES, TABLES, Table, Tables
from slotwise.session import in_parallel
from slotwise.sources.deliveries import read_lines
from slotwise.sources.inputs import read_tables
from slotwise.sources.scratch import stage
from slotwise.sources.store import Store, open_store

_SOURCE_KEYS = ["delivery_id", "table_name", "source_id"]


def consolidate_deliveries(lines_df: DataFrame, store: Store) -> DataFrame:
    """Rebuild the network tables from all valid deliveries and return the stored ``id_map``.

    The map holds each source ID's ``network_id`` and a count of referencing ``feed_rows``. The
    tables are written to ``get_network_dir(store)``, which other jobs use as their data directory.
    """
    _, source_tables = load_valid_deliveries(lines_df)
    ids_df = stage(_build_id_mapping(source_tables))
    network_dir = store.reserve("network")

    def write_table(table: Table) -> None:
        remapped_df = _remap_ids(source_tables[table.name], table, ids_df)
        remapped_df.write.parquet(f"{network_dir}/{table.name}.parquet")

    in_parallel(store.spark, [partial(write_table, table) for table in TABLES])
    counts_df = _count_feed_rows(read_tables(store.spark, network_dir))
    id_map_df = ids_df.join(counts_df, ["table_name", "network_id"], "left").fillna(
        0, ["feed_rows"]
    )
    return store.save(
        "id_map", id_map_df.select(*_SOURCE_KEYS, "network_id", "feed_rows")
    )


def get_network_dir(store: Store) -> str:
    """Return the directory containing the six tables from the latest consolidation."""
    return store.reserved("network")


def _build_id_mapping(source_tables: Tables) -> DataFrame:
    """Assign each source ID a unique ``number`` and a ``network_id``.

    The two are equal, except that specialties with the same normalized name all use their lowest
    ``number`` as the ``network_id``.
    """

    def select_source_ids(table: Table) -> DataFrame:
        name_key = (
            fold("specialty_name") if table is SPECIALTIES else lit(None).cast("string")
        )
        columns = "delivery_id", lit(table.name), table.columns[0], name_key
        return source_tables[table.name].select(*columns).toDF(*_SOURCE_KEYS, "name")

    numbered_df = with_row_number(
        stage(union_by_name(map(select_source_ids, TABLES)).distinct()),
        _SOURCE_KEYS,
        "number",
    )
    specialties_df = numbered_df.filter("name IS NOT NULL")
    canonical_ids_df = specialties_df.groupBy("name").agg(
        F.min("number").alias("network_id")
    )
    other_ids_df = numbered_df.filter("name IS NULL").withColumn(
        "network_id", col("number")
    )
    return other_ids_df.unionByName(
        join_summary(specialties_df, canonical_ids_df, ["name"])
    ).drop("name")


def _remap_ids(df: DataFrame, table: Table, ids_df: DataFrame) -> DataFrame:
    """Replace primary and foreign keys with network IDs, dropping rows merged into another row."""
    canonical_ids_df = ids_df.filter("network_id = number")
    key_mappings = [(table.columns[0], canonical_ids_df, table.name)]
    key_mappings += [(key.column, ids_df, key.parent) for key in table.foreign_keys]
    result_df = df.withColumn("_row", xxhash64(*df.columns))
    for column, mapping_df, parent_table in key_mappings:
        lookup_df = mapping_df.filter(col("table_name") == parent_table).selectExpr(
            "delivery_id", f"source_id AS {column}", "network_id"
        )
        result_df = join_salted(
            result_df, lookup_df, ["delivery_id", column], "_row", probe=df
        )
        result_df = result_df.drop(column).withColumnRenamed("network_id", column)
    return result_df.select(table.columns)


def _count_feed_rows(network_tables: Tables) -> DataFrame:
    """Count feed rows referencing each ``table_name`` and ``network_id``, directly or via a slot."""
    feed_df = network_tables.appointments_raw.withColumn("count", lit(1))
    slots_df = network_tables.slots.join(feed_df.groupBy("slot_id").count(), "slot_id")
    references = [(feed_df, FEED.columns[0], FEED.name)]
    for df, table in ((feed_df, FEED), (slots_df, SLOTS)):
        references += [(df, key.column, key.parent) for key in table.foreign_keys]
    return union_by_name(
        df.groupBy(
            lit(table_name).alias("table_name"), col(column).alias("network_id")
        ).agg(F.sum("count").alias("feed_rows"))
        for df, column, table_name in references
    )


def run_consolidate_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate valid deliveries into one network and map source IDs to network IDs."""
    store = open_store(spark, output_dir, "consolidate_deliveries")
    return consolidate_deliveries(read_lines(spark, data_dir), store)
