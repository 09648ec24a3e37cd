"""Run the end-to-end pipeline: load, profile, clean, compute the KPIs and write the reports."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from slotwise.jobs.catalog import (
    DATABASE,
    control_totals,
    get_database_name,
    publish_outputs,
)
from slotwise.jobs.quality import write_quality_profile
from slotwise.operators.skew import hint_merge_join_if_large
from slotwise.plans import kpis, reports
from slotwise.plans.actions import SHORTLIST_LENGTH, action_opportunities
from slotwise.plans.cleaning import appointments_clean, get_known_patient_bookings
from slotwise.plans.constraints import validate_constraints
from slotwise.plans.fact import slot_fact, build_slot_visits
from slotwise.schema import TABLES, Tables
from slotwise.sources.files import list_data_files
from slotwise.sources.inputs import read_tables, resolve_table_path
from slotwise.sources.scratch import interim_tables
from slotwise.sources.store import Store, open_store
from slotwise.sources.views import LAYERS, publish_view

# Pipeline stages in execution order, mapped to the outputs each must produce.
STAGES = {
    "load": tuple(table.name for table in TABLES),
    "profile": ("quality_profile",),
    "clean": LAYERS[:1],
    "kpi": LAYERS[1:],
    "report": (
        "kpi_overview",
        "no_show_ranking",
        "leakage_ranking",
        "no_show_by_time",
        "low_utilization_doctors",
        "waiting_time_ranking",
        "monthly_trend",
        "action_shortlist",
    ),
}

_log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession, data_dir: str, store: Store, database: str = DATABASE
) -> None:
    """Rebuild every output from ``data_dir``, and point ``database`` and the views at the new ones.

    Input with a null in a required column or a duplicate key is rejected before any write. Each
    stage is checkpointed to a draft store, so a rerun on the same input files resumes after the
    last completed stage. Readers of ``store`` see the previous outputs until all stages complete.
    """
    source = read_tables(spark, data_dir)
    run_id = f"v{store.version + 1}-{_fingerprint_inputs(spark, data_dir)}"
    draft = Store(spark, f"{store.root}/refresh/{run_id}")
    if not draft.version:
        validate_constraints(source)
        draft.replace_all({table.name: source[table.name] for table in TABLES})
        draft.commit()

    tables = Tables(**{table.name: draft.read(table.name) for table in TABLES})
    writers = {
        "profile": write_quality_profile,
        "clean": _write_clean_layer,
        "kpi": _write_kpis,
        "report": _write_reports,
    }
    for stage, write in writers.items():
        if not all(output in draft for output in STAGES[stage]):
            _log.info("Running the %s stage", stage)
            write(tables, draft)
            draft.commit()

    store.adopt(draft)
    store.commit()
    publish_outputs(store, database)
    publish_stored_views(store)


def publish_stored_views(store: Store) -> None:
    """Point this session's six reporting views at the outputs of the last refresh."""
    for layer in LAYERS:
        publish_view(layer, store.read(layer))


def summarize_refresh(store: Store) -> DataFrame:
    """Return the stage, row count and lost revenue of each stored output."""
    stage_by_output = {
        output: stage for stage, outputs in STAGES.items() for output in outputs
    }
    stage = map_from_arrays(
        lit(list(stage_by_output)), lit(list(stage_by_output.values()))
    )[col("name")]
    return control_totals(
        {output: store.read(output) for output in stage_by_output}
    ).select(
        stage.alias("stage"),
        col("name").alias("output_name"),
        "row_count",
        "revenue_total",
    )


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    files = list_data_files(
        spark, [resolve_table_path(spark, data_dir, table) for table in TABLES]
    )
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def _write_clean_layer(tables: Tables, draft: Store) -> None:
    """Write the clean layer and the fact table for the KPI stage, reusing one join for both."""
    tables = replace(tables, patients=hint_merge_join_if_large(tables.patients))
    with interim_tables(draft.spark) as materialize:
        visits = materialize(
            build_slot_visits(tables, get_known_patient_bookings(tables))
        )
        draft.replace("appointments_clean", appointments_clean(tables, visits))
        draft.replace("slot_fact", slot_fact(tables, visits=visits))


def _write_kpis(tables: Tables, draft: Store) -> None:
    if "slot_fact" not in draft:
        draft.replace("slot_fact", slot_fact(tables, draft.read("appointments_clean")))
    fact = draft.read("slot_fact")
    draft.replace_all(
        {
            "monthly_kpis": kpis.monthly_kpis(fact),
            "specialty_performance": kpis.specialty_performance(fact),
            "clinic_performance": kpis.clinic_performance(fact),
            "action_opportunities": action_opportunities(fact),
        }
    )


def _write_reports(_: Tables, draft: Store) -> None:
    clean = draft.read("appointments_clean")
    fact = draft.read("slot_fact")
    specialties = draft.read("specialty_performance")
    actions = draft.read("action_opportunities")
    draft.replace_all(
        {
            "kpi_overview": kpis.kpi_overview(fact),
            "no_show_ranking": reports.no_show_ranking(clean),
            "leakage_ranking": reports.leakage_ranking(clean),
            "no_show_by_time": reports.no_show_by_time(clean),
            "low_utilization_doctors": reports.low_utilization_doctors(fact),
            "waiting_time_ranking": reports.waiting_time_ranking(specialties),
            "monthly_trend": reports.monthly_trend(draft.read("monthly_kpis")),
            "action_shortlist": actions.orderBy("priority_rank").limit(
                SHORTLIST_LENGTH
            ),
        }
    )


def run_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all tables, views and reports, and summarize what was stored."""
    store = open_store(spark, output_dir, "full_refresh")
    full_refresh(spark, data_dir, store, get_database_name("full_refresh", output_dir))
    return summarize_refresh(store)
