"""Profile the data quality of the raw tables in a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators.unions import union_by_name
from slotwise.plans import profiling
from slotwise.schema import Tables
from slotwise.sources.inputs import read_tables
from slotwise.sources.store import Store, open_store


def write_quality_profile(tables: Tables, store: Store) -> None:
    """Write the ten profiling results and their summary ``quality_profile``, without committing."""
    appointments = tables.appointments_raw
    slots = tables.slots
    store.replace_all(
        {
            "table_row_counts": profiling.table_row_counts(tables),
            "slot_date_range": profiling.slot_date_range(slots),
            "booking_date_range": profiling.booking_date_range(appointments),
            "status_distribution": profiling.compute_value_distribution(
                appointments, "appointment_status"
            ),
            "channel_distribution": profiling.compute_value_distribution(
                appointments, "source_channel"
            ),
            "missing_values": profiling.missing_values(appointments),
            "duplicate_candidates": profiling.duplicate_candidates(appointments),
            "clinic_slot_profile": profiling.clinic_slot_profile(
                tables.clinics, slots, appointments
            ),
            "orphan_appointments": profiling.orphan_appointments(
                appointments, slots, tables.patients
            ),
        }
    )
    preview = profiling.status_normalization_preview(store.read("status_distribution"))
    store.replace_all(
        {
            "status_normalization_preview": preview,
            "quality_profile": _summarize_profile(store),
        }
    )


def _summarize_profile(store: Store) -> DataFrame:
    """Summarize the stored results as one row per metric, with either a count or a date."""

    def aggregate_metrics(
        result_name: str, value_column: str, **aggregates: str
    ) -> DataFrame:
        map_entries = ", ".join(
            f"'{metric}', {expr}" for metric, expr in aggregates.items()
        )
        aggregated = store.read(result_name).selectExpr(
            f"map({map_entries}) AS metrics"
        )
        return aggregated.selectExpr(f"explode(metrics) AS (metric, {value_column})")

    def aggregate_counts(result_name: str, **aggregates: str) -> DataFrame:
        column_sums = {
            column: f"sum({column})" for column in store.read(result_name).columns
        }
        return aggregate_metrics(
            result_name, "count_value", **(aggregates or column_sums)
        ).fillna(0)

    def aggregate_dates(result_name: str, *columns: str) -> DataFrame:
        return aggregate_metrics(
            result_name,
            "date_value",
            **{column: f"max({column})" for column in columns},
        )

    row_counts = store.read("table_row_counts")
    metrics = [
        row_counts.selectExpr(
            "table_name || '_rows' AS metric", "row_count AS count_value"
        ),
        aggregate_dates("slot_date_range", "first_slot_date", "last_slot_date"),
        aggregate_dates(
            "booking_date_range", "first_booking_date", "last_booking_date"
        ),
        aggregate_counts("missing_values"),
        aggregate_counts("orphan_appointments"),
        aggregate_counts("status_distribution", status_groups="count(*)"),
        aggregate_counts("channel_distribution", channel_groups="count(*)"),
        aggregate_counts("clinic_slot_profile", clinic_names="count(*)"),
        aggregate_counts(
            "duplicate_candidates",
            duplicate_keys="count(*)",
            surplus_rows="sum(duplicate_rows - 1)",
        ),
    ]
    return union_by_name(metrics)


def run_quality_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all ten profiling results, and return their summary."""
    store = open_store(spark, output_dir, "quality_profile")
    write_quality_profile(read_tables(spark, data_dir), store)
    store.commit()
    return store.read("quality_profile")
