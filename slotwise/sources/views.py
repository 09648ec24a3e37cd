"""Register results as temporary views for analysts who work in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The reporting layers, in dependency order.
LAYERS = (
    "appointments_clean",
    "slot_fact",
    "monthly_kpis",
    "specialty_performance",
    "clinic_performance",
    "action_opportunities",
)


def view_name(layer: str) -> str:
    """Return the SQL view name for a layer."""
    return f"v_{layer}"


def publish_view(layer: str, df: DataFrame) -> DataFrame:
    """Create or replace the temporary view for a layer, and return ``df``."""
    df.createOrReplaceTempView(view_name(layer))
    return df
