"""Booking and capacity analytics for a network of clinics, on Apache Spark."""

from slotwise.schema import Tables
from slotwise.session import build_session
from slotwise.sources.inputs import read_table, read_tables

__all__ = ["Tables", "build_session", "read_table", "read_tables"]
