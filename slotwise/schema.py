"""Schemas of the six clinic network tables: columns, types and constraints."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from slotwise.operators.skew import has_hot_key


@dataclass(frozen=True)
class Field:
    """A column and its Spark SQL type; ``max_length`` limits string length, in code points."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = True


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on a column. String comparison is case- and accent-insensitive."""

    name: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key referencing the column of the same name in the ``parent`` table."""

    name: str
    column: str
    parent: str


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints."""

    name: str
    fields: tuple[Field, ...]
    unique_keys: tuple[UniqueKey, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]


CLINICS = Table(
    "clinics",
    (
        Field("clinic_id", "bigint"),
        Field("clinic_name", "string", 100),
        Field("city", "string", 60),
        Field("region", "string", 60),
        Field("opening_date", "date"),
    ),
    unique_keys=(UniqueKey("primary_key", "clinic_id"),),
)

SPECIALTIES = Table(
    "specialties",
    (
        Field("specialty_id", "bigint"),
        Field("specialty_name", "string", 60),
        Field("standard_fee", "decimal(8,2)"),
        Field("visit_duration_min", "int"),
    ),
    unique_keys=(
        UniqueKey("primary_key", "specialty_id"),
        UniqueKey("uk_specialty_name", "specialty_name"),
    ),
)

DOCTORS = Table(
    "doctors",
    (
        Field("doctor_id", "bigint"),
        Field("doctor_name", "string", 100),
        Field("clinic_id", "bigint"),
        Field("specialty_id", "bigint"),
        Field("employment_type", "string", 30),
        Field("active_from", "date"),
        Field("active_to", "date", required=False),
    ),
    unique_keys=(UniqueKey("primary_key", "doctor_id"),),
    foreign_keys=(
        ForeignKey("fk_doctors_clinic", "clinic_id", "clinics"),
        ForeignKey("fk_doctors_specialty", "specialty_id", "specialties"),
    ),
)

PATIENTS = Table(
    "patients",
    (
        Field("patient_id", "bigint"),
        Field("patient_type", "string", 30),
        Field("registration_date", "date"),
        Field("age_group", "string", 20),
        Field("city", "string", 60),
    ),
    unique_keys=(UniqueKey("primary_key", "patient_id"),),
)

SLOTS = Table(
    "slots",
    (
        Field("slot_id", "bigint"),
        Field("doctor_id", "bigint"),
        Field("clinic_id", "bigint"),
        Field("specialty_id", "bigint"),
        Field("slot_start", "timestamp_ntz"),
        Field("slot_end", "timestamp_ntz"),
        Field("slot_date", "date"),
        Field("slot_hour", "tinyint"),
        Field("weekday_name", "string", 10),
        Field("is_available", "tinyint"),
    ),
    unique_keys=(UniqueKey("primary_key", "slot_id"),),
    foreign_keys=(
        ForeignKey("fk_slots_doctor", "doctor_id", "doctors"),
        ForeignKey("fk_slots_clinic", "clinic_id", "clinics"),
        ForeignKey("fk_slots_specialty", "specialty_id", "specialties"),
    ),
)

FEED = Table(
    "appointments_raw",
    (
        Field("appointment_id", "bigint"),
        Field("slot_id", "bigint"),
        Field("patient_id", "bigint"),
        Field("booked_at", "timestamp_ntz"),
        Field("appointment_status", "string", 40, required=False),
        Field("cancellation_reason", "string", 100, required=False),
        Field("payment_status", "string", 40, required=False),
        Field("expected_fee", "decimal(8,2)", required=False),
        Field("source_channel", "string", 40, required=False),
    ),
    foreign_keys=(
        ForeignKey("fk_appointments_raw_slot", "slot_id", "slots"),
        ForeignKey("fk_appointments_raw_patient", "patient_id", "patients"),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
TABLES = (CLINICS, SPECIALTIES, DOCTORS, PATIENTS, SLOTS, FEED)

# The next incremental batch of the feed.
FEED_DELTA = Table("appointments_delta", FEED.fields)

# Raw, unvalidated lines from the CSV files delivered by external practices.
CSV_LINES = Table(
    "csv_lines",
    (
        Field("line_id", "bigint"),
        Field("delivery_id", "bigint"),
        Field("file_name", "string"),
        Field("line_no", "int"),
        Field("line_text", "string"),
    ),
)

# Feed rows with the same key are duplicates of one booking; their non-key values may differ.
BOOKING_KEY = ("appointment_id", "slot_id", "patient_id", "booked_at")
BOOKING_VALUES = tuple(column for column in FEED.columns if column not in BOOKING_KEY)


@dataclass(frozen=True)
class Tables:
    """The six tables as DataFrames.

    ``scope`` lists extra columns, present in all six tables, that namespace their ids. For
    example, use ``("delivery_id",)`` to process the tables of multiple practices together.
    """

    clinics: DataFrame
    specialties: DataFrame
    doctors: DataFrame
    patients: DataFrame
    slots: DataFrame
    appointments_raw: DataFrame
    scope: tuple[str, ...] = ()

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def key(self, column: str) -> list[str]:
        """Return the join key for the id in ``column``, including the scope columns."""
        return [*self.scope, column]

    @cached_property
    def has_hot_slot(self) -> bool:
        """Whether any slot has too many feed rows for one task. The feed is sampled once."""
        return has_hot_key(self.appointments_raw, self.key("slot_id"))
