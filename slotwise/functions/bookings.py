"""Row-level business rules for bookings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    to_date,
    when,
)

from slotwise.functions.arithmetic import as_column
from slotwise.functions.text import canonicalize, to_token, trim_to_null

UNKNOWN = "unknown"
NO_REASON = "not_applicable"

# Maps each canonical status to its synonyms in the feed.
STATUS_SYNONYMS = {
    "attended": ("attended", "completed", "complete", "checked_in"),
    "no_show": ("no_show", "noshow"),
    "cancelled": ("cancelled", "canceled", "cancel"),
    "late_cancelled": ("late_cancelled", "late_canceled", "late_cancel"),
}

# Maps each canonical booking channel to its synonyms in the feed.
CHANNEL_SYNONYMS = {
    "web": ("web", "online"),
    "mobile_app": ("mobile_app", "mobile", "app"),
    "phone": ("phone", "phone_call", "call_center"),
    "referral": ("referral", "doctor_referral"),
    "walk_in": ("walk_in", "walk-in", "front_desk"),
}

# Maps each outcome flag to the statuses that set it.
OUTCOME_FLAGS = {
    "is_no_show": ("no_show",),
    "is_cancelled": ("cancelled", "late_cancelled"),
    "is_late_cancelled": ("late_cancelled",),
    "is_attended": ("attended",),
}

# Outcomes that count as lost revenue because there is no time to rebook the slot.
REVENUE_LOSS_OUTCOMES = ("no_show", "late_cancelled")

# Outcomes in which the patient was not seen.
MISSED_OUTCOMES = ("no_show", "cancelled", "late_cancelled")

# Bookings made more than this many days before the visit have a long lead time.
LONG_LEAD_DAYS = 21


def normalize_status_token(status: Column | str) -> Column:
    """Normalize a raw status to a token, without resolving synonyms."""
    return to_token(status, separators=" -")


def standardize_status(status: Column | str) -> Column:
    """Map a raw status to its canonical value, or ``unknown``."""
    return canonicalize(normalize_status_token(status), STATUS_SYNONYMS, UNKNOWN)


def standardize_channel(channel: Column | str) -> Column:
    """Map a raw channel to its canonical value, or ``unknown``. Hyphens matter, unlike in statuses."""
    return canonicalize(to_token(channel, separators=" "), CHANNEL_SYNONYMS, UNKNOWN)


def clean_cancellation_reason(reason: Column | str) -> Column:
    """Trim the reason, preserving case. Null or blank values become ``not_applicable``."""
    return coalesce(trim_to_null(reason), lit(NO_REASON))


def clean_payment_status(payment: Column | str) -> Column:
    """Trim and lowercase the payment status. Null or blank values become ``unknown``."""
    return coalesce(lower(trim_to_null(payment)), lit(UNKNOWN))


def impute_fee(fee: Column | str, standard_fee: Column | str) -> Column:
    """Fill null fees with the standard fee. Zero and negative fees are preserved."""
    return coalesce(fee, standard_fee)


def lead_days(slot_date: Column | str, booked_at: Column | str) -> Column:
    """Return the lead time in calendar days; negative if the booking was entered after the visit."""
    return datediff(slot_date, to_date(booked_at))


def outcome_flags(status: Column | str) -> dict[str, Column]:
    """Return the four 0/1 flags for a canonical status, keyed by name; null if the status is null."""
    status = as_column(status)
    return {
        flag: status.isin(*outcomes).cast("int")
        for flag, outcomes in OUTCOME_FLAGS.items()
    }


def revenue_lost(status: Column | str, fee: Column | str) -> Column:
    """Return the fee for a no-show or late cancellation, otherwise 0; null if the status is null."""
    is_revenue_loss = as_column(status).isin(*REVENUE_LOSS_OUTCOMES)
    return when(is_revenue_loss, as_column(fee)).when(isnotnull(status), expr("0.00"))


def occupancy_flags(
    appointment_id: Column | str, is_available: Column | str
) -> dict[str, Column]:
    """Return ``is_booked`` (has an appointment of any status) and ``is_unused`` (open, unbooked)."""
    is_unused = isnull(appointment_id) & (as_column(is_available) == 1)
    return {
        "is_booked": isnotnull(appointment_id).cast("int"),
        "is_unused": is_unused.cast("int"),
    }


def is_missed(status: Column | str = "appointment_status") -> Column:
    """Check whether the booking ended as a no-show or a cancellation."""
    return as_column(status).isin(*MISSED_OUTCOMES)


def is_long_lead(days: Column | str = "booking_lead_days") -> Column:
    """Check whether the lead time exceeds ``LONG_LEAD_DAYS``."""
    return as_column(days) > LONG_LEAD_DAYS


def is_first_time(patient_type: Column | str = "patient_type") -> Column:
    """Check whether the patient is registered as a first-time patient."""
    return as_column(patient_type) == "first_time"
