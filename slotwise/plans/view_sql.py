"""Spark SQL definitions of the six reporting layers, for persistent catalog views.

A catalog stores a view as SQL text, which cannot be generated from a DataFrame. The SQL is built
from the same synonyms, measures, column lists and action rules as the DataFrame plans.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from slotwise.functions import bookings
from slotwise.functions.arithmetic import ratio_sql
from slotwise.functions.dates import AFTERNOON_START_HOUR, EVENING_START_HOUR
from slotwise.functions.text import sql_text
from slotwise.operators.joins import ORPHAN_BUCKETS
from slotwise.plans import actions, kpis
from slotwise.plans.cleaning import CLEAN_COLUMNS
from slotwise.plans.fact import FACT_COLUMNS
from slotwise.plans.measures import TOTALS, measure, get_required_totals
from slotwise.schema import BOOKING_KEY, BOOKING_VALUES, FEED
from slotwise.sources.views import view_name


def build_view_definitions(database: str) -> dict[str, str]:
    """Return each layer's query over the tables and earlier views in the quoted ``database``."""
    fact_view = f"{database}.{view_name('slot_fact')}"
    previous_leakage = "lag(revenue_leakage) OVER (ORDER BY month_start)"
    mom_change = ratio_sql(f"revenue_leakage - {previous_leakage}", previous_leakage)
    monthly_sql = _build_summary_sql(fact_view, ["month_start"], kpis.MONTHLY_MEASURES)
    return {
        "appointments_clean": _build_visits_sql(database, "INNER", CLEAN_COLUMNS),
        "slot_fact": _build_visits_sql(database, "LEFT", FACT_COLUMNS),
        "monthly_kpis": f"SELECT *, {mom_change} AS revenue_leakage_mom_change FROM ({monthly_sql})",
        "specialty_performance": _build_summary_sql(
            fact_view, kpis.SPECIALTY_COLUMNS, kpis.PERFORMANCE_MEASURES
        ),
        "clinic_performance": _build_summary_sql(
            fact_view, kpis.CLINIC_COLUMNS, kpis.PERFORMANCE_MEASURES
        ),
        "action_opportunities": actions.ranking_sql(
            f"({_build_opportunities_sql(fact_view, actions.DEFAULT_RULES)})"
        ),
    }


def _build_visits_sql(database: str, join_type: str, columns: Sequence[str]) -> str:
    """Build a query that joins valid slots to standardized bookings and selects ``columns``.

    The feed is shuffled once, by slot. Orphan rows are filtered as in ``drop_orphans``. Patient
    attributes come from an outer join on the patient key, which Spark eliminates if they are unused.
    """
    bucket_expr = f"pmod(hash(patient_id), {ORPHAN_BUCKETS})"
    tie_breakers = ", ".join(f"{column} IS NULL, {column}" for column in BOOKING_VALUES)
    status_expr = _build_canonical_value_sql(
        "best.appointment_status", " -", bookings.STATUS_SYNONYMS
    )
    channel_expr = _build_canonical_value_sql(
        "best.source_channel", " ", bookings.CHANNEL_SYNONYMS
    )
    revenue_loss_outcomes = _format_sql_literals(bookings.REVENUE_LOSS_OUTCOMES)
    flag_exprs = ", ".join(
        f"int(appointment_status IN ({_format_sql_literals(outcomes)})) AS {flag}"
        for flag, outcomes in bookings.OUTCOME_FLAGS.items()
    )
    return f"""
        WITH doubtful AS (
            SELECT /*+ MERGE(patients) */ DISTINCT {bucket_expr} AS bucket
            FROM (SELECT DISTINCT patient_id FROM {database}.appointments_raw)
            ANTI JOIN {database}.patients USING (patient_id)
        ), known AS (
            SELECT /*+ BROADCAST(doubtful) */ {", ".join(FEED.columns)}
            FROM {database}.appointments_raw ANTI JOIN doubtful ON bucket = {bucket_expr}
            UNION ALL
            SELECT /*+ BROADCAST(doubtful), MERGE(patients) */ {", ".join(FEED.columns)}
            FROM {database}.appointments_raw SEMI JOIN doubtful ON bucket = {bucket_expr}
            SEMI JOIN {database}.patients USING (patient_id)
        ), chosen AS (
            SELECT {", ".join(BOOKING_KEY)}, min(
                struct(expected_fee IS NULL, nullif(trim(payment_status), '') IS NULL, {tie_breakers})
            ) AS best
            FROM (SELECT /*+ REPARTITION(slot_id) */ * FROM known)
            GROUP BY slot_id, appointment_id, patient_id, booked_at
        ), accounts AS (
            SELECT patient_id, min(struct(patient_type, age_group, city AS patient_city)) AS patient
            FROM {database}.patients
            GROUP BY ALL
        ), capacity AS (
            SELECT
                slot_id, slot_start, slot_end, slot_hour, weekday_name,
                struct(doctor_id, clinic_id, specialty_id, slot_date, is_available) AS slot
            FROM {database}.slots
        ), bookings AS (
            SELECT
                {", ".join(BOOKING_KEY)},
                {status_expr} AS appointment_status,
                {channel_expr} AS source_channel,
                ifnull(nullif(trim(best.cancellation_reason), ''), '{bookings.NO_REASON}')
                    AS cancellation_reason,
                ifnull(nullif(lower(trim(best.payment_status)), ''), '{bookings.UNKNOWN}')
                    AS payment_status,
                best.expected_fee AS given_fee
            FROM chosen
        ), placed AS (
            SELECT /*+ MERGE(bookings) */ *, slot.*
            FROM capacity {join_type} JOIN bookings USING (slot_id)
        ), visits AS (
            SELECT
                *,
                patient.*,
                city AS clinic_city,
                trunc(slot_date, 'month') AS month_start,
                CASE
                    WHEN slot_hour < {AFTERNOON_START_HOUR} THEN 'morning'
                    WHEN slot_hour < {EVENING_START_HOUR} THEN 'afternoon'
                    ELSE 'evening'
                END AS time_block,
                int(appointment_id IS NOT NULL) AS is_booked,
                int(appointment_id IS NULL AND is_available = 1) AS is_unused,
                if(is_booked = 1, ifnull(given_fee, standard_fee), NULL) AS expected_fee,
                datediff(slot_date, date(booked_at)) AS booking_lead_days,
                booking_lead_days AS wait_time_days,
                {flag_exprs},
                CASE
                    WHEN appointment_status IN ({revenue_loss_outcomes}) THEN expected_fee
                    WHEN is_booked = 1 THEN 0.00
                END AS revenue_lost
            FROM placed
            LEFT JOIN accounts USING (patient_id)
            JOIN (SELECT doctor_id, doctor_name, employment_type FROM {database}.doctors)
                USING (doctor_id)
            JOIN {database}.specialties USING (specialty_id)
            JOIN {database}.clinics USING (clinic_id)
        )
        SELECT {", ".join(columns)} FROM visits
    """


def _build_summary_sql(
    fact_view: str, group_by: Sequence[str], measures: Sequence[str]
) -> str:
    select_list = ", ".join([*group_by, *map(measure, measures)])
    return f"SELECT {select_list} FROM ({_build_totals_sql(fact_view, group_by, measures)})"


def _build_totals_sql(
    fact_view: str, group_by: Sequence[str], measures: Sequence[str]
) -> str:
    agg_exprs = (f"{TOTALS[name]} AS {name}" for name in get_required_totals(measures))
    return f"SELECT {', '.join([*group_by, *agg_exprs])} FROM {fact_view} GROUP BY ALL"


def _build_opportunities_sql(
    fact_view: str, rules: Sequence[actions.OpportunityRule]
) -> str:
    group_by, measures = actions.get_required_columns(rules)
    return actions.proposals_sql(
        f"({_build_totals_sql(fact_view, group_by, measures)})", rules
    )


def _build_canonical_value_sql(
    column: str, separators: str, synonyms: Mapping[str, Sequence[str]]
) -> str:
    token_expr = f"translate(trim({column}), '{separators}', '{'_' * len(separators)}')"
    map_entries = ", ".join(
        _format_sql_literals([alias, canonical])
        for canonical, aliases in synonyms.items()
        for alias in aliases
    )
    return f"ifnull(try_element_at(map({map_entries}), lower({token_expr})), '{bookings.UNKNOWN}')"


def _format_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(map(sql_text, values))
