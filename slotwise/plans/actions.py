"""Rules that turn metrics into a ranked list of recommended management actions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from slotwise.functions.text import sql_text
from slotwise.plans.fact import read_slot_fact
from slotwise.plans.kpis import (
    CLINIC_COLUMNS,
    MIN_SCHEDULE_SLOTS,
    SCHEDULE_COLUMNS,
    SCHEDULE_MEASURES,
    SPECIALTY_COLUMNS,
)
from slotwise.plans.measures import measure, aggregate_totals, get_required_totals
from slotwise.sources.views import publish_view

# A schedule whose rounded utilization is below this is considered underutilized.
LOW_UTILIZATION_THRESHOLD = Decimal("0.65")

SHORTLIST_LENGTH = 10

_SCORE_TYPE = "decimal(22,4)"
_OUTPUT_COLUMNS = (
    "opportunity_area, business_issue, metric_name, metric_value, recommendation"
)
_PRIORITY_ORDER = "priority_score DESC, opportunity_area, business_issue NULLS LAST, metric_value NULLS LAST"

# Log-scale buckets: scores in the same window partition are within about 0.1% of each other.
_SCORE_BUCKET_SQL = (
    "bigint(sign(priority_score) * floor(1000 * log1p(abs(priority_score))))"
)


@dataclass(frozen=True)
class OpportunityRule:
    """A rule that proposes one action for each group at ``grain`` that meets ``condition``.

    ``issue``, ``score`` and ``condition`` are SQL expressions over the grain's columns and the
    rounded ``measures``; ``metric`` is the measure to report.
    """

    area: str
    grain: tuple[str, ...]
    measures: tuple[str, ...]
    issue: str
    metric: str
    score: str
    recommendation: str
    condition: str = "true"


# The areas, issues and recommendations below are the fixed wording of the management report.
def no_show_rule(min_appointments: int = 500) -> OpportunityRule:
    """Build the reminder rule for specialties with enough appointments, scored by lost revenue."""
    return OpportunityRule(
        area="No-show risk",
        grain=SPECIALTY_COLUMNS,
        measures=("appointments", "no_show_rate", "revenue_leakage"),
        condition=f"appointments >= {min_appointments}",
        issue="specialty_name || ' no-show rate'",
        metric="no_show_rate",
        score="revenue_leakage",
        recommendation="Add confirmation and reminder rules for high-risk appointment types.",
    )


def leakage_rule() -> OpportunityRule:
    """Build the waitlist and deposit rule for clinics, scored by lost revenue."""
    return OpportunityRule(
        area="Revenue leakage",
        grain=CLINIC_COLUMNS,
        measures=("revenue_leakage",),
        issue="clinic_name || ' lost revenue'",
        metric="revenue_leakage",
        score="revenue_leakage",
        recommendation="Prioritize waitlists and deposits where lost revenue is highest.",
    )


def utilization_rule(
    min_available: int = MIN_SCHEDULE_SLOTS,
    threshold: Decimal = LOW_UTILIZATION_THRESHOLD,
) -> OpportunityRule:
    """Build the review rule for underutilized schedules, scored by the value of unbooked slots."""
    return OpportunityRule(
        area="Low utilization",
        grain=SCHEDULE_COLUMNS,
        measures=SCHEDULE_MEASURES,
        condition=f"available_slots >= {min_available} AND utilization_rate < {threshold}",
        issue="doctor_name || ' utilization at ' || clinic_name",
        metric="utilization_rate",
        score="(available_slots - booked_slots) * average_fee",
        recommendation="Review schedule mix, weak time blocks and local demand.",
    )


def access_rule() -> OpportunityRule:
    """Build the added-capacity rule for specialties, scored by total patient wait days."""
    return OpportunityRule(
        area="Patient access",
        grain=SPECIALTY_COLUMNS,
        measures=("appointments", "avg_wait_time_days"),
        issue="specialty_name || ' average waiting time'",
        metric="avg_wait_time_days",
        score="avg_wait_time_days * appointments",
        recommendation="Shift capacity toward specialties with long waiting times.",
    )


DEFAULT_RULES = (no_show_rule(), leakage_rule(), utilization_rule(), access_rule())


def find_opportunities(
    fact: DataFrame, rules: Sequence[OpportunityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the actions proposed by ``rules``, each with its ``priority_score``.

    The fact table is scanned once regardless of the number of rules: it is aggregated to the finest
    grain and rolled up to each rule's grain, where the rule is evaluated for every group.
    """
    query = proposals_sql("{totals}", rules).replace("{", "{{").replace("}", "}}")
    query = query.replace("{{totals}}", "{totals}")
    return fact.sparkSession.sql(
        query, totals=aggregate_totals(fact, *get_required_columns(rules))
    )


def action_opportunities(
    fact: DataFrame, rules: Sequence[OpportunityRule] = DEFAULT_RULES
) -> DataFrame:
    """Rank all proposed actions by score. Scores are not normalized across rules."""
    return fact.sparkSession.sql(
        ranking_sql("{actions}"), actions=find_opportunities(fact, rules)
    )


def action_shortlist(
    fact: DataFrame,
    top: int = SHORTLIST_LENGTH,
    rules: Sequence[OpportunityRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return the first ``top`` rows of ``action_opportunities`` without ranking the rest."""
    query = f"""
        SELECT row_number() OVER (ORDER BY {_PRIORITY_ORDER}) AS priority_rank, {_OUTPUT_COLUMNS}
        FROM (SELECT * FROM {{actions}} ORDER BY {_PRIORITY_ORDER} LIMIT {top:d})
        ORDER BY priority_rank
    """
    return fact.sparkSession.sql(query, actions=find_opportunities(fact, rules))


def get_required_columns(
    rules: Sequence[OpportunityRule],
) -> tuple[list[str], list[str]]:
    """Return the distinct grouping columns and measures required by ``rules``."""
    keys = dict.fromkeys(key for rule in rules for key in rule.grain)
    return list(keys), list(
        dict.fromkeys(name for rule in rules for name in rule.measures)
    )


def proposals_sql(totals_table: str, rules: Sequence[OpportunityRule]) -> str:
    """Build the ``find_opportunities`` query over totals that cover ``get_required_columns``."""
    keys, measures = get_required_columns(rules)
    grouping_sets = dict.fromkeys(
        f"({', '.join(sorted(rule.grain))})" for rule in rules
    )
    grouped_by = ", ".join(
        f"if(grouping({key}) = 0, '{key}', NULL)" for key in sorted(keys)
    )
    sum_exprs = [f"sum({name}) AS {name}" for name in get_required_totals(measures)]
    return f"""
        SELECT inline(array_compact(array({", ".join(map(_build_proposal_sql, rules))})))
        FROM (
            SELECT {", ".join(["grain", *keys, *map(measure, measures)])}
            FROM (
                SELECT concat_ws(' ', {grouped_by}) AS grain, {", ".join(keys + sum_exprs)}
                FROM {totals_table}
                GROUP BY GROUPING SETS ({", ".join(grouping_sets)})
            )
        )
    """


def ranking_sql(actions_table: str) -> str:
    """Build the query that ranks the proposed actions in ``actions_table``.

    The row count grows with the number of doctors, so narrow score buckets are ranked in parallel
    and offset by the row count of all higher buckets. The score type allows only about 80,000
    buckets.
    """
    return f"""
        WITH banded AS (SELECT *, {_SCORE_BUCKET_SQL} AS band FROM {actions_table}),
        bands AS (
            SELECT band, sum(count(*)) OVER (ORDER BY band DESC) - count(*) AS above
            FROM banded
            GROUP BY band
        )
        SELECT /*+ BROADCAST(bands) */
            int(above + row_number() OVER (PARTITION BY banded.band ORDER BY {_PRIORITY_ORDER}))
                AS priority_rank,
            {_OUTPUT_COLUMNS}
        FROM banded JOIN bands ON banded.band <=> bands.band
    """


def _build_proposal_sql(rule: OpportunityRule) -> str:
    return f"""
        CASE WHEN grain = '{" ".join(sorted(rule.grain))}' AND ({rule.condition}) THEN struct(
            {sql_text(rule.area)} AS opportunity_area,
            {rule.issue} AS business_issue,
            {sql_text(rule.metric)} AS metric_name,
            CAST({rule.metric} AS {_SCORE_TYPE}) AS metric_value,
            CAST({rule.score} AS {_SCORE_TYPE}) AS priority_score,
            {sql_text(rule.recommendation)} AS recommendation
        ) END
    """


def run_no_show_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specialties that would benefit from reminders."""
    return find_opportunities(read_slot_fact(spark, data_dir), [no_show_rule()])


def run_leakage_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinics that would benefit from waitlists and deposits."""
    return find_opportunities(read_slot_fact(spark, data_dir), [leakage_rule()])


def run_utilization_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the underutilized schedules that need review."""
    return find_opportunities(read_slot_fact(spark, data_dir), [utilization_rule()])


def run_access_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specialties that would benefit from more capacity."""
    return find_opportunities(read_slot_fact(spark, data_dir), [access_rule()])


def run_action_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all proposed actions by priority and publish them as v_action_opportunities."""
    return publish_view(
        "action_opportunities", action_opportunities(read_slot_fact(spark, data_dir))
    )


def run_action_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priority actions."""
    return action_shortlist(read_slot_fact(spark, data_dir))
