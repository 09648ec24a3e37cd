"""Planned capacity: business calendar, weekly rosters, slot generation and slot quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    transform,
    when,
)

from slotwise.functions.arithmetic import ratio
from slotwise.functions.dates import (
    explode_date_range,
    weekday_name,
    weekday_on_or_after,
)
from slotwise.operators.intervals import find_overlapping_pairs
from slotwise.operators.numbering import with_row_number
from slotwise.schema import DOCTORS, SLOTS, SPECIALTIES
from slotwise.sources.inputs import read_table

WORKDAYS_PER_WEEK = 5

# Working days per week, by employment type.
ROSTERED_DAYS = {"full_time": 3, "part_time": 2, "contract": 2}

# The hours at which visits start.
VISIT_HOURS = (8, 9, 10, 11, 13, 14, 15, 16)

# Number of days from year 1 through year 9999.
_CALENDAR_DAYS = date.max.toordinal()


def build_business_calendar(slots: DataFrame) -> DataFrame:
    """Return every Monday-to-Friday date in the slot date range, including holidays."""
    return (
        _get_slot_date_range(slots)
        .select(explode_date_range("period.first", "period.last").alias("day"))
        .filter(F.weekday("day") < WORKDAYS_PER_WEEK)
        .withColumn("weekday_name", weekday_name("day"))
    )


def roster_weekdays() -> Column:
    """Return an array of a doctor's rostered weekdays (Monday is 0).

    The roster uses every second workday, starting at an offset derived from ``doctor_id``.
    The array is empty for an employment type without a roster.
    """
    day_count_cases = (
        when(col("employment_type") == employment_type, n)
        for employment_type, n in ROSTERED_DAYS.items()
    )
    days_per_week = coalesce(*day_count_cases, lit(0))
    first_weekday = pmod("doctor_id", WORKDAYS_PER_WEEK).cast("int")
    offsets = lit(list(range(0, 2 * WORKDAYS_PER_WEEK, 2)))
    return transform(
        F.slice(offsets, 1, days_per_week),
        lambda offset: (first_weekday + offset) % WORKDAYS_PER_WEEK,
    )


def doctor_roster(doctors: DataFrame) -> DataFrame:
    """Return one row per doctor and rostered weekday."""
    return doctors.select("doctor_id", explode(roster_weekdays()).alias("weekday"))


def assign_doctor_numbers(
    doctors: DataFrame, existing_numbers: DataFrame | None = None
) -> DataFrame:
    """Map each ``doctor_id`` to a sequential ``doctor_number``, preserving existing assignments."""
    doctor_ids = doctors.select("doctor_id")
    if existing_numbers is None:
        return with_row_number(doctor_ids, ["doctor_id"], "doctor_number")
    new_numbers = with_row_number(
        doctor_ids.join(existing_numbers, "doctor_id", "anti"),
        ["doctor_id"],
        "doctor_number",
    )
    return existing_numbers.unionByName(
        new_numbers.withColumn(
            "doctor_number", new_numbers.doctor_number + existing_numbers.count()
        )
    )


def expand_slots(
    doctors: DataFrame,
    specialties: DataFrame,
    start_date: date,
    end_date: date,
    hours: Sequence[int] = VISIT_HOURS,
    doctor_numbers: DataFrame | None = None,
) -> DataFrame:
    """Generate an available slot per doctor, rostered date and hour in the inclusive date range.

    Holidays and active dates are ignored. ``slot_id`` encodes the date, hour and doctor number,
    since doctor ids may already use all 64 bits. Pass the stored output of
    ``assign_doctor_numbers`` as ``doctor_numbers`` to keep slot ids stable when doctors are added
    or removed.
    """
    doctor_details = doctors.join(specialties, "specialty_id").select(
        "doctor_id",
        "clinic_id",
        "specialty_id",
        "employment_type",
        "visit_duration_min",
    )
    # Each row explodes into several hundred, which Spark cannot predict when sizing partitions.
    num_partitions = int(doctors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doctor_day_index = expr(
        f"doctor_number * {_CALENDAR_DAYS} + datediff(slot_date, DATE '0001-01-01')"
    )
    weekly_dates = explode_date_range(
        weekday_on_or_after(lit(start_date), "weekday"), lit(end_date), step=7
    )
    return (
        doctor_details.join(
            (
                assign_doctor_numbers(doctors)
                if doctor_numbers is None
                else doctor_numbers
            ),
            "doctor_id",
        )
        .repartition(num_partitions, "doctor_id")
        .withColumn("weekday", explode(roster_weekdays()))
        .withColumn("slot_date", weekly_dates)
        .withColumn("slot_hour", explode(lit(list(hours)).cast("array<tinyint>")))
        .withColumn(
            "slot_start", expr("slot_date::timestamp_ntz + slot_hour * INTERVAL 1 HOUR")
        )
        .withColumns(
            {
                "slot_id": doctor_day_index * 24 + col("slot_hour"),
                "slot_end": _planned_end(),
                "weekday_name": weekday_name("slot_date"),
                "is_available": lit(1).cast("tinyint"),
            }
        )
        .select(SLOTS.columns)
    )


def roster_coverage(doctors: DataFrame, slots: DataFrame) -> DataFrame:
    """Compare each doctor's rostered days in the slot date range with their available days."""
    rosters = doctors.withColumn("period", _get_slot_date_range(slots).scalar()).select(
        "doctor_id",
        roster_weekdays().alias("weekdays"),
        greatest("active_from", "period.first").alias("first"),
        # Null if there are no slots, in which case no day is rostered.
        expr("if(active_to < period.last, active_to, period.last)").alias("last"),
    )

    def add_weekday_count(acc: Column, weekday: Column) -> Column:
        occurrences = (
            floor(datediff("last", weekday_on_or_after("first", weekday)) / 7) + 1
        )
        return acc + greatest(occurrences, lit(0))

    rostered_days = aggregate("weekdays", expr("0L"), add_weekday_count)
    available_dates = (
        slots.filter("is_available = 1").select("doctor_id", "slot_date").distinct()
    )
    is_covered = "slot_date BETWEEN first AND last AND array_contains(weekdays, weekday(slot_date))"
    return (
        rosters.withColumn("rostered_days", rostered_days)
        .join(available_dates, "doctor_id", "left")
        .groupBy("doctor_id", "rostered_days")
        .agg(
            expr(f"count_if({is_covered})").alias("covered_days"),
            expr(f"count(slot_date) - count_if({is_covered})").alias("extra_days"),
        )
        .withColumn("coverage_rate", ratio("covered_days", "rostered_days"))
    )


def find_doctor_slot_overlaps(slots: DataFrame) -> DataFrame:
    """Return pairs of overlapping slots for the same doctor, with the overlap interval."""
    intervals = slots.selectExpr(
        "doctor_id AS key", "slot_id AS id", "slot_start AS start", "slot_end AS end"
    )
    return find_overlapping_pairs(intervals).toDF(
        "doctor_id", "slot_id", "other_slot_id", "overlap_start", "overlap_end"
    )


def slot_consistency_audit(
    slots: DataFrame, doctors: DataFrame, specialties: DataFrame
) -> DataFrame:
    """Return one row per slot and failed check against its start time, specialty or doctor."""
    # Checks that depend on a missing doctor or specialty evaluate to null and are not reported.
    issue_conditions = {
        "date_mismatch": expr("slot_date <> date(slot_start)"),
        "hour_mismatch": expr("slot_hour <> hour(slot_start)"),
        "weekday_mismatch": col("weekday_name") != weekday_name("slot_start"),
        "duration_mismatch": col("slot_end") != _planned_end(),
        "other_clinic": expr("clinic_id <> doctor.clinic_id"),
        "other_specialty": expr("specialty_id <> doctor.specialty_id"),
        "doctor_inactive": expr(
            "slot_date < doctor.active_from OR slot_date > doctor.active_to"
        ),
        "missing_doctor": isnull("doctor"),
        "missing_specialty": isnull("visit_duration_min"),
    }
    doctor_struct = struct(
        "clinic_id", "specialty_id", "active_from", "active_to"
    ).alias("doctor")
    detected_issues = array(
        *(when(condition, issue) for issue, condition in issue_conditions.items())
    )
    return (
        slots.join(doctors.select("doctor_id", doctor_struct), "doctor_id", "left")
        .join(specialties, "specialty_id", "left")
        .select("slot_id", explode(detected_issues).alias("issue"), "doctor_id")
        .filter("issue IS NOT NULL")
    )


def _get_slot_date_range(slots: DataFrame) -> DataFrame:
    """Return one row with a ``period`` struct of the ``first`` and ``last`` slot dates."""
    return slots.selectExpr(
        "struct(min(slot_date) AS first, max(slot_date) AS last) AS period"
    )


def _planned_end() -> Column:
    return expr("slot_start + make_dt_interval(0, 0, visit_duration_min)")


def run_business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business calendar for the slot date range."""
    return build_business_calendar(read_table(spark, data_dir, SLOTS))


def run_doctor_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each doctor's weekly roster."""
    return doctor_roster(read_table(spark, data_dir, DOCTORS))


def run_roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each doctor's available days cover their roster."""
    return roster_coverage(
        read_table(spark, data_dir, DOCTORS), read_table(spark, data_dir, SLOTS)
    )


def run_doctor_slot_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping slots, which overstate a doctor's capacity."""
    return find_doctor_slot_overlaps(read_table(spark, data_dir, SLOTS))


def run_slot_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots whose fields are inconsistent with each other, their specialty or their doctor."""
    inputs = (
        read_table(spark, data_dir, table) for table in (SLOTS, DOCTORS, SPECIALTIES)
    )
    return slot_consistency_audit(*inputs)
