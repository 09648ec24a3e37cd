"""Test the row-level column functions."""

import csv
import io
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from slotwise.functions import bookings
from slotwise.functions.arithmetic import ratio
from slotwise.functions.csv_fields import split_fields
from slotwise.functions.dates import time_block
from slotwise.functions.text import fold

hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def apply_rule(spark, rule, values):
    df = spark.range(1).select(explode(lit(list(values))).alias("value"))
    return [row[0] for row in df.select(rule("value")).collect()]


@pytest.mark.parametrize(
    ("rule", "canonical", "tokens"),
    [
        (bookings.standardize_status, "attended", "completed complete checked_in"),
        (bookings.standardize_status, "no_show", "noshow no-show"),
        (bookings.standardize_status, "cancelled", "canceled cancel"),
        (bookings.standardize_status, "late_cancelled", "late_canceled late_cancel"),
        (bookings.standardize_channel, "web", "online"),
        (bookings.standardize_channel, "mobile_app", "mobile app"),
        (bookings.standardize_channel, "phone", "phone_call call_center"),
        (bookings.standardize_channel, "referral", "doctor_referral"),
        (bookings.standardize_channel, "walk_in", "walk-in front_desk"),
    ],
)
def test_standardizes_synonyms_ignoring_case_and_padding(
    spark, rule, canonical, tokens
):
    variants = [
        variant
        for token in (canonical, *tokens.split())
        for variant in (token, token.upper(), f"  {token.replace('_', ' ').title()} ")
    ]
    assert set(apply_rule(spark, rule, variants)) == {canonical}


def test_unrecognized_values_map_to_unknown(spark):
    statuses = ["no  show", "\tattended", "attended\xa0", "cancéled", "", None]
    assert set(apply_rule(spark, bookings.standardize_status, statuses)) == {"unknown"}
    channels = apply_rule(
        spark, bookings.standardize_channel, ["mobile-app", "Walk-in"]
    )
    assert channels == ["unknown", "walk_in"]


def test_time_block_boundaries(spark):
    blocks = apply_rule(spark, time_block, [11, 12, 16, 17])
    assert blocks == ["morning", "afternoon", "afternoon", "evening"]


def test_fold_normalizes_only_case_and_accents(spark):
    assert set(apply_rule(spark, fold, ["Réglé", "REGLE", "réglé", "rệgle"])) == {
        "regle"
    }
    assert len(set(apply_rule(spark, fold, ["ΟΔΌΣ", "οδοσ", "οδός"]))) == 1
    distinct_values = ["a b", "a\xa0b", "a\tb", "a-b", "a_b", "ab", "ab ", "a\x01b"]
    assert apply_rule(spark, fold, distinct_values) == distinct_values


def test_ratio_rounds_the_exact_quotient_half_away_from_zero(spark):
    small_values = range(-60, 61)
    near_tie_values = range(10**11 - 1, 10**11 + 2)
    cases = {
        32: small_values,
        800: small_values,
        20_000: small_values,
        -3: small_values,
        2 * 10**15: near_tie_values,
    }
    for denominator, numerators in cases.items():
        exact = [Decimal(numerator) / denominator for numerator in numerators]
        rounded = apply_rule(
            spark, partial(ratio, denominator=str(denominator)), numerators
        )
        assert rounded == [
            value.quantize(Decimal("0.0001"), ROUND_HALF_UP) for value in exact
        ]
    assert apply_rule(spark, partial(ratio, denominator="0"), [1]) == [None]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a é",\n\\📚', max_size=6), min_size=1, max_size=6), min_size=8
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert apply_rule(spark, split_fields, map(to_csv_line, records)) == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    malformed_lines = ['"open', 'a,mid"dle', '"a"b', ' "a"', '"a""', "a\nb", "a,b\n"]
    assert apply_rule(spark, split_fields, malformed_lines) == [None] * len(
        malformed_lines
    )
