"""Tests for model accuracy on holdout data and for data leakage from the holdout set."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, when

from slotwise import read_tables
from slotwise.models import demand, no_shows, segments
from slotwise.models.solver import ConvergenceError, Solver
from slotwise.plans.cleaning import read_clean_appointments
from slotwise.schema import BOOKING_KEY
from slotwise.sources.scratch import stage
from tests.networks import make_booking, slot, make_small_network
from tests.support import run_reference_sql, write_tables

CUTOFF_DATE = date(2025, 10, 1)
FIRST_WEEK = date(2025, 10, 6)


@pytest.fixture(scope="module")
def clean(spark, sample_dir):
    return stage(read_clean_appointments(spark, sample_dir))


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (
        (rank_sum - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def log_loss(labels, scores):
    return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))


def without_bookings_from(tables, cutoff_date):
    earlier_slots_df = tables.slots.where(col("slot_date") < cutoff_date)
    feed_df = tables.appointments_raw.join(earlier_slots_df, "slot_id", "semi")
    return replace(tables, appointments_raw=feed_df)


def test_risk_factors_match_reference_logistic_regression(clean):
    appointments = clean.toPandas()
    features = pd.get_dummies(
        appointments.specialty_name, prefix="specialty", prefix_sep=":"
    ).assign(
        first_time=appointments.patient_type == "first_time",
        long_lead=appointments.booking_lead_days > 21,
        monday_morning=appointments.weekday_name + appointments.time_block
        == "Mondaymorning",
        friday_afternoon=appointments.weekday_name + appointments.time_block
        == "Fridayafternoon",
        mobile_app=appointments.source_channel == "mobile_app",
        intercept=True,
    )
    x = features.to_numpy(float)
    y = appointments.is_no_show.to_numpy()
    l2_penalty = np.where(features.columns == "intercept", 0, 0.001)
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(l2_penalty)
        weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + l2_penalty * weights
        )

    result = no_shows.estimate_no_show_risk_factors(clean).toPandas().set_index("term")
    assert result.appointments.to_dict() == features.sum().to_dict()
    assert result.odds_ratio[features.columns].to_numpy() == pytest.approx(
        np.exp(weights), rel=0.002
    )


def test_risk_scores_beat_base_rate_without_label_leakage(clean):
    predictions = (
        no_shows.predict_no_show_risk(clean, CUTOFF_DATE)
        .orderBy(*BOOKING_KEY)
        .toPandas()
    )
    labels = predictions.is_no_show
    scores = predictions.no_show_probability
    is_training = col("slot_date") < CUTOFF_DATE
    base_rate = clean.where(is_training).agg(avg("is_no_show")).first()[0]
    assert len(predictions) == clean.where(~is_training).count()
    assert area_under_roc(labels, scores) > 0.62
    assert log_loss(labels, scores) < 0.975 * log_loss(labels, base_rate)

    relabeled_df = clean.withColumn(
        "is_no_show", when(is_training, col("is_no_show")).otherwise(1)
    )
    rescored = (
        no_shows.predict_no_show_risk(relabeled_df, CUTOFF_DATE)
        .orderBy(*BOOKING_KEY)
        .toPandas()
    )
    assert np.allclose(rescored.no_show_probability, scores, rtol=0, atol=1e-9)


def test_fill_scores_beat_base_rate_without_data_leakage(spark, sample_dir):
    tables = read_tables(spark, sample_dir)
    slots = (
        run_reference_sql("slot_fact", sample_dir)
        .to_pandas()
        .drop_duplicates("slot_id")
    )
    slots = slots[slots.is_available == 1]
    predictions = (
        demand.predict_slot_fill(tables, CUTOFF_DATE).orderBy("slot_id").toPandas()
    )
    labels = predictions.is_booked
    scores = predictions.fill_probability
    assert list(predictions.slot_id) == sorted(
        slots.slot_id[slots.slot_date >= CUTOFF_DATE]
    )
    assert area_under_roc(labels, scores) > 0.64
    base_rate = slots.is_booked[slots.slot_date < CUTOFF_DATE].mean()
    assert log_loss(labels, scores) < 0.96 * log_loss(labels, base_rate)

    rescored_df = demand.predict_slot_fill(
        without_bookings_from(tables, CUTOFF_DATE), CUTOFF_DATE
    ).orderBy("slot_id")
    assert np.allclose(
        rescored_df.toPandas().fill_probability, scores, rtol=0, atol=1e-9
    )


def test_forecast_beats_recent_mean_without_data_leakage(spark, sample_dir, clean):
    service_key = ["clinic_id", "specialty_id"]

    def run_forecast(tables):
        forecast = demand.forecast_weekly_demand(tables, FIRST_WEEK).toPandas()
        return forecast.sort_values([*service_key, "week_start"]).set_index(service_key)

    def count_appointments(offset_days, num_days):
        start_date = FIRST_WEEK + timedelta(offset_days)
        window_rows = appointments[
            appointments.slot_date.between(
                start_date, start_date + timedelta(num_days - 1)
            )
        ]
        return window_rows.groupby(service_key).size()

    appointments = clean.toPandas()
    tables = read_tables(spark, sample_dir)
    forecast = run_forecast(tables)
    assert list(forecast.index) == list(
        count_appointments(-9999, 9999).index.repeat(12)
    )
    last_week_actuals = forecast[
        forecast.week_start == FIRST_WEEK + timedelta(77)
    ].actual_appointments
    assert list(last_week_actuals) == list(
        count_appointments(77, 7).reindex(last_week_actuals.index, fill_value=0)
    )
    recent_mean = count_appointments(-56, 56).reindex(forecast.index, fill_value=0) / 8
    absolute_error = (
        (forecast.forecast_appointments - forecast.actual_appointments).abs().sum()
    )
    assert (
        absolute_error < 0.7 * (recent_mean - forecast.actual_appointments).abs().sum()
    )
    history_only_forecast = run_forecast(without_bookings_from(tables, FIRST_WEEK))
    assert list(history_only_forecast.forecast_appointments) == list(
        forecast.forecast_appointments
    )


def test_segments_are_compact_and_converged(clean):
    patients = (
        segments.segment_patients(clean).toPandas().set_index("patient_id").sort_index()
    )
    by_patient = clean.toPandas().groupby("patient_id")
    assert patients.appointments.to_dict() == by_patient.size().to_dict()
    features = by_patient[["is_no_show", "is_cancelled", "booking_lead_days"]].mean()
    assert np.allclose(
        patients[["no_show_share", "cancel_share", "mean_lead_days"]], features
    )

    features["size"] = np.log(patients.appointments)
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(patients.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == patients.segment).mean() > 0.97
    squared_errors = squared_distances[
        np.arange(len(scaled_features)), patients.segment
    ]
    assert squared_errors.sum() < 0.5 * (scaled_features**2).to_numpy().sum()


def test_models_handle_single_class_and_unseen_categories(spark, tmp_path):
    network = make_small_network() | {
        "slots": [
            slot(1, "2025-01-06 09:00"),
            slot(2, "2025-11-01 19:00", 30, 2, 2, 2),
        ],
        "appointments_raw": [
            make_booking(1, 1, "2025-01-01"),
            make_booking(2, 2, "2025-01-01"),
        ],
    }
    input_dir = write_tables(tmp_path, network)
    assert no_shows.run_no_show_risk_factors(spark, input_dir).collect() == []
    assert (
        0
        < no_shows.run_no_show_risk_scores(spark, input_dir).first().no_show_probability
        < 1
    )
    assert (
        0 < demand.run_slot_fill_scores(spark, input_dir).first().fill_probability < 1
    )
    assert segments.run_patient_segments(spark, input_dir).first().segment == 0


def test_constant_features_have_no_effect(spark, tmp_path):
    bookings = [
        make_booking(n, 3, "2025-01-09", "no_show" if n < 2 else "attended")
        for n in range(10)
    ]
    input_dir = write_tables(
        tmp_path, make_small_network() | {"appointments_raw": bookings}
    )
    odds_ratios = {
        row[:2]: row[2]
        for row in no_shows.run_no_show_risk_factors(spark, input_dir).collect()
    }
    all_zero_terms = {
        (term, 0): 1
        for term in ("first_time", "long_lead", "monday_morning", "mobile_app")
    }
    all_one_terms = {
        ("friday_afternoon", 10): 1,
        ("specialty:Skin", 10): 1,
        ("intercept", 10): 2 / 8,
    }
    assert odds_ratios == pytest.approx(all_zero_terms | all_one_terms)


def test_fewer_patients_than_segments(spark, small_dir):
    patients = segments.run_patient_segments(spark, small_dir).collect()
    assert sorted(patient.segment for patient in patients) == [0, 1]


def test_models_return_no_rows_for_empty_input(spark, empty_dir):
    for run_model in (
        no_shows.run_no_show_risk_factors,
        no_shows.run_no_show_risk_scores,
        demand.run_slot_fill_scores,
        demand.run_weekly_demand_forecast,
        segments.run_patient_segments,
    ):
        assert run_model(spark, empty_dir).collect() == []


def test_fit_raises_when_not_converged(spark, sample_dir, clean):
    limited_solver = Solver(tolerance=1e-6, max_steps=3)
    with pytest.raises(ConvergenceError):
        no_shows.predict_no_show_risk(clean, CUTOFF_DATE, limited_solver)
    with pytest.raises(ConvergenceError):
        demand.predict_slot_fill(
            read_tables(spark, sample_dir), CUTOFF_DATE, limited_solver
        )
    with pytest.raises(ConvergenceError):
        segments.segment_patients(clean, solver=limited_solver)
