"""Tests that streaming jobs match the batch results across restarts and failures."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slotwise import read_tables
from slotwise.operators import skew
from slotwise.schema import CSV_LINES, FEED, PATIENTS, SLOTS
from slotwise.sources.store import Store
from slotwise.streaming import ingest, live_tables
from slotwise.streaming.feeds import FeedChangedError, backfill, read_folder_stream
from tests.networks import make_edge_case_network, make_booking, make_small_network
from tests.support import (
    SimulatedJobFailure,
    make_arrow_table,
    assert_matches_sql,
    months_read,
    run_reference_sql,
    stop_at,
    collect_as_strings,
    write_csv_file,
)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


def write_inbox_file(inbox, table, rows):
    pq.write_table(
        make_arrow_table(table, rows), inbox / f"{len(list(inbox.iterdir()))}.parquet"
    )


def read_tables_with_streaming_feed(spark, data_dir, inbox):
    feed_stream = read_folder_stream(spark, str(inbox), FEED, files_per_batch=1)
    return replace(read_tables(spark, data_dir), appointments_raw=feed_stream)


def test_batches_are_applied_exactly_once_across_failures(
    spark, awkward_dir, inbox, output_dir, monkeypatch
):
    def run_stream():
        tables = read_tables_with_streaming_feed(spark, awkward_dir, inbox)
        live_tables.start_appointments_clean(tables, output_dir).awaitTermination()

    def commit_and_fail(store, original_commit=Store.commit, **metadata):
        original_commit(store, **metadata)
        raise SimulatedJobFailure

    feed = make_edge_case_network()["appointments_raw"][::-1]
    write_inbox_file(inbox, FEED, feed[:1000])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", commit_and_fail)
        run_stream()
    write_inbox_file(inbox, FEED, feed[1000:])
    with stop_at(monkeypatch, Store, "commit"), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()

    stored_df = live_tables.read_live_appointments(Store(spark, output_dir))
    assert_matches_sql(stored_df, "stream_appointments_clean", awkward_dir)


def test_corrected_booking_removes_patient_from_repeat_no_shows(
    spark, small_dir, inbox, output_dir
):
    def ingest_and_get_no_shows(*rows):
        write_inbox_file(inbox, FEED, rows)
        tables = read_tables_with_streaming_feed(spark, small_dir, inbox)
        live_tables.start_repeat_no_shows(tables, output_dir).awaitTermination()
        return sorted(
            collect_as_strings(live_tables.repeat_no_shows(Store(spark, output_dir)))
        )

    no_shows = [
        make_booking(n, n, "2025-01-01", "no_show", 1 + n % 2, fee=None)
        for n in (1, 5, 2, 6)
    ]
    assert ingest_and_get_no_shows(*no_shows) == [
        "1 2 2 300.00 2025-01-06 2025-04-04",
        "2 2 2 400.00 2025-01-06 2025-02-03",
    ]
    correction = make_booking(5, 5, "2025-01-01", "attended", patient=2)
    assert ingest_and_get_no_shows(correction) == ["1 2 2 300.00 2025-01-06 2025-04-04"]


@pytest.mark.parametrize(
    ("name", "run"),
    [
        ("stream_feed_quality", live_tables.run_stream_feed_quality),
        ("stream_monthly_kpis", live_tables.run_stream_monthly_kpis),
    ],
)
def test_interrupted_backfill_resumes(
    spark, awkward_dir, output_dir, monkeypatch, name, run
):
    with stop_at(monkeypatch, Store, "commit", call=3), pytest.raises(
        StreamingQueryException
    ):
        run(spark, awkward_dir, output_dir)
    assert Store(spark, output_dir).notes["batch_id"] == 0
    assert_matches_sql(run(spark, awkward_dir, output_dir), name, awkward_dir)


@pytest.mark.parametrize(
    ("suffix", "files"), [("parquet", 1), ("parquet", 2), ("parquet", 3), ("csv", 1)]
)
def test_rerun_ingests_new_files_and_rejects_modified_files(
    spark, tmp_path, output_dir, monkeypatch, suffix, files
):
    data_dir = tmp_path / "my data"
    feed = make_small_network()["appointments_raw"]
    folder = data_dir / f"{FEED.name}.{suffix}"
    folder.mkdir(parents=True)
    for table in (SLOTS, PATIENTS):
        arrow_table = make_arrow_table(table, make_small_network()[table.name])
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")

    def write_feed_file(file_index, rows):
        if suffix == "csv":
            write_csv_file(folder / f"{file_index}.csv", FEED, rows)
        else:
            pq.write_table(
                make_arrow_table(FEED, rows), folder / f"{file_index}.parquet"
            )

    def run_and_count_rows():
        quality_df = live_tables.run_stream_feed_quality(
            spark, str(data_dir), output_dir
        )
        return sum(row.raw_rows for row in quality_df.collect())

    for file_index in range(files):
        write_feed_file(file_index, feed[file_index:6:files])
    assert run_and_count_rows() == 6
    write_feed_file(files, feed[6:])
    with stop_at(monkeypatch, Store, "commit"), pytest.raises(SimulatedJobFailure):
        run_and_count_rows()
    assert (run_and_count_rows(), run_and_count_rows()) == (10, 10)
    write_feed_file(0, feed)
    with pytest.raises(FeedChangedError, match=f"0.{suffix}"):
        run_and_count_rows()


def test_batches_are_bounded_by_bytes(spark, small_dir, output_dir):
    row_counts, store = [], Store(spark, output_dir)
    backfill(small_dir, FEED, store, min_batches=5)
    writer = backfill(
        small_dir, FEED, store, min_batches=1, batch_bytes=3000
    ).writeStream
    counting_writer = writer.foreachBatch(
        lambda batch_df, _: row_counts.append(batch_df.count())
    )
    counting_writer.trigger(availableNow=True).start().awaitTermination()
    assert row_counts == [2] * 5


def test_batch_reads_only_affected_month_partitions(
    spark, small_dir, inbox, output_dir, monkeypatch
):
    def ingest_rows(rows):
        write_inbox_file(inbox, FEED, rows)
        live_tables.start_monthly_kpis(
            read_tables_with_streaming_feed(spark, small_dir, inbox), output_dir
        ).awaitTermination()

    feed = make_small_network()["appointments_raw"]
    ingest_rows(feed[:-1])
    ingest_rows(feed[:-1])
    with months_read(monkeypatch) as partitions_read:
        ingest_rows(feed[-1:])
    assert (
        partitions_read["appointments"]
        == partitions_read["appointments_superseded"]
        == {"2025-04-01"}
    )
    assert partitions_read["booked_slots"] == {"2025-05-01"}
    kpis_df = Store(spark, output_dir).read("clinic_monthly_kpis")
    assert_matches_sql(kpis_df, "stream_monthly_kpis", small_dir)


def test_small_batches_prefilter_large_tables_without_changing_result(
    spark, sample_dir, monkeypatch
):
    was_filtered = []

    def narrow_to_spy(
        parent_df, batch_df, key, original_narrow_to=live_tables.narrow_to
    ):
        result_df = original_narrow_to(parent_df, batch_df, key)
        was_filtered.append(result_df is not parent_df)
        return result_df

    # One third of the sample feed is below this threshold; the sample slots table exceeds it.
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 400_000)
    monkeypatch.setattr(live_tables, "narrow_to", narrow_to_spy)
    kpis_df = live_tables.run_stream_monthly_kpis(spark, sample_dir)
    assert_matches_sql(kpis_df, "stream_monthly_kpis", sample_dir)
    assert sum(was_filtered) >= 3


def test_every_booking_line_is_accepted_or_quarantined_once(
    spark, awkward_dir, inbox, output_dir
):
    lines = make_edge_case_network()["csv_lines"]
    for batch_lines in (lines[1::2], [], lines[::2]):
        write_inbox_file(inbox, CSV_LINES, batch_lines)
        stream = read_folder_stream(spark, str(inbox), CSV_LINES)
        ingest.start_feed_ingest(stream, output_dir).awaitTermination()

    assert_matches_sql(
        ingest.read_ingested_feed(spark, output_dir), "stream_feed_ingest", awkward_dir
    )
    expected_quarantined = [
        (row["line_id"], row["delivery_id"], row["fault"], row["line_text"])
        for row in run_reference_sql("record_faults", awkward_dir).to_pylist()
        if row["table_name"] == FEED.name and row["fault"]
    ]
    quarantined = ingest.read_quarantined_lines(spark, output_dir).collect()
    assert expected_quarantined and sorted(quarantined) == sorted(expected_quarantined)
