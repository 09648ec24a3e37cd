"""Tests for the table store, file readers, scratch storage and CLI."""

import csv
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from slotwise.cli import discover_queries, main
from slotwise.schema import CSV_LINES, FEED
from slotwise.sources.csv_files import read_csv
from slotwise.sources.deliveries import read_lines
from slotwise.sources.files import exists
from slotwise.sources.keyed import KeyedTable, read_current_tables
from slotwise.sources.scratch import interim_tables, create_scratch_dir, stage
from slotwise.sources.store import Store, open_store
from tests.networks import make_booking, make_delivery_lines, make_small_network
from tests.support import (
    to_multiset,
    make_dataframe,
    settings,
    collect_as_strings,
    write_csv_file,
)


def test_writes_are_invisible_until_committed(spark, output_dir):
    writer = Store(spark, output_dir)
    snapshot_df = writer.save("numbers", spark.range(2))
    writer.replace("numbers", spark.range(5))
    writer.append("numbers", spark.range(1))
    assert Store(spark, output_dir).read("numbers").count() == 2
    writer.commit(reason="more")
    reader = Store(spark, output_dir)
    assert (reader.read("numbers").count(), reader.notes) == (6, {"reason": "more"})
    assert snapshot_df.count() == 2


def test_second_concurrent_writer_fails(spark, output_dir):
    first_writer = Store(spark, output_dir)
    second_writer = Store(spark, output_dir)
    first_writer.save("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        second_writer.save("numbers", spark.range(5))
    assert Store(spark, output_dir).read("numbers").count() == 2


def test_jobs_cannot_share_a_store(spark, output_dir):
    open_store(spark, output_dir, "load_tables").commit()
    with pytest.raises(ValueError, match="output of load_tables"):
        open_store(spark, output_dir, "save_tables")


def test_only_folders_of_earlier_versions_are_superseded(spark, output_dir):
    store = Store(spark, output_dir)
    spark.range(1).write.csv(store.reserve("csv"))
    store.save("numbers", spark.range(1))
    first_version_folders = store.folders("numbers")
    store.save("numbers", spark.range(2))
    store.replace("numbers", spark.range(3))
    assert Store(spark, output_dir).superseded_folders() == first_version_folders


def test_replace_months_overwrites_only_affected_partitions(spark, tmp_path):
    def make_visits(*days):
        return spark.createDataFrame(
            [(date.fromisoformat(day),) for day in days], "day date"
        )

    store = Store(spark, str(tmp_path / "a folder with spaces"))
    store.replace_months(
        "visits", make_visits("2025-01-05", "2025-02-05", "2025-02-06"), "day"
    )
    store.replace_months("visits", make_visits("2025-02-28", "2025-03-01"), "day")
    assert sorted(collect_as_strings(store.read("visits"))) == [
        "2025-01-05",
        "2025-02-28",
        "2025-03-01",
    ]
    assert collect_as_strings(
        store.read("visits", [date(2025, 3, 1), date(2025, 4, 1)])
    ) == ["2025-03-01"]


def test_upserts_append_until_changed_partitions_are_compacted(spark, output_dir):
    table = KeyedTable(Store(spark, output_dir), "bookings", compact_after=2)
    january = [date(2025, 1, 1)]
    february = [date(2025, 2, 1)]

    def upsert(*rows):
        batch_df = make_dataframe(spark, FEED, rows)
        table.upsert(batch_df, lambda stored_df: batch_df)
        table.store.commit()
        return sorted(
            collect_as_strings(table.read(), "appointment_id", "expected_fee")
        )

    upsert(
        make_booking(1, 1, "2025-01-05", fee=1), make_booking(2, 1, "2025-02-05", fee=1)
    )
    january_folders = table.store.folders("bookings", january)
    for fee, expected_folder_count in ((2, 2), (3, 3), (4, 2)):
        assert upsert(make_booking(2, 1, "2025-02-05", fee=fee)) == [
            "1 1.00",
            f"2 {fee}.00",
        ]
        assert len(table.store.folders("bookings", february)) == expected_folder_count
    assert table.store.folders("bookings", january) == january_folders


def test_upsert_can_delete_keys_from_unpartitioned_table(spark, output_dir):
    table = KeyedTable(
        Store(spark, output_dir), "even", ["id"], dated_by=None, compact_after=1
    )
    for key_count, predicate, expected_count in (
        (9, "true", 9),
        (4, "id = 0", 6),
        (2, "true", 7),
    ):
        table.upsert(
            spark.range(key_count), lambda _: spark.range(key_count).filter(predicate)
        )
        table.store.commit()
        assert (
            read_current_tables(Store(spark, output_dir))["even"].count()
            == expected_count
        )


@pytest.mark.parametrize(
    "dialect", [{}, {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}]
)
def test_read_csv_preserves_line_breaks_across_splits(spark, tmp_path, dialect):
    edge_cases = [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "x\r",
        "\n\n",
        '"\n""\n"',
        "long\n" * 300,
        " é ",
        None,
    ]
    feed = [
        (1, 1, 1, "2025-03-09 02:30:00", text, text, text, "1.50", text)
        for text in edge_cases * 9
    ]
    write_csv_file(tmp_path / "feed.csv", FEED, feed, **dialect)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert to_multiset(
            read_csv(spark, f"{tmp_path}/feed.csv", FEED)
        ) == to_multiset(make_dataframe(spark, FEED, feed))


@pytest.mark.parametrize(
    ("header", "records", "complaint"),
    [
        (FEED.columns[::-1], "", "Wrong CSV header"),
        (FEED.columns, "1,2,3\n", "MALFORMED_RECORD"),
        (FEED.columns, '1,1,1,2025-01-01 08:00:00,,,,,5" nail\n' * 2, "Stray quote"),
    ],
)
def test_read_csv_raises_on_malformed_file(spark, tmp_path, header, records, complaint):
    (tmp_path / "feed.csv").write_text(f"{','.join(header)}\n{records}")
    with pytest.raises((PySparkException, Py4JJavaError), match=complaint):
        read_csv(spark, f"{tmp_path}/feed.csv", FEED).collect()


def test_read_lines_assigns_line_numbers_across_splits(spark, tmp_path):
    network = make_small_network()
    network["slots"][3:3] = ["", *network["slots"] * 20]
    lines = make_delivery_lines({7: network, 12: make_small_network()})
    for _, delivery_id, file_name, _, text in lines:
        folder = tmp_path / "deliveries" / str(delivery_id)
        folder.mkdir(parents=True, exist_ok=True)
        with open(folder / file_name, "ab") as file:
            file.write(text.encode() + (b"\r\n" if delivery_id == 7 else b"\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.dtypes == [(field.name, field.type) for field in CSV_LINES.fields]
    assert to_multiset(lines_df.drop("line_id")) == to_multiset(
        line[1:] for line in lines
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_interim_tables_are_deleted_on_context_exit(spark):
    with interim_tables(spark) as materialize:
        interim_df = materialize(spark.range(3))
        result_df = stage(interim_df)
        files = interim_df.inputFiles()
    assert result_df.count() == 3 and not any(exists(spark, file) for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_command_line(spark, small_dir, output_dir, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())

    main(["run", "clinic_performance", "--data", small_dir, "--output", output_dir])
    capsys.readouterr()
    main(
        [
            "sql",
            "SELECT sum(revenue_leakage) FROM v_clinic_performance",
            "--store",
            output_dir,
        ]
    )
    assert "515.00" in capsys.readouterr().out

    main(["run", "confirmation_worklist", "--data", small_dir, "--as-of", "2025-05-01"])
    assert "|108 " in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "kpi_overview", "--data", small_dir, "--as-of", "2025-05-01"])
