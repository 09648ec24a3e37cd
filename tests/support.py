"""Test helpers for building input tables and comparing results."""

import csv
import re
from collections import Counter, defaultdict
from configparser import ConfigParser
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from slotwise.plain_sql import plain_sql
from slotwise.schema import CSV_LINES, FEED_DELTA, TABLES
from slotwise.sources.store import Store

INPUT_TABLES = (*TABLES, FEED_DELTA, CSV_LINES)

RESULT_SHAPES = ConfigParser()
RESULT_SHAPES.read_string(Path(__file__).with_name("result_shapes.ini").read_text())

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "decimal(8,2)": pa.decimal128(8, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table, rows):
    """Build an Arrow table with the declared schema. Dates, timestamps and fees may be strings."""
    columns = {}
    for i, field in enumerate(table.fields):
        strings = pa.array(
            [None if row[i] is None else str(row[i]) for row in rows], pa.string()
        )
        columns[field.name] = strings.cast(_ARROW_TYPES[field.type])
    return pa.table(columns)


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(data_dir, network):
    """Write each input table as Parquet (empty if not in ``network``) and return the directory."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, network.get(table.name, []))
        pq.write_table(arrow_table, f"{data_dir}/{table.name}.parquet")
    return str(data_dir)


def write_csv_file(path, table, rows, **dialect):
    """Write a header and rows using the standard library CSV writer."""
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, **dialect).writerows([table.columns, *rows])


def collect_as_strings(df, *columns):
    """Collect rows as space-separated strings, preserving row order."""
    return [" ".join(map(str, row)) for row in df.select(*columns or "*").collect()]


def to_multiset(rows):
    """Return a multiset of rows for order-insensitive comparison, rounding floats to 8 places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(v, 8) if isinstance(v, float) else v for v in row) for row in rows
    )


def run_reference_sql(name, data_dir):
    """Run the reference SQL for ``name`` in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.sql(plain_sql(name)).to_arrow_table()


def assert_matches_sql(df, name, data_dir):
    """Assert that ``df`` matches the reference SQL for ``name`` and return the collected rows."""
    expected = run_reference_sql(name, data_dir)
    rows = df.collect()
    assert df.columns == expected.column_names
    assert to_multiset(rows) == to_multiset(
        row.values() for row in expected.to_pylist()
    )
    return rows


def assert_has_shape(df, rows, name):
    """Check the columns, types, key and order that ``result_shapes.ini`` states for a query."""
    shape = RESULT_SHAPES[name]
    actual_schema = ", ".join(
        f"{column} {data_type}" for column, data_type in df.dtypes
    )
    assert actual_schema == " ".join(shape["columns"].split())
    if "key" in shape:
        keys = Counter(
            tuple(row[column] for column in shape["key"].split(", ")) for row in rows
        )
        assert len(keys) == len(rows)
    if "order" in shape:
        order_by = shape["order"].split(", ")
        sort_keys = [
            [-row[c[1:]] if c.startswith("-") else row[c] for c in order_by]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


@contextmanager
def settings(spark, changed):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def months_read(monkeypatch):
    """Record the month partitions read per table within the block. ``None`` means all months."""
    months_by_table = defaultdict(set)
    original_read = Store.read

    def read_spy(store, name, months=None):
        months_by_table[name] |= {None} if months is None else set(map(str, months))
        return original_read(store, name, months)

    with monkeypatch.context() as patch:
        patch.setattr(Store, "read", read_spy)
        yield months_by_table


def get_shuffle_columns(df):
    """Return the input column names of each distinct shuffle in the physical plan of ``df``."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def shuffles_by_table(monkeypatch):
    """Record ``get_shuffle_columns`` for each Parquet write within the block, keyed by table."""
    shuffles = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        shuffles[path.split("/")[-2]] += get_shuffle_columns(writer._df)
        return original_parquet(writer, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        patch.setattr(
            "slotwise.sources.store.in_parallel", lambda _, steps: [s() for s in steps]
        )
        yield shuffles


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at(monkeypatch, owner, name, call=1):
    """Temporarily patch ``owner.name`` to raise ``SimulatedJobFailure`` on call number ``call``."""
    original, calls = getattr(owner, name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(name)
        if len(calls) == call:
            raise SimulatedJobFailure(name)
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, fail_on_nth_call)
        yield
