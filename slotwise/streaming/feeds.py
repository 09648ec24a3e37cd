"""Streaming sources for the jobs: a landing directory, or a replay of a stored table."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split_part

from slotwise.schema import Table
from slotwise.sources.files import list_data_files
from slotwise.sources.inputs import read_files, resolve_table_path
from slotwise.sources.store import Store

_COPY, _TAKEN = "backfill", "backfill_files"

_MAX_ROWS_PER_FILE = 1_000_000


class FeedChangedError(RuntimeError):
    """Raised when an already ingested file has been modified or deleted."""


def read_folder_stream(
    spark: SparkSession, input_dir: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def backfill(
    data_dir: str,
    table: Table,
    store: Store,
    min_batches: int = 3,
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Replay a Parquet or CSV table as a stream, in micro-batches of at most ``batch_bytes``.

    A file cannot be split across batches, so the table is staged in ``store`` as smaller files, at
    least ``min_batches`` of them on the first run. The store tracks the ingested source files: a
    later run stages only new ones, and raises ``FeedChangedError`` if an ingested file has changed.
    """
    spark = store.spark
    path = resolve_table_path(spark, data_dir, table)
    current_files = new_files = list_data_files(spark, [path])
    if _TAKEN in store:
        if changed_file := store.read(_TAKEN).subtract(current_files).first():
            raise FeedChangedError(
                f"{changed_file.path} has changed; start over in a new output folder"
            )
        new_files = current_files.subtract(store.read(_TAKEN))

    if _TAKEN not in store or not new_files.isEmpty():
        new_paths = [file.path for file in store.append(_TAKEN, new_files).collect()]
        df = read_files(spark, new_paths, table, is_csv=path.endswith(".csv"))
        rows_per_file = min(ceil(df.count() / min_batches), _MAX_ROWS_PER_FILE)
        store.append(_COPY, df, rows_per_file=rows_per_file)
        store.commit()

    staged_dirs = store.folders(_COPY)
    total_bytes = list_data_files(spark, staged_dirs).agg(F.sum("length")).first()[0]
    max_bytes = min(batch_bytes, ceil(total_bytes / min_batches))
    stream = spark.readStream.schema(table.ddl).option("maxBytesPerTrigger", max_bytes)
    # An interrupted run may have left uncommitted staging files.
    parent_dir = split_part("_metadata.file_path", lit("/"), lit(-2))
    is_committed = parent_dir.isin(
        [staged_dir.rpartition("/")[2] for staged_dir in staged_dirs]
    )
    return stream.parquet(f"{store.root}/{_COPY}/*").filter(is_committed)
