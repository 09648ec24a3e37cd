"""A versioned directory of output tables with atomic multi-table commits.

Plain Parquet cannot atomically replace several tables, or several partitions of one. So every
write goes to a new directory, and a small versioned manifest in ``_commits/`` then lists the
directories that make up each table. Readers use the latest manifest and never see uncommitted
writes. Nothing is overwritten: earlier versions stay readable until their owner deletes them.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Collection, Iterator, Mapping
from datetime import date
from functools import partial
from itertools import chain
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotwise.functions.dates import truncate_to_month
from slotwise.session import in_parallel
from slotwise.sources import files
from slotwise.sources.scratch import create_scratch_dir

# A table's directories by month partition, or all under one key if it is unpartitioned.
PartitionPaths = dict[str, list[str]]
_UNPARTITIONED = "*"

# Parquet v2 pages delta-encode ids and timestamps, which is far smaller than plain encoding.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_log = logging.getLogger(__name__)


class Store:
    """A snapshot of the latest committed version at ``root``, plus its own uncommitted writes.

    A store supports one writer at a time; the later of two conflicting commits fails.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.get_qualified_uri(spark, root)
        self.version = self._newest_version()
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, dict[str, Any]] = {}
        self._reserved: dict[str, str] = {}
        if self.version:
            manifest = json.loads(files.read_text(spark, self._manifest(self.version)))
            self.notes = manifest["notes"]
            self._tables = manifest["tables"]
            self._reserved = manifest["reserved"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def months(self, name: str) -> list[date]:
        """Return the sorted months of a month-partitioned table."""
        return sorted(map(date.fromisoformat, self._parts(name)))

    def folders(self, name: str, months: Collection[date] | None = None) -> list[str]:
        """Return a table's data directories, optionally only for the given months."""
        partitions = self._parts(name)
        selected_keys = partitions if months is None else map(date.isoformat, months)
        return [
            f"{self.root}/{path}"
            for key in selected_keys
            for path in partitions.get(key, ())
        ]

    def writes(self, name: str) -> int:
        """Count the distinct writes that produced a table's current files."""
        return len({path.split("/")[1] for path in chain(*self._parts(name).values())})

    def read(self, name: str, months: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given month partitions."""
        return self._read(name, self.folders(name, months))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the contents of a table with ``df``."""
        self._set(name, df, self._write(name, df))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables in parallel."""
        in_parallel(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def replace_months(
        self, name: str, df: DataFrame, date_col: Column | str, regroup: bool = True
    ) -> None:
        """Replace only the month partitions that occur in ``date_col`` of ``df``.

        ``regroup`` rebalances the rows by month to reduce the file count. Without it, each task
        writes a file for every month that it holds.
        """
        self._set(
            name,
            df,
            self._parts(name) | self._write(name, df, date_col, regroup=regroup),
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        date_col: Column | str | None = None,
        rows_per_file: int = 0,
        regroup: bool = True,
    ) -> DataFrame:
        """Append ``df`` to a table and return the appended rows, read back from storage.

        ``rows_per_file=0`` means no limit. See ``replace_months`` for ``regroup``.
        """
        existing = self._parts(name)
        written = self._write(name, df, date_col, rows_per_file, regroup)
        self._set(
            name,
            df,
            {p: existing.get(p, []) + written.get(p, []) for p in existing | written},
        )
        return self._read(name, [f"{self.root}/{path}" for (path,) in written.values()])

    def forget(self, name: str) -> None:
        """Drop a table from later versions without deleting its files."""
        self._tables.pop(name, None)

    def adopt(self, nested_store: Store) -> None:
        """Register the tables of a store nested under this store's root, without copying data."""
        prefix = nested_store.root.removeprefix(f"{self.root}/")
        for name, table in nested_store._tables.items():
            partitions = {
                key: [f"{prefix}/{p}" for p in paths]
                for key, paths in table["parts"].items()
            }
            self._tables[name] = {**table, "parts": partitions}

    def reserve(self, label: str) -> str:
        """Reserve a new directory for non-table files, superseding any with the same ``label``."""
        self._reserved[label] = self._new_folder(label)
        return f"{self.root}/{self._reserved[label]}"

    def reserved(self, label: str) -> str | None:
        """Return the directory last reserved under ``label``, if any."""
        return (
            f"{self.root}/{self._reserved[label]}" if label in self._reserved else None
        )

    def commit(self, **notes: Any) -> None:
        """Atomically commit all pending writes, with ``notes`` as commit metadata."""
        self.notes |= notes
        manifest = {
            "notes": self.notes,
            "tables": self._tables,
            "reserved": self._reserved,
        }
        files.create_text_file_atomically(
            self.spark, self._manifest(self.version + 1), json.dumps(manifest)
        )
        self.version += 1
        _log.info("Committed version %d of %s", self.version, self.root)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table, commit, and return the stored table."""
        self.replace(name, df)
        self.commit()
        return self.read(name)

    def superseded_folders(self) -> list[str]:
        """List directories of earlier versions that are now unreferenced and safe to delete."""
        referenced = [
            *map(self.reserved, self._reserved),
            *chain(*map(self.folders, self)),
        ]
        candidates = []
        for name in files.list_entry_names(self.spark, self.root):
            for child in files.list_entry_names(self.spark, f"{self.root}/{name}"):
                version_match = re.fullmatch(r"v(\d+)-[0-9a-fA-F]+", child)
                if version_match and int(version_match[1]) <= self.version:
                    candidates.append(f"{self.root}/{name}/{child}")
        return sorted(
            p for p in candidates if not any(ref.startswith(p) for ref in referenced)
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; streams leave too many to list."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self.version + 1}-{uuid4().hex[:12]}"

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010}.json"

    def _parts(self, name: str) -> PartitionPaths:
        return self._tables[name]["parts"] if name in self else {}

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        name: str,
        df: DataFrame,
        date_col: Column | str | None = None,
        rows_per_file: int = 0,
        regroup: bool = True,
    ) -> PartitionPaths:
        write_dir = self._new_folder(name)
        options = {"maxRecordsPerFile": rows_per_file, **PARQUET_OPTIONS}
        if date_col is None:
            df.write.options(**options).parquet(f"{self.root}/{write_dir}")
            return {_UNPARTITIONED: [write_dir]}
        output_df = df.withColumn("_month", truncate_to_month(date_col))
        if regroup:
            output_df = output_df.hint("rebalance", "_month")
        output_df.write.options(**options).parquet(
            f"{self.root}/{write_dir}", partitionBy="_month"
        )
        return {
            child.removeprefix("_month="): [f"{write_dir}/{child}"]
            for child in files.list_entry_names(self.spark, f"{self.root}/{write_dir}")
            if child.startswith("_month=")
        }

    def _set(self, name: str, df: DataFrame, partitions: PartitionPaths) -> None:
        self._tables[name] = {"schema": df.schema.jsonValue(), "parts": partitions}


def open_store(spark: SparkSession, output_dir: str | None, job: str) -> Store:
    """Open the store for ``job`` at ``output_dir``, or a new scratch store for a trial run.

    Table names collide across jobs, so jobs cannot share a store.
    """
    store = Store(spark, output_dir or create_scratch_dir(spark, job))
    if (owner := store.notes.setdefault("job", job)) != job:
        raise ValueError(
            f"{output_dir} holds the output of {owner}; give {job} its own folder"
        )
    return store
