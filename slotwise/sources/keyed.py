"""A merge-on-read table with one row per key, where upserts write only the affected rows.

Late-arriving rows can span many months, so rewriting every affected partition would cost far more
than writing the batch. Instead, new rows are appended and superseded rows are recorded in a second
table that readers anti-join against. Periodic compaction rewrites the changed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, to_date

from slotwise.functions.dates import truncate_to_month
from slotwise.operators.skew import (
    MAX_BROADCAST_ROWS,
    fits_broadcast,
    hint_merge_join_if_large,
)
from slotwise.schema import BOOKING_KEY
from slotwise.sources.scratch import Stage, interim_tables
from slotwise.sources.store import Store


class ChangeSet(NamedTuple):
    """The rows removed and added by an upsert. ``removed`` is None for a new table."""

    removed: DataFrame | None
    added: DataFrame


@dataclass(frozen=True)
class KeyedTable:
    """The table ``name`` in ``store``, keyed by booking by default.

    It is partitioned by the month of ``dated_by``, which must be a ``key`` column, or
    unpartitioned if ``dated_by`` is None.
    """

    store: Store
    name: str
    key: Sequence[str] = BOOKING_KEY
    dated_by: str | None = "booked_at"
    compact_after: int = 24

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given months."""
        return self._current(months).drop("_version")

    def upsert(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame | None], DataFrame]
    ) -> ChangeSet:
        """Replace the stored rows matching the keys in ``batch`` with the output of ``merge_fn``.

        ``merge_fn`` receives the matched rows, or None for a new table. Commit the store after
        each upsert.
        """
        store, removed = self.store, None
        if self.name in store:
            if store.writes(self._superseded) >= self.compact_after:
                self.compact()
            existing = self._current(
                self.dated_by and get_distinct_months(batch, self._day)
            )
            with interim_tables(store.spark) as stage_interim:
                removed = self._append(
                    self._superseded, self._rivals(existing, batch, stage_interim)
                )
        store.notes.setdefault("keys", {})[self.name] = list(self.key)
        merged = merge_fn(removed).withColumn("_version", lit(store.version + 1))
        return ChangeSet(removed, self._append(self.name, merged))

    def compact(self) -> None:
        """Rewrite each partition modified by multiple upserts, dropping its superseded rows."""
        store, name = self.store, self.name
        if self.dated_by:
            changed_months = [
                month
                for month in store.months(name)
                if len(store.folders(name, [month])) > 1
            ]
            store.replace_months(name, self._current(changed_months), self._day)
        else:
            store.replace(name, self._current(None))
        store.forget(self._superseded)

    @property
    def _superseded(self) -> str:
        return f"{self.name}_superseded"

    @property
    def _day(self) -> Column | None:
        return to_date(self.dated_by) if self.dated_by else None

    def _rivals(
        self, existing: DataFrame, batch: DataFrame, stage_interim: Stage
    ) -> DataFrame:
        """Return the ``existing`` rows whose key appears in ``batch``.

        Even a large batch may match few existing keys. In that case, prefiltering on the first key
        column avoids shuffling the remaining stored rows.
        """
        batch_keys, leading_column = batch.select(*self.key), self.key[0]
        if not fits_broadcast(batch_keys):
            batch_prefixes = batch_keys.select(leading_column).distinct().hint("merge")
            matched_prefixes = stage_interim(
                existing.select(leading_column).join(
                    batch_prefixes, leading_column, "semi"
                )
            )
            if (
                fits_broadcast(matched_prefixes)
                and matched_prefixes.count() <= MAX_BROADCAST_ROWS
            ):
                existing, batch_keys = (
                    df.join(matched_prefixes, leading_column, "semi")
                    for df in (existing, batch_keys)
                )
        return existing.join(batch_keys.distinct(), list(self.key), "semi")

    def _append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows without repartitioning; ``compact`` merges the files later."""
        return self.store.append(name, df, self._day, regroup=False).drop("_version")

    def _current(self, months: Collection[date] | None) -> DataFrame:
        df = self.store.read(self.name, months)
        if self._superseded not in self.store:
            return df
        superseded = hint_merge_join_if_large(self.store.read(self._superseded, months))
        return df.join(superseded, [*self.key, "_version"], "anti")


def get_distinct_months(df: DataFrame, date_column: Column | str) -> list[date]:
    """Collect the distinct months of ``date_column`` in ``df``."""
    return [
        month
        for (month,) in df.select(truncate_to_month(date_column)).distinct().collect()
    ]


def read_current_tables(store: Store) -> dict[str, DataFrame]:
    """Return the current snapshot of each table in the store, keyed by table name."""
    table_names = [name for name in store if not name.endswith("_superseded")]
    keys_by_table = store.notes.get("keys", {})
    return {
        name: KeyedTable(store, name, keys_by_table.get(name, BOOKING_KEY)).read()
        for name in table_names
    }
