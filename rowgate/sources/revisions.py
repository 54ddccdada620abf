"""Atomic updates to date partitions across all tables of a lake."""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowgate.sources import files
from rowgate.sources.commits import Commit
from rowgate.sources.layers import PROCESS_DATE, BatchTable, Lake, Layer, RevisedDate


class Revision:
    """A transaction that writes new data for the given ``days`` of a lake, visible only after ``commit``.

    Each table needs one write, regardless of the number of dates and batches. No files are overwritten or deleted,
    so a failed revision leaves the lake unchanged and running queries are unaffected. A revision covers only
    the batches that existed when it was opened; later batches remain visible alongside it.
    """

    def __init__(
        self, spark: SparkSession, lake: Lake, operation: str, days: Iterable[dt.date]
    ) -> None:
        self._spark, self._lake = spark, lake
        self._name = f"{operation}-{uuid.uuid4().hex[:12]}"
        self._days = {day.isoformat() for day in days}
        self._last = Commit.latest(spark, lake.report.commits)
        self._earlier = [
            RevisedDate(**entry) for entry in self._last.state.get("dates", [])
        ]
        self._written: list[RevisedDate] = []
        self._keys = {
            layer.name: {day: layer.batch_keys(spark, day) for day in self._days}
            for layer in lake.layers
        }

    def read(self, layer: Layer) -> DataFrame:
        """Read a snapshot of the layer for the revision's dates, as of when the revision was opened."""
        revised = [
            entry
            for entry in self._earlier
            if entry.table == layer.name and entry.day in self._days
        ]
        absorbed = {
            (entry.day, key)
            for entry in revised
            for key in layer.absorbed_keys(self._spark, entry)
        }
        batches = {
            (day, key) for day, keys in self._keys[layer.name].items() for key in keys
        } - absorbed
        return layer.read_folders(
            self._spark,
            [layer.batch_folder(*batch) for batch in sorted(batches)],
            revised,
        )

    def replace(
        self, table: BatchTable, df: DataFrame, days: Collection[dt.date]
    ) -> None:
        """Replace the table's data for ``days`` with the matching rows of ``df``, preserving their ``batch_key``."""
        for day in map(str, days):
            manifest = "".join(
                f"{day}/{key}\n" for key in sorted(self._absorbed_keys(table, day))
            )
            files.write_text(
                self._spark,
                f"{table.revision_folder(self._name)}/_absorbed/{day}",
                manifest,
            )
        self._write(table, df, days, replaces=True)

    def add(self, table: BatchTable, df: DataFrame, days: Collection[dt.date]) -> None:
        """Append the rows of ``df`` whose processing date is in ``days`` to the table."""
        self._write(table, df, days, replaces=False)

    def commit(self) -> None:
        """Commit the revision. Raise ``FileExistsError`` and change nothing if a concurrent one committed first."""
        replaced = {
            (entry.table, entry.day) for entry in self._written if entry.replaces
        }
        unchanged = [
            entry for entry in self._earlier if (entry.table, entry.day) not in replaced
        ]
        _commit_revised_dates(self._spark, self._last, [*unchanged, *self._written])

    def _write(
        self,
        table: BatchTable,
        df: DataFrame,
        days: Collection[dt.date],
        replaces: bool,
    ) -> None:
        if days:
            filtered_df = df.where(col(PROCESS_DATE).isin(list(days)))
            filtered_df.write.parquet(
                table.revision_folder(self._name), "append", partitionBy=PROCESS_DATE
            )
            self._written += [
                RevisedDate(table.name, str(day), self._name, replaces)
                for day in sorted(days)
            ]

    def _absorbed_keys(self, table: BatchTable, day: str) -> set[str]:
        """Return a layer's batch keys for ``day``, including expired batches. For the report, combine both layers."""
        keys = set()
        for layer in [table] if isinstance(table, Layer) else self._lake.layers:
            entries = (
                entry
                for entry in self._earlier
                if (entry.table, entry.day) == (layer.name, day)
            )
            keys.update(
                self._keys[layer.name][day],
                *(layer.absorbed_keys(self._spark, entry) for entry in entries),
            )
        return keys


def reopen_batch(
    spark: SparkSession,
    lake: Lake,
    batch_key: str,
    get_days: Callable[[], set[dt.date]],
) -> None:
    """Mark a reprocessed batch as reopened on its dates, so its new output supersedes its rows in revisions."""
    last_commit = Commit.latest(spark, lake.report.commits)
    entries = [RevisedDate(**entry) for entry in last_commit.state.get("dates", [])]
    days = set(map(str, get_days())) if entries else set()
    if affected := [
        entry
        for entry in entries
        if entry.day in days and batch_key not in entry.reopened
    ]:
        reopened = [
            dataclasses.replace(entry, reopened=[*entry.reopened, batch_key])
            for entry in affected
        ]
        _commit_revised_dates(
            spark,
            last_commit,
            [*(entry for entry in entries if entry not in affected), *reopened],
        )


def _commit_revised_dates(
    spark: SparkSession, last_commit: Commit, entries: Iterable[RevisedDate]
) -> None:
    last_commit.follow_with(
        spark, {"dates": [dataclasses.asdict(entry) for entry in entries]}
    )
