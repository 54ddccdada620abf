"""Output layers: Parquet tables partitioned by processing date and then by batch.

Stored rows are corrected and compacted by *revisions* (see ``rowgate.sources.revisions``), which write whole
date partitions under ``_revisions`` and leave the superseded files in place. Reading through these classes
returns the current state of each date.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    regexp_extract,
)
from pyspark.sql.types import StructField, StructType

from rowgate.sources import files
from rowgate.sources.commits import Commit
from rowgate.sources.tables import as_schema, create_empty_df

PROCESS_DATE = "process_date"
BATCH_KEY = "batch_key"

_REVISION = "_revision"
_DATE_FOLDER = re.compile(rf"{PROCESS_DATE}=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})")


def new_batch_key() -> str:
    return f"run-{uuid.uuid4().hex[:12]}"


def validate_batch_key(batch_key: str) -> str:
    """Return ``batch_key`` if it is safe to use in a partition directory name, or raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_-]*", batch_key):
        raise ValueError(
            f"{batch_key!r} cannot be a batch key: use a letter, then letters, digits, '-' or '_'"
        )
    return batch_key


@dataclass(frozen=True)
class RevisedDate:
    """A commit log entry for the ``day`` partition of ``table`` written by ``revision``.

    If ``replaces`` is set, it replaces the date and has a manifest of the batches it absorbed; otherwise it appends.
    ``reopened`` lists batches reprocessed since then, which are read from their own partitions instead of the revision.
    """

    table: str
    day: str
    revision: str
    replaces: bool
    reopened: Sequence[str] = ()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by batch, such as the report.

    Rewriting a batch overwrites its partitions, so replays are idempotent.
    ``commits`` is the directory of the lake's commit log, which tracks revisions.
    """

    path: str
    name: str = "report"
    commits: str | None = field(default=None, kw_only=True)

    partition_columns = (BATCH_KEY,)

    def append(self, df: DataFrame, batch_key: str, *, is_new: bool = False) -> None:
        """Write a batch. Set ``is_new`` only if the key is unused, to skip the staging step of a dynamic overwrite."""
        if BATCH_KEY in map(str.lower, df.columns):
            raise ValueError(
                f"the rows already have a column {BATCH_KEY}; rename it first"
            )
        batch_df = self._arranged(
            df.withColumn(BATCH_KEY, lit(validate_batch_key(batch_key)))
        )
        writer = batch_df.write.partitionBy(*self.partition_columns).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("append" if is_new else "overwrite").parquet(self.path)

    def is_written(self, spark: SparkSession) -> bool:
        return bool(
            files.list_visible_names(spark, self.path)
            or self.revised_folders(spark, self.revised_dates(spark))
        )

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the current state of the table. Return an empty DataFrame if it was never written.

        With ``schema``, return exactly those columns, with nulls where a file lacks one. Otherwise merge
        the schemas of all files, since a rule change can alter the columns between batches.
        """
        revised = self.revised_dates(spark)
        return self.read_folders(
            spark, self.batch_folders(spark, revised), revised, schema
        )

    def read_batch(
        self, spark: SparkSession, batch_key: str, schema: StructType | str
    ) -> DataFrame:
        """Read one batch without applying revisions or listing other batches. The result is empty if it is missing."""
        return self.read_folders(
            spark, self._folders_of(spark, validate_batch_key(batch_key)), [], schema
        )

    def revised_dates(self, spark: SparkSession) -> list[RevisedDate]:
        entries = (
            Commit.latest(spark, self.commits).state.get("dates", [])
            if self.commits
            else []
        )
        return [
            RevisedDate(**entry) for entry in entries if entry["table"] == self.name
        ]

    def revision_folder(self, revision: str) -> str:
        return f"{self.path.rstrip('/')}/_revisions/{_REVISION}={revision}"

    def absorbed_keys(self, spark: SparkSession, entry: RevisedDate) -> set[str]:
        """Return the keys of the batches that the revision supersedes for this date."""
        if not entry.replaces:
            return set()
        lines = files.read_text(
            spark, f"{self.revision_folder(entry.revision)}/_absorbed/{entry.day}"
        ).split()
        return {line.partition("/")[2] for line in lines} - set(entry.reopened)

    def revised_folders(
        self, spark: SparkSession, revised: Iterable[RevisedDate]
    ) -> list[str]:
        """Return the partition paths of the revised dates that contain data."""
        paths = (
            f"{self.revision_folder(entry.revision)}/{PROCESS_DATE}={entry.day}"
            for entry in revised
        )
        return [path for path in paths if files.exists(spark, path)]

    def batch_folders(
        self, spark: SparkSession, revised: Sequence[RevisedDate]
    ) -> list[str]:
        """Return the paths of routed batches that may still contain active rows."""
        return [self.path] if files.list_visible_names(spark, self.path) else []

    def read_folders(
        self,
        spark: SparkSession,
        batch_paths: Sequence[str],
        revised: Sequence[RevisedDate],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        revised_paths = self.revised_folders(spark, revised)
        revisions_root = f"{self.path.rstrip('/')}/_revisions"
        partition_schema = as_schema(f"{PROCESS_DATE} date, {BATCH_KEY} string")
        if schema is None:
            schema = (
                _merged_schema(
                    spark, {self.path: batch_paths, revisions_root: revised_paths}
                )
                or partition_schema
            )
        output_schema = as_schema(schema).toNullable()
        read_schema = StructType(
            [
                *output_schema,
                *(f for f in partition_schema if f.name not in output_schema.names),
            ]
        )

        dfs = []
        if batch_paths:
            dfs.append(self._read_batches(spark, batch_paths, read_schema, revised))
        if revised_paths:
            df = (
                spark.read.schema(read_schema)
                .option("basePath", revisions_root)
                .parquet(*revised_paths)
            )
            reopened = [
                f"{entry.revision}/{entry.day}/{key}"
                for entry in revised
                for key in entry.reopened
            ]
            dfs.append(
                df.where(~concat_ws("/", _REVISION, date_batch_key()).isin(reopened))
                if reopened
                else df
            )
        return (
            reduce(DataFrame.union, (part.to(output_schema) for part in dfs))
            if dfs
            else create_empty_df(spark, output_schema)
        )

    def _read_batches(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        revised: Sequence[RevisedDate],
    ) -> DataFrame:
        """Read batches and drop superseded rows with an anti join, since a batch partition can span several dates."""
        df = spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        manifests = [
            f"{self.revision_folder(entry.revision)}/_absorbed/{entry.day}"
            for entry in revised
            if entry.replaces
        ]
        if not manifests:
            return df
        reopened = [f"{entry.day}/{key}" for entry in revised for key in entry.reopened]
        absorbed_df = (
            spark.read.text(manifests)
            .toDF("_absorbed")
            .where(~col("_absorbed").isin(reopened))
        )
        return df.join(absorbed_df, date_batch_key() == col("_absorbed"), "left_anti")

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _folders_of(self, spark: SparkSession, batch_key: str) -> list[str]:
        path = f"{self.path.rstrip('/')}/{BATCH_KEY}={batch_key}"
        return [path] if files.exists(spark, path) else []


@dataclass(frozen=True)
class Layer(BatchTable):
    """A layer that stores rows after validation, such as silver or quarantine.

    Each task writes one file per date, which suits time-ordered input. For input with mixed dates,
    ``rebalance`` adds a shuffle to produce evenly sized files; a large date is still split across files.
    """

    name: str = "layer"
    rebalance: bool = False

    partition_columns = (PROCESS_DATE, BATCH_KEY)

    def dates(self, spark: SparkSession) -> set[dt.date]:
        """Return the partition dates that batches were routed to."""
        matches = (
            _DATE_FOLDER.fullmatch(name)
            for name in files.list_visible_names(spark, self.path)
        )
        return {dt.date.fromisoformat(match[1]) for match in matches if match}

    def dates_of(self, spark: SparkSession, batch_key: str) -> set[dt.date]:
        """Return the partition dates that contain the given batch."""
        return {
            day
            for day in self.dates(spark)
            if files.exists(spark, self.batch_folder(day, batch_key))
        }

    def batch_keys(self, spark: SparkSession, day: dt.date | str) -> set[str]:
        """Return the batch keys in a date partition, including superseded ones."""
        names = files.list_visible_names(spark, self._date_folder(day))
        return {
            name.removeprefix(f"{BATCH_KEY}=")
            for name in names
            if name.startswith(f"{BATCH_KEY}=")
        }

    def batch_folder(self, day: dt.date | str, batch_key: str) -> str:
        return f"{self._date_folder(day)}/{BATCH_KEY}={validate_batch_key(batch_key)}"

    def batch_folders(
        self, spark: SparkSession, revised: Sequence[RevisedDate]
    ) -> list[str]:
        replaced_partitions = {
            f"{PROCESS_DATE}={entry.day}": entry for entry in revised if entry.replaces
        }
        paths = []
        for name in files.list_visible_names(spark, self.path):
            if entry := replaced_partitions.get(name):
                active_keys = self.batch_keys(spark, entry.day) - self.absorbed_keys(
                    spark, entry
                )
                paths += [
                    self.batch_folder(entry.day, key) for key in sorted(active_keys)
                ]
            else:
                paths.append(f"{self.path.rstrip('/')}/{name}")
        return paths

    def data_files(self, spark: SparkSession) -> DataFrame:
        """Return the number of active ``files`` per date, their ``bytes``, and the ``revisions`` that wrote them."""
        revised = self.revised_dates(spark)
        if not (
            paths := [
                *self.batch_folders(spark, revised),
                *self.revised_folders(spark, revised),
            ]
        ):
            return create_empty_df(
                spark,
                f"{PROCESS_DATE} date, files bigint, bytes bigint, revisions array<string>",
            )
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        day = (
            regexp_extract("path", f".*{_DATE_FOLDER.pattern}", 1)
            .try_cast("date")
            .alias(PROCESS_DATE)
        )
        revisions = collect_set(
            regexp_extract("path", f"/{_REVISION}=([^/]+)", 1)
        ).alias("revisions")
        return files_df.groupBy(day).agg(
            count("*").alias("files"), F.sum("length").alias("bytes"), revisions
        )

    def superseded_paths(self, spark: SparkSession) -> list[str]:
        """Return paths that are no longer read. A retention policy may delete them when no revision is in progress."""
        revised = self.revised_dates(spark)
        root = f"{self.path.rstrip('/')}/_revisions"
        paths = {
            f"{root}/{revision}/{day}"
            for revision in files.list_visible_names(spark, root)
            for day in files.list_visible_names(spark, f"{root}/{revision}")
        }
        for entry in revised:
            absorbed_keys = self.absorbed_keys(spark, entry) & self.batch_keys(
                spark, entry.day
            )
            paths.update(self.batch_folder(entry.day, key) for key in absorbed_keys)
        return sorted(paths - set(self.revised_folders(spark, revised)))

    def write_empty_partitions(
        self, template_df: DataFrame, days: Iterable[dt.date], batch_key: str
    ) -> None:
        """Clear a batch's partitions for these dates, which a dynamic partition overwrite cannot do."""
        for day in days:
            empty_df = template_df.drop(*self.partition_columns).limit(0)
            empty_df.write.mode("overwrite").parquet(self.batch_folder(day, batch_key))

    def _read_batches(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        revised: Sequence[RevisedDate],
    ) -> DataFrame:
        return super()._read_batches(spark, paths, schema, [])

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", col(PROCESS_DATE)) if self.rebalance else df

    def _folders_of(self, spark: SparkSession, batch_key: str) -> list[str]:
        return [
            self.batch_folder(day, batch_key)
            for day in sorted(self.dates_of(spark, batch_key))
        ]

    def _date_folder(self, day: dt.date | str) -> str:
        return f"{self.path.rstrip('/')}/{PROCESS_DATE}={day}"


@dataclass(frozen=True)
class Lake:
    """The output tables of one feed."""

    silver: Layer
    quarantine: Layer
    report: BatchTable

    @classmethod
    def at(
        cls, silver: str, quarantine: str, report: str, *, rebalance: bool = False
    ) -> Lake:
        commits_path = f"{report.rstrip('/')}/_commits"
        return cls(
            Layer(silver, "silver", rebalance, commits=commits_path),
            Layer(quarantine, "quarantine", rebalance, commits=commits_path),
            BatchTable(report, commits=commits_path),
        )

    @classmethod
    def under(cls, root: str, *, rebalance: bool = False) -> Lake:
        root = root.rstrip("/")
        return cls.at(
            f"{root}/silver",
            f"{root}/quarantine",
            f"{root}/report",
            rebalance=rebalance,
        )

    @property
    def layers(self) -> tuple[Layer, Layer]:
        return self.silver, self.quarantine

    def dates(self, spark: SparkSession) -> set[dt.date]:
        """Return the dates that were routed or revised in either layer."""
        revised = {
            dt.date.fromisoformat(entry.day)
            for layer in self.layers
            for entry in layer.revised_dates(spark)
        }
        return revised.union(*(layer.dates(spark) for layer in self.layers))

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Return the union of both layers, with a ``layer`` column naming each row's source."""
        return read_layers(spark, self.layers, schema)

    def count_batch(self, spark: SparkSession, batch_key: str) -> dict[str, int]:
        """Count the rows of a batch routed to each layer, without reading any data columns."""
        return {
            layer.name: layer.read_batch(
                spark, batch_key, f"{PROCESS_DATE} date"
            ).count()
            for layer in self.layers
        }


def read_layers(
    spark: SparkSession, layers: Iterable[Layer], schema: StructType | str | None = None
) -> DataFrame:
    result_df, *other_dfs = (
        layer.read(spark, schema).withColumn("layer", lit(layer.name))
        for layer in layers
    )
    for layer_df in other_dfs:
        result_df = result_df.unionByName(layer_df, allowMissingColumns=True)
    return result_df


def date_batch_key() -> Column:
    """Build the ``<date>/<batch_key>`` composite key used in the manifests of absorbed batches."""
    return concat_ws("/", PROCESS_DATE, BATCH_KEY)


def _merged_schema(
    spark: SparkSession, paths_by_root: Mapping[str, Sequence[str]]
) -> StructType:
    fields: dict[str, StructField] = {}
    for root, paths in paths_by_root.items():
        for f in (
            spark.read.options(mergeSchema=True, basePath=root).parquet(*paths).schema
            if paths
            else []
        ):
            fields.setdefault(f.name, f)
    fields.pop(_REVISION, None)
    return StructType(
        sorted(
            fields.values(), key=lambda f: (f.name == BATCH_KEY, f.name == PROCESS_DATE)
        )
    )
