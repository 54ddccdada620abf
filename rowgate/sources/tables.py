"""Load stored tables by name."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from rowgate.sources import files

_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}{_SUFFIX}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


class TableFolder(Mapping[str, DataFrame]):
    """A mapping of the Parquet tables in a directory, each loaded lazily when a rule first references it."""

    def __init__(
        self, spark: SparkSession, data_dir: str, names: Iterable[str] | None = None
    ) -> None:
        if names is None:
            entries = files.list_visible_names(spark, data_dir)
            names = (
                entry.removesuffix(_SUFFIX)
                for entry in entries
                if entry.endswith(_SUFFIX)
            )
        self._spark = spark
        self._data_dir = data_dir
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(names)

    def __getitem__(self, name: str) -> DataFrame:
        if self._tables[name] is None:
            self._tables[name] = read_table(self._spark, self._data_dir, name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in as_schema(schema)))
        .limit(0)
    )


def literal_struct_array(
    records: Iterable[Mapping[str, Any]], schema_ddl: str
) -> Column:
    """Build an array of structs from a small set of constant records, passed to Spark as a single JSON literal."""
    schema = ArrayType(StructType.fromDDL(schema_ddl))
    return from_json(lit(json.dumps(list(records))), schema, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small set of constant records without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_struct_array(records, schema_ddl))
    )
