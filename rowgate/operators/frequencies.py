"""Compute value frequencies for many columns of any type in one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.types import DataType, StringType, StructField

from rowgate.functions.columns import column, columns

TAG = "_tag"
OCCURRENCES = "_occurrences"


class UnpivotedColumns:
    """Columns unpivoted into rows, each tagged with the index of its source column.

    To preserve data types, there is one value column (slot) per type, and each row populates one slot.
    """

    def __init__(self) -> None:
        self._entries: list[tuple[Column, str]] = []
        self._slots: dict[str, str] = {}

    @classmethod
    def of(cls, fields: Sequence[StructField]) -> UnpivotedColumns:
        """Unpivot top-level columns, tagged by their index in ``fields``. Uses a null placeholder if there are none."""
        unpivoted = cls()
        for field in fields:
            unpivoted.add(column(field.name), field.dataType)
        if not fields:
            unpivoted.add(lit(None).cast("string"), StringType())
        return unpivoted

    def __len__(self) -> int:
        return len(self._entries)

    @property
    def slots(self) -> list[str]:
        return list(self._slots.values())

    def add(self, value: Column, data_type: DataType) -> int:
        """Add a column to unpivot and return its tag."""
        self._entries.append(
            (
                value,
                self._slots.setdefault(
                    data_type.simpleString(), f"_slot_{len(self._slots)}"
                ),
            )
        )
        return len(self._entries) - 1

    def value(self, tag: int) -> Column:
        """Return the slot column that holds the values for ``tag``."""
        return col(self._entries[tag][1])

    def has_value(self) -> Column:
        return expr(" OR ".join(f"{slot} IS NOT NULL" for slot in self.slots))

    def value_as_text(self) -> Column:
        return coalesce(*(col(slot).cast("string") for slot in self.slots))

    def stacked(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Unpivot ``df`` to one row per input row and source column, containing ``by``, the tag and the slots."""
        cases = {slot: [] for slot in self.slots}
        for tag, (_, slot) in enumerate(self._entries):
            cases[slot].append(f"WHEN {tag} THEN _value_{tag}")
        values = [
            value.alias(f"_value_{tag}") for tag, (value, _) in enumerate(self._entries)
        ]
        tagged_df = df.select(*columns(by), *values).selectExpr(
            "*", f"explode(sequence(0, {len(self) - 1})) AS {TAG}"
        )
        slot_exprs = (
            f"CASE {TAG} {' '.join(branches)} END AS {slot}"
            for slot, branches in cases.items()
        )
        return tagged_df.select(*columns(by), TAG, *map(expr, slot_exprs))

    def counted(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count rows per group, tag and value, including nulls. Map-side aggregation keeps skewed values cheap."""
        return (
            self.stacked(df, by)
            .groupBy(*columns(by), TAG, *self.slots)
            .agg(count("*").alias(OCCURRENCES))
        )


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``place``.

    Spark applies the per-group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).where(col("place") <= limit)
