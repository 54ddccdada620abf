"""Maintenance of existing layers: inspection, compaction and reprocessing.

Each change is a single ``Revision``, so both layers and the report are updated atomically. An interrupted
operation can be rerun.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    count_distinct,
    create_map,
    exists,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DateType, StructField, StructType

from rowgate.functions.columns import column, is_comparable
from rowgate.operators.decoding import PAYLOAD, decode_payloads
from rowgate.operators.scoring import SCORE, STATUS, VALID
from rowgate.plans.routing import (
    EVIDENCE,
    REPORT_SCHEMA,
    RULES_VERSION,
    VERDICT,
    Router,
    get_columns_by_role,
    dates_in,
)
from rowgate.rules import ROW
from rowgate.session import run_concurrently
from rowgate.sources.layers import (
    BATCH_KEY,
    PROCESS_DATE,
    Lake,
    Layer,
    new_batch_key,
    read_layers,
)
from rowgate.sources.revisions import Revision
from rowgate.sources.rule_history import record_rules
from rowgate.sources.tables import create_literal_df

MOVEMENT = "movement"
TARGET_FILE_BYTES = 128 * 2**20

_COMPACTED = "compacted"


def count_layers(
    spark: SparkSession, layers: Iterable[Layer], key_field: StructField
) -> DataFrame:
    """Return ``row_count`` and ``distinct_keys`` per ``layer`` and ``scope`` (each non-empty date, plus ``all``).

    Only the key column is read. A layer that was never written has a total of zero.
    """
    layers = list(layers)
    stored_df = read_layers(
        spark, layers, StructType([key_field, StructField(PROCESS_DATE, DateType())])
    )
    scopes = expr(f"explode(array(string({PROCESS_DATE}), 'all')) AS scope")
    scoped_df = stored_df.select(
        "layer", scopes, column(key_field.name).alias("key"), lit(1).alias("rows")
    )
    zero_totals = ({"layer": layer.name, "scope": "all", "rows": 0} for layer in layers)
    zero_totals_df = create_literal_df(
        spark, zero_totals, "layer string, scope string, rows int"
    )
    return (
        scoped_df.unionByName(zero_totals_df, allowMissingColumns=True)
        .groupBy("layer", "scope")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("key").alias("distinct_keys"),
        )
    )


def show_layer(spark: SparkSession, layer: Layer, n_rows: int = 10) -> None:
    """Print a layer's schema and first rows."""
    if not layer.is_written(spark):
        print(f"{layer.name} at {layer.path} is empty")
        return
    print(f"{layer.name} at {layer.path}")
    df = layer.read(spark)
    df.printSchema()
    df.show(n_rows)


def compact_layers(
    spark: SparkSession,
    lake: Lake,
    cutoff_date: dt.date,
    file_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Compact partitions before ``cutoff_date`` into files of about ``file_bytes``, if that reduces the file count.

    All values are preserved, including ``batch_key``. Returns the number of partitions rewritten across both layers.
    """

    def plan_compaction(layer: Layer) -> dict[dt.date, int]:
        n_files = ceil(col("bytes") / file_bytes)
        needs_compaction = exists(
            "revisions", lambda name: ~name.startswith(_COMPACTED)
        ) & (n_files < col("files"))
        candidates_df = layer.data_files(spark).where(col(PROCESS_DATE) < cutoff_date)
        return dict(
            candidates_df.where(needs_compaction)
            .select(PROCESS_DATE, n_files)
            .collect()
        )

    def compact(layer: Layer, n_files: Mapping[dt.date, int]) -> None:
        id_ranges = zip(
            n_files, itertools.accumulate(n_files.values(), initial=0), n_files.values()
        )
        id_range = create_map(
            *(lit(item) for day, *span in id_ranges for item in (day, span))
        )[col(PROCESS_DATE)]
        df = revision.read(layer).where(col(PROCESS_DATE).isin(list(n_files)))
        # Hash the row's values instead of using a counter, so file assignment is deterministic across task retries.
        hash_columns = (
            column(field.name) for field in df.schema if is_comparable(field.dataType)
        )
        partition_id = id_range[0] + pmod(F.hash(*hash_columns), id_range[1])
        revision.replace(
            layer, df.repartitionById(sum(n_files.values()), partition_id), n_files
        )

    plans = run_concurrently(
        spark, *(partial(plan_compaction, layer) for layer in lake.layers)
    )
    if any(plans):
        revision = Revision(spark, lake, _COMPACTED, set().union(*plans))
        run_concurrently(
            spark,
            *(
                partial(compact, layer, plan)
                for layer, plan in zip(lake.layers, plans)
                if plan
            ),
        )
        revision.commit()
    return sum(map(len, plans))


def rerun_date(router: Router, df: DataFrame, day: dt.date) -> None:
    """Reprocess the rows of ``df`` for one date, overwriting that partition in both layers and the report."""
    router.check(df)
    spark = df.sparkSession
    batch_key = f"re{new_batch_key()}"
    revision = Revision(spark, router.lake, "rerun", [day])
    partition_df = df.where(col(PROCESS_DATE) == day)
    with router.scoring(partition_df.withColumn(BATCH_KEY, lit(batch_key))) as scored:
        run_concurrently(
            spark,
            partial(
                revision.replace, router.lake.silver, router.silver_rows(scored), {day}
            ),
            partial(
                revision.replace,
                router.lake.quarantine,
                router.quarantine_rows(scored),
                {day},
            ),
            partial(_replace_counts, revision, router, scored, {day}),
            lambda: router.write_report(router.table_findings(partition_df), batch_key),
        )
    revision.commit()


def revalidate_layers(spark: SparkSession, router: Router) -> DataFrame | None:
    """Revalidate both layers against the router's rules and move rows whose status has changed.

    Only date partitions where a status or a quarantined row's verdicts change are rewritten. Returns their rows
    with a ``movement`` column (released, withdrawn or kept), or ``None`` if no row changed. The report is
    also refreshed for the other dates.
    """
    lake = router.lake
    if not any(layer.is_written(spark) for layer in lake.layers):
        return None
    revision = Revision(spark, lake, "rejudged", lake.dates(spark))
    scoring_router, input_df = _prepare_revalidation(
        router, *map(revision.read, lake.layers)
    )
    is_valid = col(STATUS) == VALID
    was_valid = col("_was_valid")
    with scoring_router.scoring(input_df, by=[BATCH_KEY]) as scored:
        same_verdicts = col("_old_verdicts") == _verdict_list(
            router.rules.row_rules.labels
        )
        changed_dates = dates_in(
            scored.where((was_valid != is_valid) | ~(is_valid | same_verdicts))
        )
        counts_df = lake.report.read(spark, REPORT_SCHEMA).where(col("kind") == ROW)
        recount_dates = changed_dates | dates_in(
            counts_df.where(col(RULES_VERSION) != router.rules.version)
        )
        if not recount_dates:
            return None
        movement = (
            when(was_valid == is_valid, "kept")
            .when(is_valid, "released")
            .otherwise("withdrawn")
        )
        movement_df = scored.withColumn(MOVEMENT, movement).drop(
            "_was_valid", "_old_verdicts"
        )
        rescored_df = scored.drop("_was_valid", "_old_verdicts")
        run_concurrently(
            spark,
            partial(
                revision.replace,
                lake.silver,
                scoring_router.silver_rows(rescored_df),
                changed_dates,
            ),
            partial(
                revision.replace,
                lake.quarantine,
                scoring_router.quarantine_rows(rescored_df),
                changed_dates,
            ),
            partial(_replace_counts, revision, router, rescored_df, recount_dates),
        )
    revision.commit()
    return (
        movement_df.where(col(PROCESS_DATE).isin(list(changed_dates)))
        if changed_dates
        else None
    )


def redecode_quarantine(
    spark: SparkSession,
    router: Router,
    schema: StructType,
    key_aliases: Mapping[str, Sequence[str]] | None = None,
    *,
    quoted_numbers: bool = False,
) -> DataFrame | None:
    """Rerun ``decode_payloads`` on quarantined rows with the given schema and options, then revalidate them.

    Rows that now pass are appended to silver without rewriting its files. The rest keep their payload and get
    updated values and verdicts. Rows without a payload keep their values. Only changed date partitions are
    written. Returns their rows, or ``None`` if nothing changed. The schema may add fields but not change their types.
    """
    lake = router.lake
    revision = Revision(spark, lake, "redecoded", lake.dates(spark))
    df = revision.read(lake.quarantine)
    if PAYLOAD not in df.columns:
        return None
    new_fields = (field for field in schema if field.name not in df.columns)
    df = df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in new_fields}
    )
    if retyped := [
        field.name
        for field in schema
        if (field.name, field.dataType.simpleString()) not in df.dtypes
    ]:
        raise ValueError(
            f"{', '.join(retyped)} would no longer have the type that the stored rows have"
        )

    scoring_router, input_df = _prepare_revalidation(router, df.limit(0), df)
    values = struct(*map(column, schema.names))
    raw_df = input_df.withColumn("_old_values", values).drop(*schema.names)
    input_df = decode_payloads(
        raw_df, schema, other_keys=key_aliases, quoted_numbers=quoted_numbers
    ).withColumns(
        {
            name: when(isnull(PAYLOAD), col("_old_values")[name]).otherwise(
                column(name)
            )
            for name in schema.names
        }
    )
    with scoring_router.scoring(input_df, cache=True, by=[BATCH_KEY]) as scored:
        same_values = to_json("_old_values") == to_json(values)
        same_verdicts = col("_old_verdicts") == _verdict_list(
            router.rules.row_rules.labels
        )
        changed_dates = dates_in(
            scored.where((col(STATUS) == VALID) | ~same_values | ~same_verdicts)
        )
        if not changed_dates:
            return None
        rescored_df = scored.where(col(PROCESS_DATE).isin(list(changed_dates))).drop(
            "_was_valid", "_old_verdicts", "_old_values"
        )
        all_passed = dict.fromkeys(router.rules.row_rules.labels, lit(True))
        union_df = rescored_df.unionByName(
            revision.read(lake.silver).withColumns(all_passed), allowMissingColumns=True
        )
        run_concurrently(
            spark,
            partial(
                revision.add,
                lake.silver,
                scoring_router.silver_rows(rescored_df),
                changed_dates,
            ),
            partial(
                revision.replace,
                lake.quarantine,
                scoring_router.quarantine_rows(rescored_df),
                changed_dates,
            ),
            partial(_replace_counts, revision, router, union_df, changed_dates),
        )
    revision.commit()
    return rescored_df


def _prepare_revalidation(
    router: Router, silver_df: DataFrame, quarantine_df: DataFrame
) -> tuple[Router, DataFrame]:
    """Return a router configured with the stored evidence columns, and the union of both layers.

    The previous validation columns are replaced by ``_was_valid`` and ``_old_verdicts``.
    """
    old_labels = get_columns_by_role(quarantine_df, VERDICT)
    old_results = {
        "_was_valid": col(STATUS) == VALID,
        "_old_verdicts": _verdict_list(old_labels),
    }
    union_df = silver_df.unionByName(
        quarantine_df, allowMissingColumns=True
    ).withColumns(old_results)
    scoring_router = replace(
        router, quarantine_only=get_columns_by_role(quarantine_df, EVIDENCE)
    )
    return scoring_router, union_df.drop(*old_labels, SCORE, STATUS, RULES_VERSION)


def _verdict_list(labels: Iterable[str]) -> Column:
    """Serialize a row's non-null verdicts as sorted ``label=value`` pairs for comparison across rule sets."""
    pairs = (
        concat(lit(f"{label}="), column(label).cast("string"))
        for label in sorted(labels)
    )
    return concat_ws(",", *pairs)


def _replace_counts(
    revision: Revision, router: Router, scored: DataFrame, days: set[dt.date]
) -> None:
    """Recompute the report's row-rule counts for ``days``. Batch-level table-rule findings are preserved."""
    record_rules(scored.sparkSession, router.lake, router.rules)
    revision.replace(
        router.lake.report, router.row_rule_counts(scored, BATCH_KEY), days
    )
