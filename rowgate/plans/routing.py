"""Score a batch, write its validation report, and route each row to silver or quarantine."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from rowgate.functions.columns import column, columns, quoted
from rowgate.operators.binding import Tables
from rowgate.operators.lookup import PreparedSets
from rowgate.operators.scoring import (
    SCORE,
    STATUS,
    VALID,
    NullPolicy,
    Verdicts,
    require_no_column_conflicts,
)
from rowgate.plans.validation import find_faults, validate
from rowgate.rules import ROW, RuleSet
from rowgate.session import cached, has_rows, run_concurrently
from rowgate.sources.layers import BATCH_KEY, PROCESS_DATE, Lake, Layer, new_batch_key
from rowgate.sources.revisions import reopen_batch
from rowgate.sources.rule_files import load_rules
from rowgate.sources.rule_history import record_rules
from rowgate.sources.tables import create_empty_df

log = logging.getLogger(__name__)

RULES_VERSION = "rules_version"

# Quarantine files use column metadata to tag columns that are not part of the record itself.
_ROLE = "rowgate.role"
VERDICT = "verdict"
EVIDENCE = "evidence"

REPORT_SCHEMA = (
    "batch_id bigint, rules_version string, process_date date, rule_no int, rule_name string, fingerprint string, "
    "kind string, rule_type string, column_name string, total bigint, checked bigint, passed bigint, failed bigint, "
    "mostly double, observed double, success boolean, outcome string, details string, problem string, batch_key string"
)


@dataclass(frozen=True)
class Router:
    """Routes the batches of one feed, either stored tables or streaming micro-batches.

    Rows must have a ``process_date``. Valid rows go to silver without their verdicts; invalid
    rows go to quarantine with their verdicts and the ``quarantine_only`` columns, such as the raw
    payload. Both record the ``rules_version`` used to validate them. Table rules are reported and never
    affect routing. ``fields`` lists the columns that schema rules check.
    With ``prepared``, stored value sets are prepared once and reused across batches.
    """

    rules: RuleSet
    lake: Lake
    fields: Sequence[str] | None = None
    tables: Tables | None = None
    null_policy: NullPolicy = NullPolicy.PROPAGATE
    quarantine_only: Sequence[str] = ()
    prepared: PreparedSets | None = None

    def check(self, rows: DataFrame) -> None:
        """Check the rules against the schema of ``rows`` without reading data.

        Raises ``RuleError`` for incompatible row rules and logs warnings for non-fatal problems.
        """
        self._verdicts(rows)
        self._admit(rows)

    def route(
        self,
        rows: DataFrame,
        batch_key: str | None = None,
        *,
        batch_id: int | None = None,
        cache: bool = False,
        first_attempt: bool = False,
        publish: Callable[[DataFrame, str], object] | None = None,
        to_silver: bool = True,
        only_date: dt.date | None = None,
    ) -> str:
        """Route one batch and return its key. Writes are skipped for an empty batch or a layer that gets no rows.

        Rerunning with the same ``batch_key``, even with different rules, overwrites the batch's report
        and its rows for the dates in ``rows``. Set ``first_attempt`` only if the key is new; it skips
        the check for existing output. Use ``cache`` for rows that are expensive to compute; for a
        stored table, rereading it for each layer is preferable to caching it on the executors.

        ``publish`` is called with the valid rows, even if there are none, and the key. If ``to_silver`` is false,
        it is their only sink. Micro-batches, identified by ``batch_id``, skip the checks already run on their stream.
        Set ``only_date`` only if all rows have that date; the report then covers all rules in a single scan.
        """
        if batch_id is None:
            self._admit(rows)
        batch = _Batch(
            rows,
            batch_key or new_batch_key(),
            may_exist=batch_key is not None and not first_attempt,
        )

        def write_report(scored: DataFrame) -> None:
            if self.rules and has_rows(scored):
                self.write_report(
                    self.report(scored, rows.columns, only_date), batch.key, batch_id
                )

        with self.scoring(rows, cache) as scored:
            valid_df = self.silver_rows(scored)
            invalid_df = self.quarantine_rows(scored)
            writes = [
                partial(batch.write_share, self.lake.quarantine, invalid_df),
                partial(write_report, scored),
            ]
            if to_silver:
                writes.append(partial(batch.write_share, self.lake.silver, valid_df))
            if publish:
                writes.append(partial(publish, valid_df, batch.key))
            run_concurrently(rows.sparkSession, *writes)
        batch.supersede_revised_rows(self.lake)
        log.info(
            "batch %s is routed under %s, version %s",
            batch.key,
            self.rules.name,
            self.rules.version,
        )
        return batch.key

    def route_through_gate(
        self, rows: DataFrame, holding_layer: Layer, batch_key: str | None = None
    ) -> DataFrame:
        """Route ``rows``, diverting valid rows to ``holding_layer`` for any date that fails a table rule.

        Returns the findings, which are persisted before any row is written. To release a held date, route its rows
        again with the same ``batch_key`` and rules that they pass. The findings of both runs are retained.
        """
        self._admit(rows)
        batch = _Batch(
            rows, batch_key or new_batch_key(), may_exist=batch_key is not None
        )
        report_key = f"{batch.key}-gate-{new_batch_key()}"
        self.write_report(self.table_findings(rows, PROCESS_DATE), report_key)
        findings_df = self.lake.report.read_batch(
            rows.sparkSession, report_key, REPORT_SCHEMA
        )
        is_held = col(PROCESS_DATE).isin(dates_in(findings_df.where("NOT success")))
        with self.scoring(rows) as scored:
            valid_df = self.silver_rows(scored)
            run_concurrently(
                rows.sparkSession,
                partial(batch.write_share, self.lake.silver, valid_df.where(~is_held)),
                partial(batch.write_share, holding_layer, valid_df.where(is_held)),
                partial(
                    batch.write_share,
                    self.lake.quarantine,
                    self.quarantine_rows(scored),
                ),
            )
        batch.supersede_revised_rows(self.lake)
        return findings_df

    @contextmanager
    def scoring(
        self, rows: DataFrame, cache: bool = False, by: Sequence[str] = ()
    ) -> Iterator[DataFrame]:
        """Yield the scored rows, cached until the context exits if ``cache`` is set or the rules require joins."""
        verdicts = self._verdicts(rows, by)
        evidence = {
            name: when(~_is_valid(), column(name)) for name in self.quarantine_only
        }
        audit_cols = {**evidence, RULES_VERSION: lit(self.rules.version)}
        with ExitStack() as stack:
            # Each join scans its keys first, which would recompute an expensive input unless it is cached.
            with cached(rows) if cache and verdicts.need_joins else nullcontext():
                scored = verdicts.scored(self.null_policy).withColumns(audit_cols)
                if cache or verdicts.need_joins:
                    stack.enter_context(cached(scored))
            yield scored

    def silver_rows(self, scored: DataFrame) -> DataFrame:
        # Set score and status as literals so Spark does not re-evaluate the rules after the filter.
        valid_df = scored.where(_is_valid()).withColumns(
            {SCORE: lit(1.0), STATUS: lit(VALID)}
        )
        return valid_df.drop(*self.rules.row_rules.labels, *self.quarantine_only)

    def quarantine_rows(self, scored: DataFrame) -> DataFrame:
        return self.with_roles(scored.where(~_is_valid()))

    def with_roles(self, scored: DataFrame) -> DataFrame:
        """Tag verdict and evidence columns with metadata so ``get_columns_by_role`` can find them in stored files."""
        roles = {
            **dict.fromkeys(self.rules.row_rules.labels, VERDICT),
            **dict.fromkeys(self.quarantine_only, EVIDENCE),
        }
        tagged_cols = {
            name: column(name).alias(name, metadata={_ROLE: role})
            for name, role in roles.items()
        }
        return scored.select(
            *(tagged_cols.get(name, quoted(name)) for name in scored.columns)
        )

    def report(
        self,
        scored: DataFrame,
        input_columns: Sequence[str],
        only_date: dt.date | None = None,
    ) -> DataFrame:
        """Build the report: row-rule counts per date, which roll up to daily totals, and batch-level table findings."""
        if only_date:
            df = validate(
                scored,
                self.rules,
                fields=self._fields(input_columns),
                tables=self.tables,
                scored=True,
            )
            audit_cols = {PROCESS_DATE: only_date, RULES_VERSION: self.rules.version}
            return df.withColumns(
                {
                    name: when(col("kind") == ROW, value)
                    for name, value in audit_cols.items()
                }
            )
        counts = self.row_rule_counts(scored)
        if not self.rules.table_rules:
            return counts
        return counts.unionByName(
            self.table_findings(scored.select(*columns(input_columns))),
            allowMissingColumns=True,
        )

    def row_rule_counts(self, scored: DataFrame, *by: str) -> DataFrame:
        counts = validate(
            scored,
            self.rules.row_rules,
            by=[PROCESS_DATE, *by],
            tables=self.tables,
            scored=True,
        )
        return counts.withColumn(RULES_VERSION, lit(self.rules.version))

    def table_findings(self, rows: DataFrame, *by: str) -> DataFrame:
        return validate(
            rows,
            self.rules.table_rules,
            by=by,
            fields=self._fields(rows.columns),
            tables=self.tables,
        )

    def write_report(
        self, report_df: DataFrame, batch_key: str, batch_id: int | None = None
    ) -> None:
        record_rules(report_df.sparkSession, self.lake, self.rules)
        audit_cols = lit(batch_id).cast("bigint").alias("batch_id"), lit(
            self.rules.version
        ).alias(RULES_VERSION)
        self.lake.report.append(
            report_df.drop(RULES_VERSION).select(*audit_cols, "*"), batch_key
        )

    def _admit(self, rows: DataFrame) -> None:
        require_no_column_conflicts(rows, [BATCH_KEY])
        static_df = (
            create_empty_df(rows.sparkSession, rows.schema)
            if rows.isStreaming
            else rows
        )
        for label, error in find_faults(static_df, self.rules, self.tables).items():
            log.warning("%s of %s: %s", label, self.rules.name, error)

    def _verdicts(self, rows: DataFrame, by: Sequence[str] = ()) -> Verdicts:
        require_no_column_conflicts(rows, [RULES_VERSION, SCORE, STATUS])
        return Verdicts.on(rows, self.rules, self.tables, by, prepared=self.prepared)

    def _fields(self, input_columns: Sequence[str]) -> Sequence[str]:
        excluded_cols = (PROCESS_DATE, *self.quarantine_only)
        return (
            [name for name in input_columns if name not in excluded_cols]
            if self.fields is None
            else self.fields
        )


def route_table(
    rows: DataFrame,
    rule_file: str,
    lake: Lake,
    process_date: dt.date | None = None,
    *,
    fields: Sequence[str] | None = None,
    tables: Tables | None = None,
    null_policy: NullPolicy = NullPolicy.PROPAGATE,
    batch_key: str | None = None,
) -> str:
    """Route a stored table as one batch for ``process_date`` (default: today in UTC) and return the batch key."""
    require_no_column_conflicts(rows, [PROCESS_DATE])
    router = Router(
        load_rules(rows.sparkSession, rule_file), lake, fields, tables, null_policy
    )
    day = process_date or dt.datetime.now(dt.UTC).date()
    return router.route(
        rows.withColumn(PROCESS_DATE, lit(day)), batch_key, only_date=day
    )


def daily_row_rule_totals(report_df: DataFrame) -> DataFrame:
    """Aggregate the stored row-rule counts across batches by date and rule."""
    totals_df = (
        report_df.where("failed IS NOT NULL")
        .groupBy(PROCESS_DATE, "rule_no", "column_name")
        .agg(
            F.sum("checked").alias("total"),
            F.sum("passed").alias("passed"),
            F.sum("failed").alias("failed"),
        )
    )
    return totals_df.selectExpr(
        "*",
        "try_divide(100 * failed, total) AS fail_rate",
        "if(failed = 0, 'PASSED', 'FAILED') AS outcome",
    )


def get_columns_by_role(df: DataFrame, role: str) -> list[str]:
    """Return the names of the ``VERDICT`` or ``EVIDENCE`` columns, regardless of which rule set wrote them."""
    return [field.name for field in df.schema if field.metadata.get(_ROLE) == role]


@dataclass(frozen=True)
class _Batch:
    """The ``rows`` routed under one batch ``key``. ``may_exist`` means an earlier attempt may have written output."""

    rows: DataFrame
    key: str
    may_exist: bool

    def write_share(self, layer: Layer, layer_df: DataFrame) -> None:
        """Write the rows routed to ``layer``, if there are any."""
        existing_dates = (
            layer.dates_of(layer_df.sparkSession, self.key) if self.may_exist else set()
        )
        if existing_dates:
            # Clear partitions whose rows all moved to other layers, since the write below would not overwrite them.
            stale_dates = (existing_dates & dates_in(self.rows)) - dates_in(layer_df)
            layer.write_empty_partitions(layer_df, stale_dates, self.key)
        if has_rows(layer_df):
            layer.append(layer_df, self.key, is_new=not self.may_exist)

    def supersede_revised_rows(self, lake: Lake) -> None:
        if self.may_exist:
            reopen_batch(
                self.rows.sparkSession, lake, self.key, partial(dates_in, self.rows)
            )


def dates_in(rows: DataFrame) -> set[dt.date]:
    return {day for (day,) in rows.select(PROCESS_DATE).distinct().collect() if day}


def _is_valid() -> Column:
    return expr(f"{STATUS} = '{VALID}'")
