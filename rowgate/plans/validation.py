"""Validate a table against a rule set, either as a whole or per group."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    isnotnull,
    to_json,
)

from rowgate.functions.columns import column, columns, quoted, build_struct
from rowgate.functions.text import may_overflow_stack
from rowgate.operators.binding import BoundRule, Tables
from rowgate.operators.lookup import Lookups
from rowgate.operators.measures import Measures
from rowgate.operators.row_rules import ROW_RULES, row_verdict
from rowgate.operators.table_rules import Finding, TableContext, evaluate_table_rule
from rowgate.rules import ROW, Rule, RuleError, RuleSet, UnknownRuleType
from rowgate.sources.tables import literal_struct_array

log = logging.getLogger(__name__)

# Static rule metadata, plus the indexes of each rule's results in the aggregated arrays.
_DECLARED_FIELDS = (
    "rule_no int, rule_name string, fingerprint string, kind string, rule_type string, column_name string, "
    "mostly double, problem string, harmless boolean, joined boolean, met_at int, checked_at int, finding_at int"
)
_FINDINGS_TYPE = "array<struct<observed: double, success: boolean, details: string>>"
_DISPLAY_COLUMNS = (
    "rule_no",
    "rule_type",
    "column_name",
    "total",
    "observed",
    "outcome",
    "details",
    "problem",
)


def validate(
    df: DataFrame,
    rules: RuleSet,
    *,
    by: Sequence[str] = (),
    fields: Sequence[str] | None = None,
    tables: Tables | None = None,
    scored: bool = False,
) -> DataFrame:
    """Return a data quality report with one row per rule, or per rule and group if ``by`` is set.

    ``fields`` lists the columns visible to schema rules and defaults to all columns.
    ``tables`` holds the reference tables used by the rules. If ``scored`` is true, ``df`` already
    contains the verdict columns, which are aggregated instead of recomputed.

    Output columns, following the ``by`` columns:

    * ``rule_no``, ``rule_name``, ``fingerprint``, ``kind`` (row or table), ``rule_type``, ``column_name``
    * ``total``: the group's row count
    * ``checked``, ``passed``, ``failed``, ``mostly``: row rules only; a null verdict counts as a failure
    * ``observed``: the percentage of failed rows, or the statistic of a table rule
    * ``success`` and ``outcome`` (PASSED, FAILED or ERROR)
    * ``details``: additional diagnostics for a table rule, as JSON
    * ``problem``: why the rule could not be applied

    An invalid rule is reported as ERROR and the remaining rules still run. Its ``success`` is false,
    unless it is a row rule of unknown type, which rejects no rows.
    """
    context = TableContext(Measures(df, by), df.columns if fields is None else fields)
    counts = _ConditionCounts(Lookups(df, by), tables, scored)
    rule_records, findings = [], []
    for rule in rules:
        try:
            if rule.kind == ROW:
                metadata = counts.add(rule)
            else:
                findings.append(
                    _to_report_struct(
                        evaluate_table_rule(rule, context, df.schema, tables)
                    )
                )
                metadata = {"finding_at": len(findings) - 1}
        except RuleError as error:
            log.warning("%s of %s was not applied: %s", rule.label, rules.name, error)
            metadata = {
                "problem": str(error),
                "harmless": rule.kind == ROW and isinstance(error, UnknownRuleType),
            }
        rule_records.append({**_describe_rule(rule), **metadata})

    metrics = (
        context.measures.row_count.alias("_total"),
        context.measures.true_counts(counts.plain).alias("_counts"),
        context.measures.true_counts(counts.joined, over=counts.joined_rows()).alias(
            "_joined_counts"
        ),
        array(*findings).cast(_FINDINGS_TYPE).alias("_findings"),
    )
    exploded_rules = explode(
        literal_struct_array(rule_records, _DECLARED_FIELDS)
    ).alias("_rule")
    return _build_report(
        context.measures.frame()
        .select(*columns(by), *metrics)
        .select("*", exploded_rules),
        by,
    )


def judge_table(
    df: DataFrame,
    rules: RuleSet,
    *,
    by: Sequence[str] = (),
    fields: Sequence[str] | None = None,
    tables: Tables | None = None,
    expected_groups: DataFrame | None = None,
    one_scan: bool = False,
) -> DataFrame:
    """Evaluate the table rules and return typed results for use in downstream queries.

    The output has one row per group, with the ``by`` columns, ``row_count`` and one struct per rule,
    named by its label. Each struct holds ``success``, ``observed`` and rule-specific diagnostics.
    Groups in ``expected_groups`` are evaluated even if empty. An invalid rule raises ``RuleError``.

    ``one_scan`` computes distinct counts in the same scan as the other statistics. This is faster when
    there are few of them and the input is expensive to recompute, as with decoded messages.
    """
    context = TableContext(
        Measures(df, by, one_scan=one_scan), df.columns if fields is None else fields
    )
    findings = [
        evaluate_table_rule(rule, context, df.schema, tables)
        .as_struct()
        .alias(rule.label)
        for rule in rules.table_rules
    ]
    metrics_df = context.measures.frame(expected_groups)
    return metrics_df.select(
        *columns(by), context.measures.row_count.alias("row_count"), *findings
    )


def find_faults(
    df: DataFrame, rules: RuleSet, tables: Tables | None = None
) -> dict[str, RuleError]:
    """Check the rule definitions without reading data and return any errors, keyed by rule label.

    Reports rules that cannot be applied to ``df``, unused keys, and regexes that may overflow the stack on long values.
    """
    errors = {}
    context = TableContext(Measures(df), df.columns)
    counts = _ConditionCounts(Lookups(df), tables, scored=False)
    for rule in rules:
        parameters = _TrackedParameters(rule.kwargs)
        try:
            if rule.kind == ROW:
                counts.add(replace(rule, kwargs=parameters))
            else:
                evaluate_table_rule(
                    replace(rule, kwargs=parameters), context, df.schema, tables
                )
            if unused_keys := [*rule.stray_keys, *parameters.unread()]:
                raise RuleError(f"the key(s) {', '.join(unused_keys)} have no effect")
            for pattern in filter(
                None, [parameters.get("regex"), *(parameters.get("regex_list") or [])]
            ):
                if may_overflow_stack(pattern):
                    raise RuleError(
                        f"{pattern!r} can overflow the stack on long values; repeat a class, or use *+"
                    )
        except RuleError as error:
            errors[rule.label] = error
    return errors


def show_report(
    report_df: DataFrame, by: Sequence[str] = (), max_rows: int = 1000
) -> None:
    """Print each rule's outcome and observed values, listing rules that did not pass first."""
    sorted_df = report_df.orderBy(
        col("outcome") == "PASSED", *map(asc_nulls_last, columns(by)), "rule_no"
    )
    sorted_df.select(*columns(by), *_DISPLAY_COLUMNS).show(max_rows, truncate=False)


class _TrackedParameters(dict):
    """A dict of rule parameters that tracks which keys are read through ``get``."""

    def __init__(self, parameters: Mapping[str, object]) -> None:
        nested = {
            key: _TrackedParameters(value)
            for key, value in parameters.items()
            if isinstance(value, Mapping)
        }
        super().__init__({**parameters, **nested})
        self._read: set[str] = set()

    def get(self, key: str, default: object = None) -> object:
        self._read.add(key)
        return super().get(key, default)

    def unread(self) -> Iterator[str]:
        for key, value in self.items():
            if key not in self._read:
                yield str(key)
            elif isinstance(value, _TrackedParameters):
                yield from (f"{key}.{nested_key}" for nested_key in value.unread())


@dataclass
class _ConditionCounts:
    """Row rule conditions to count matches for, split by whether they require a join."""

    lookups: Lookups
    tables: Tables | None
    scored: bool
    plain: list[Column] = field(default_factory=list)
    joined: list[Column] = field(default_factory=list)

    def add(self, rule: Rule) -> dict[str, object]:
        """Register a rule and return its threshold and the indexes of its counts."""
        previous_lookup_count = len(self.lookups)
        is_scored = self.scored and rule.type in ROW_RULES
        verdict = (
            column(rule.label)
            if is_scored
            else row_verdict(rule, self.lookups, self.tables)
        )
        bound_rule = BoundRule(rule, self.lookups.rows.schema)
        requires_join = len(self.lookups) > previous_lookup_count
        conditions = self.joined if requires_join else self.plain
        metadata = {
            "mostly": bound_rule.share("mostly", 1),
            "joined": requires_join,
            "met_at": len(conditions),
        }
        conditions.append(verdict)
        if bound_rule.flag("ignore_nulls"):
            metadata["checked_at"] = len(self.plain)
            self.plain.append(isnotnull(bound_rule.operand().value))
        return metadata

    def joined_rows(self) -> DataFrame | None:
        return self.lookups.joined() if self.joined else None


def _to_report_struct(finding: Finding) -> Column:
    details = (
        to_json(build_struct(**finding.evidence), {"ignoreNullFields": "false"})
        if finding.evidence
        else None
    )
    return build_struct(
        observed=finding.observed_number, success=finding.decided, details=details
    )


def _describe_rule(rule: Rule) -> dict[str, object]:
    return {
        "rule_no": rule.number,
        "rule_name": rule.label,
        "fingerprint": rule.fingerprint,
        "kind": rule.kind,
        "rule_type": rule.type,
        "column_name": rule.tested_column,
    }


def _build_report(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    rule_metrics_df = metrics_df.selectExpr(
        *map(quoted, by),
        "_rule",
        "_total",
        "_total - get(if(_rule.joined, _joined_counts, _counts), _rule.met_at) AS _failed",
        "if(_rule.met_at IS NULL, NULL, coalesce(get(_counts, _rule.checked_at), _total)) AS _checked",
        "get(_findings, _rule.finding_at) AS _finding",
    )
    meets_threshold = (
        "_failed = 0 OR try_divide(_checked - _failed, _checked) >= _rule.mostly"
    )
    success = f"coalesce(_rule.harmless, _finding.success, {meets_threshold})"
    return rule_metrics_df.selectExpr(
        *map(quoted, by),
        *(
            f"_rule.{name}"
            for name in (
                "rule_no",
                "rule_name",
                "fingerprint",
                "kind",
                "rule_type",
                "column_name",
            )
        ),
        "_total AS total",
        "_checked AS checked",
        "_checked - _failed AS passed",
        "_failed AS failed",
        "_rule.mostly",
        "coalesce(_finding.observed, try_divide(100 * _failed, _checked)) AS observed",
        f"{success} AS success",
        f"CASE WHEN _rule.problem IS NOT NULL THEN 'ERROR' WHEN {success} THEN 'PASSED' ELSE 'FAILED' END AS outcome",
        "_finding.details",
        "_rule.problem",
    )
