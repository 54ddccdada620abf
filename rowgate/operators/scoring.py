"""Compute rule verdicts, a quality score and a validation status for each row."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from rowgate.functions.columns import quoted
from rowgate.operators.binding import Tables
from rowgate.operators.lookup import Lookups, PreparedSets
from rowgate.operators.row_rules import row_verdict
from rowgate.rules import RuleError, RuleSet, UnknownRuleType

log = logging.getLogger(__name__)

SCORE = "score"
STATUS = "status"
VALID = "VALID"
INVALID = "INVALID"


class NullPolicy(StrEnum):
    """How a null verdict affects a row's score and status."""

    PROPAGATE = "propagate"
    """The row is invalid and has no score."""

    FAIL = "fail"
    """The verdict counts as false."""

    SKIP = "skip"
    """The verdict counts as true."""


_PASS_CONDITION_TEMPLATES = {
    NullPolicy.PROPAGATE: "{}",
    NullPolicy.FAIL: "{} IS TRUE",
    NullPolicy.SKIP: "{} IS NOT FALSE",
}


@dataclass(frozen=True)
class Verdicts:
    """The verdict columns for the row-level ``rules`` on one table. Building them reads no data."""

    rules: RuleSet
    lookups: Lookups
    columns: Mapping[str, Column]

    @classmethod
    def on(
        cls,
        df: DataFrame,
        rules: RuleSet,
        tables: Tables | None = None,
        by: Sequence[str] = (),
        *,
        skip_faulty: bool = False,
        prepared: PreparedSets | None = None,
    ) -> Verdicts:
        """Build the verdict columns for ``df``. Uniqueness is checked within each ``by`` group.

        A rule of unknown type logs a warning and passes every row. Any other invalid rule raises
        ``RuleError``, so that rows are never marked valid by a rule that was not applied.
        With ``skip_faulty``, both kinds of rule are skipped with a warning.
        """
        require_no_column_conflicts(df, rules.row_rules.labels)
        lookups = Lookups(df, by, prepared)
        applied_rules = []
        verdicts = {}
        for rule in rules.row_rules:
            try:
                verdict = row_verdict(rule, lookups, tables)
            except RuleError as error:
                if skip_faulty:
                    log.warning(
                        "%s of %s is left out: %s", rule.label, rules.name, error
                    )
                    continue
                if not isinstance(error, UnknownRuleType):
                    raise RuleError(f"{rule.label} of {rules.name}: {error}") from error
                log.warning(
                    "%s of %s rejects no row: %s", rule.label, rules.name, error
                )
                verdict = lit(True)
            applied_rules.append(rule)
            verdicts[rule.label] = verdict
        return cls(RuleSet(tuple(applied_rules), rules.name), lookups, verdicts)

    @property
    def need_joins(self) -> bool:
        return bool(self.lookups)

    def judged(self) -> DataFrame:
        """Return the rows with all verdict columns added in a single projection."""
        return (
            self.lookups.joined()
            .withColumns(dict(self.columns))
            .drop(*self.lookups.flags)
        )

    def scored(self, null_policy: NullPolicy = NullPolicy.PROPAGATE) -> DataFrame:
        """Return the rows with their verdict columns, ``score`` and ``status``."""
        require_no_column_conflicts(self.lookups.rows, [SCORE, STATUS])
        result_cols = {
            SCORE: score(self.rules, null_policy),
            STATUS: status(self.rules, null_policy),
        }
        return self.judged().withColumns(result_cols)

    def tallied(self) -> DataFrame:
        """Return the rows with a verdict summary, for rule sets too large to keep one column per rule.

        Adds the ``passed``, ``failed`` and ``undecided`` counts, the ``score`` (null if any verdict
        is null or there are no rules), the ``status``, and the number of the ``first_failed`` rule.
        """
        labels = self.rules.labels
        summary_cols = {
            "passed": _count([f"{quoted(label)} IS TRUE" for label in labels]),
            "undecided": _count([f"{quoted(label)} IS NULL" for label in labels]),
            "first_failed": _first_unmet_rule(self.rules),
        }
        derived_cols = {
            "failed": expr(f"{len(labels)} - passed - undecided"),
            SCORE: expr(f"if(undecided = 0, try_divide(passed, {len(labels)}), NULL)"),
            STATUS: expr(f"if(passed = {len(labels)}, '{VALID}', '{INVALID}')"),
        }
        require_no_column_conflicts(self.lookups.rows, [*summary_cols, *derived_cols])
        return (
            self.judged()
            .withColumns(summary_cols)
            .drop(*labels)
            .withColumns(derived_cols)
        )


def add_verdicts(
    df: DataFrame, rules: RuleSet, tables: Tables | None = None
) -> DataFrame:
    """Add a column for each row rule that is true, false or, where a value is missing, null."""
    return Verdicts.on(df, rules, tables).judged()


def score_rows(
    df: DataFrame,
    rules: RuleSet,
    tables: Tables | None = None,
    null_policy: NullPolicy = NullPolicy.PROPAGATE,
) -> DataFrame:
    """Add the verdict columns, ``score`` and ``status``."""
    return Verdicts.on(df, rules, tables).scored(null_policy)


def score(rules: RuleSet, null_policy: NullPolicy = NullPolicy.PROPAGATE) -> Column:
    """Return the fraction of row rules that a row passes, or 1 if there are no row rules."""
    if not rules.row_rules:
        return lit(1.0)
    return _count(_pass_conditions(rules, null_policy)) / len(rules.row_rules)


def is_valid(rules: RuleSet, null_policy: NullPolicy = NullPolicy.PROPAGATE) -> Column:
    """Return whether a row passes every row rule. The result is never null."""
    effective_policy = (
        NullPolicy.SKIP if null_policy == NullPolicy.SKIP else NullPolicy.FAIL
    )
    return expr(" AND ".join(_pass_conditions(rules, effective_policy)) or "true")


def status(rules: RuleSet, null_policy: NullPolicy = NullPolicy.PROPAGATE) -> Column:
    return when(is_valid(rules, null_policy), VALID).otherwise(INVALID)


def unmet_rules(rules: RuleSet) -> Column:
    """Return the numbers of the rules whose verdict is false or null, in ascending order."""
    sorted_rules = sorted(rules.row_rules, key=lambda rule: rule.number)
    rule_numbers_sql = ", ".join(
        f"if({quoted(rule.label)}, NULL, {rule.number})" for rule in sorted_rules
    )
    return expr(f"array_compact(CAST(array({rule_numbers_sql}) AS array<int>))")


def require_no_column_conflicts(df: DataFrame, col_names: Iterable[str]) -> None:
    """Raise ``RuleError`` if a result column would overwrite an existing column (case-insensitive)."""
    existing_names = {name.lower() for name in df.columns}
    conflicts = [name for name in col_names if name.lower() in existing_names]
    if conflicts:
        raise RuleError(
            f"the table already has the result column(s) {', '.join(conflicts)}; rename them first"
        )


def _first_unmet_rule(rules: RuleSet) -> Column:
    sorted_rules = sorted(rules.row_rules, key=lambda rule: rule.number)
    when_clauses = " ".join(
        f"WHEN {quoted(rule.label)} IS NOT TRUE THEN {rule.number}"
        for rule in sorted_rules
    )
    return expr(f"CASE {when_clauses} END" if when_clauses else "CAST(NULL AS int)")


def _pass_conditions(rules: RuleSet, null_policy: NullPolicy) -> list[str]:
    return [
        _PASS_CONDITION_TEMPLATES[NullPolicy(null_policy)].format(quoted(label))
        for label in rules.row_rules.labels
    ]


def _count(conditions: Sequence[str]) -> Column:
    """Count the SQL ``conditions`` that are true. They are summed as doubles to avoid an overflow check per term."""

    def build_balanced_sum(terms: Sequence[str]) -> str:
        mid = len(terms) // 2
        return (
            f"({build_balanced_sum(terms[:mid])} + {build_balanced_sum(terms[mid:])})"
            if mid
            else f"double({terms[0]})"
        )

    return expr(f"int({build_balanced_sum(conditions or ['false'])})")
