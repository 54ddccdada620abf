"""Track the row rules for each ``rules_version`` written to a lake."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import SparkSession

from rowgate.rules import RuleSet
from rowgate.sources.commits import Commit
from rowgate.sources.layers import Lake

HISTORY_FIELDS = "version_no int, rules_version string, rule_name string, fingerprint string, rule_type string, column_name string"


def record_rules(spark: SparkSession, lake: Lake, rules: RuleSet) -> None:
    """Record the rule metadata for this version's verdict columns, unless the version is already recorded."""
    rule_metadata = [
        dict(
            rule_name=rule.label,
            fingerprint=rule.fingerprint,
            rule_type=rule.type,
            column_name=rule.tested_column,
        )
        for rule in rules.row_rules
    ]
    while rules.version not in (commit := _last_commit(spark, lake)).state:
        with suppress(FileExistsError):
            commit.follow_with(spark, {**commit.state, rules.version: rule_metadata})


def rule_history(spark: SparkSession, lake: Lake) -> list[dict[str, object]]:
    """Return a ``HISTORY_FIELDS`` record per row rule and version, numbering versions from 1 in order of first use."""
    versions = enumerate(_last_commit(spark, lake).state.items(), start=1)
    return [
        {"version_no": num, "rules_version": version, **rule}
        for num, (version, rules) in versions
        for rule in rules
    ]


def _last_commit(spark: SparkSession, lake: Lake) -> Commit:
    return Commit.latest(spark, f"{lake.report.path.rstrip('/')}/_rule_history")
