"""Read and write rule sets as YAML files.

A file contains an optional ``meta.table_name`` and a list of ``expectations``, each with a ``type``
and, as needed, a ``column``, ``kwargs`` and a ``name``.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from importlib import resources
from typing import Any

import yaml
from pyspark.sql import SparkSession

from rowgate.rules import Rule, RuleError, RuleSet, normalize_type_name
from rowgate.sources import files

PACKAGED_PREFIX = "packaged:"

_ENTRY_KEYS = (
    "type",
    "expectation_type",
    "column",
    "kwargs",
    "name",
    "meta",
    "description",
)


def load_rules(spark: SparkSession, path: str) -> RuleSet:
    """Load a rule file from any file system Spark supports, or from ``packaged:<name>``. The file must exist."""
    if path.startswith(PACKAGED_PREFIX):
        return packaged_rules(path.removeprefix(PACKAGED_PREFIX))
    return parse_rules(files.read_text(spark, path))


def load_rules_for_table(
    spark: SparkSession, rules_dir: str, table_name: str
) -> RuleSet:
    """Load ``<rules_dir>/<table_name>.yaml``, or return an empty rule set if the file does not exist."""
    path = f"{rules_dir.rstrip('/')}/{table_name}.yaml"
    return (
        load_rules(spark, path)
        if files.exists(spark, path)
        else RuleSet(name=table_name)
    )


def packaged_rules(name: str) -> RuleSet:
    """Load one of the rule files bundled in ``rowgate/rulesets``."""
    return parse_rules(
        resources.files("rowgate")
        .joinpath("rulesets", f"{name}.yaml")
        .read_text("utf-8")
    )


def save_rules(
    spark: SparkSession, rules: RuleSet, path: str, *, overwrite: bool = False
) -> None:
    """Write ``rules`` as YAML that round-trips through ``load_rules``."""
    files.write_text(spark, path, format_rules(rules), overwrite=overwrite)


def parse_rules(text: str) -> RuleSet:
    """Parse a rule set from YAML text. A malformed entry is flagged with a ``defect`` and does not affect the rest."""
    try:
        document = yaml.safe_load(text) or {}
    except yaml.YAMLError as error:
        raise RuleError(f"the rule file is not valid YAML: {error}") from None
    if not isinstance(document, Mapping) or not isinstance(
        document.get("expectations") or [], list
    ):
        raise RuleError("a rule file must be a mapping whose 'expectations' is a list")
    if "expectations" not in document and (
        unknown_keys := [str(key) for key in document if key != "meta"]
    ):
        raise RuleError(
            f"the rule file has no 'expectations', but the unknown key(s) {', '.join(unknown_keys)}"
        )
    meta = document.get("meta")
    name = meta.get("table_name") if isinstance(meta, Mapping) else None
    return RuleSet.of(
        map(rule_from_entry, document.get("expectations") or []), str(name or "rules")
    )


def rule_from_entry(entry: Any) -> Rule:
    """Build a rule from one entry of a rule file, or from a dictionary of the same shape."""
    if not isinstance(entry, Mapping):
        return Rule(None, defect="a rule must be a mapping")
    raw_values = (
        entry.get("type") or entry.get("expectation_type"),
        entry.get("column"),
        entry.get("name"),
    )
    rule_type, column, name = (
        None if value is None else str(value) for value in raw_values
    )
    rule_type = rule_type and normalize_type_name(rule_type)
    kwargs = entry.get("kwargs")
    if kwargs is not None and not isinstance(kwargs, Mapping):
        return Rule(rule_type, column, name=name, defect="kwargs must be a mapping")
    unknown_keys = tuple(str(key) for key in entry if key not in _ENTRY_KEYS)
    return Rule(rule_type, column, dict(kwargs or {}), name, stray_keys=unknown_keys)


def format_rules(rules: RuleSet) -> str:
    entries = []
    for rule in rules:
        entry = {
            "type": rule.type,
            "column": rule.column,
            "name": rule.name,
            "kwargs": _to_yaml_value(rule.kwargs) or None,
        }
        entries.append(
            {key: value for key, value in entry.items() if value is not None}
        )
    document = {"meta": {"table_name": rules.name}, "expectations": entries}
    return yaml.safe_dump(document, sort_keys=False, width=120)


def _to_yaml_value(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _to_yaml_value(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_yaml_value(item) for item in value]
    return str(value) if isinstance(value, Decimal) else value
