"""Data quality rule definitions and ordered rule sets."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

ROW = "row"
TABLE = "table"

# Maps each rule type to its kind (row or table). Populated as rule types are registered.
KNOWN_KINDS: dict[str, str] = {}

# Unregistered types are treated as table rules if they have one of these prefixes, and as row rules otherwise.
TABLE_RULE_PREFIXES = (
    "expect_table_",
    "expect_column_to_exist",
    "expect_column_min_",
    "expect_column_max_",
    "expect_column_mean_",
    "expect_column_median_",
    "expect_column_sum_",
    "expect_column_stdev_",
    "expect_column_unique_value_count_",
    "expect_column_proportion_",
    "expect_column_distinct_values_",
    "expect_column_most_common_",
    "expect_column_quantile_",
    "expect_column_kl_",
    "expect_compound_columns_to_be_unique",
    "expect_column_values_to_be_increasing",
    "expect_column_values_to_be_decreasing",
)


class RuleError(ValueError):
    """Raised when a rule cannot be applied as defined."""


class UnknownRuleType(RuleError):
    """Raised when a rule's type is not registered."""


@dataclass(frozen=True)
class Rule:
    """A single data quality expectation for a table.

    ``number`` is the rule's index in its set. ``name`` overrides the default result column name
    ``rule_<number>``, keeping it stable when the set is edited. ``defect`` holds the error message
    for an invalid definition; such a rule is reported instead of applied.
    ``stray_keys`` lists unrecognized keys in the definition, which are usually typos.
    """

    type: str | None
    column: str | None = None
    kwargs: Mapping[str, Any] = field(default_factory=dict)
    name: str | None = None
    number: int = 0
    defect: str | None = None
    stray_keys: tuple[str, ...] = ()

    @property
    def kind(self) -> str:
        return KNOWN_KINDS.get(
            self.type,
            TABLE if (self.type or "").startswith(TABLE_RULE_PREFIXES) else ROW,
        )

    @property
    def label(self) -> str:
        """The name of this rule's result column."""
        return self.name or f"rule_{self.number}"

    @property
    def tested_column(self) -> str | None:
        """The column under test, taken from ``column`` or the rule's parameters."""
        candidates = (
            self.column,
            self.kwargs.get("column"),
            self.kwargs.get("column_A"),
        )
        return next((name for name in candidates if isinstance(name, str)), None)

    @property
    def fingerprint(self) -> str:
        """A hash of the rule's type, column and parameters, independent of its position in the set."""
        return _digest(
            [
                self.type,
                self.column,
                {str(key): value for key, value in self.kwargs.items()},
            ]
        )


@dataclass(frozen=True)
class RuleSet:
    """An ordered, named collection of rules for one table."""

    rules: tuple[Rule, ...] = ()
    name: str = "rules"

    def __post_init__(self) -> None:
        label_counts = Counter(rule.label.lower() for rule in self.rules)
        duplicates = sorted(label for label, count in label_counts.items() if count > 1)
        if duplicates:
            raise RuleError(
                f"rule names are used more than once: {', '.join(duplicates)}"
            )

    @classmethod
    def of(cls, rules: Iterable[Rule], name: str = "rules") -> RuleSet:
        """Build a rule set, numbering ``rules`` from 0 in the order given."""
        return cls(
            tuple(replace(rule, number=number) for number, rule in enumerate(rules)),
            name,
        )

    @classmethod
    def named(cls, **rules: Rule) -> RuleSet:
        """Build a rule set, using the keyword argument names as result column names."""
        return cls.of(replace(rule, name=name) for name, rule in rules.items())

    def __iter__(self) -> Iterator[Rule]:
        return iter(self.rules)

    def __len__(self) -> int:
        return len(self.rules)

    @property
    def row_rules(self) -> RuleSet:
        return replace(self, rules=tuple(rule for rule in self if rule.kind == ROW))

    @property
    def table_rules(self) -> RuleSet:
        return replace(self, rules=tuple(rule for rule in self if rule.kind == TABLE))

    @property
    def labels(self) -> list[str]:
        return [rule.label for rule in self]

    @property
    def version(self) -> str:
        """A short hash that changes whenever a rule is added, edited, moved or removed."""
        return _digest([(rule.label, rule.fingerprint) for rule in self])

    def edit(self, number: int, **kwargs: Any) -> RuleSet:
        """Return a copy with ``kwargs`` merged into the parameters of rule ``number``."""
        if all(rule.number != number for rule in self):
            raise RuleError(f"rule set {self.name!r} has no rule {number}")
        edited = (
            (
                replace(rule, kwargs={**rule.kwargs, **kwargs})
                if rule.number == number
                else rule
            )
            for rule in self
        )
        return replace(self, rules=tuple(edited))


def expect(expectation: str, column: str | None = None, /, **kwargs: Any) -> Rule:
    """Define a rule in code, e.g. ``expect("column_values_to_be_between", "age", min_value=0)``."""
    return Rule(f"expect_{expectation}", column, kwargs)


def normalize_type_name(name: str) -> str:
    """Convert a class-style name like ``ExpectColumnValuesToNotBeNull`` to snake_case. Other names are unchanged."""
    if not re.fullmatch("Expect[A-Z][A-Za-z0-9]*", name):
        return name
    matches = (
        rule_type
        for rule_type in KNOWN_KINDS
        if rule_type.replace("_", "") == name.lower()
    )
    return next(matches, re.sub("(?<=.)(?=[A-Z])", "_", name).lower())


def _digest(content: Any) -> str:
    return hashlib.sha256(
        json.dumps(content, sort_keys=True, default=str).encode()
    ).hexdigest()[:12]
