"""Schema and standard rules for the profile feed."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from rowgate.rules import RuleSet
from rowgate.sources.rule_files import PACKAGED_PREFIX, packaged_rules

# The nine profile fields, in storage order.
_FIELD_TYPES = {
    "id": StringType(),
    "name": StringType(),
    "age": IntegerType(),
    "role": StringType(),
    "salary": DoubleType(),
    "email": StringType(),
    "transaction_date": StringType(),
    "extra_metadata": StringType(),
    "null_col_placeholder": StringType(),
}

PROFILE_FIELDS = tuple(_FIELD_TYPES)
STANDARD_RULE_FILE = f"{PACKAGED_PREFIX}profiles"

# Rule indexes in the standard rule file.
AGE_RULE = 1
ROLE_RULE = 2
EXPECTED_ROLES_RULE = 7


def profile_schema(*fields: str) -> StructType:
    """Return the schema for the given profile fields, or for all fields by default."""
    return StructType(
        [StructField(name, _FIELD_TYPES[name]) for name in fields or PROFILE_FIELDS]
    )


def standard_rules() -> RuleSet:
    return packaged_rules("profiles")


def standard_roles() -> list[str]:
    return standard_rules().rules[ROLE_RULE].kwargs["value_set"]


def with_working_age(rules: RuleSet) -> RuleSet:
    """Return a copy of the standard ``rules`` with the age range narrowed to 18-60."""
    return rules.edit(AGE_RULE, min_value=18, max_value=60)


def with_additional_roles(rules: RuleSet, *roles: str) -> RuleSet:
    return rules.edit(
        ROLE_RULE, value_set=[*rules.rules[ROLE_RULE].kwargs["value_set"], *roles]
    )


def with_renamed_role(rules: RuleSet, old_role: str, new_role: str) -> RuleSet:
    """Return a copy of the standard ``rules`` that allows ``new_role`` and expects it in place of ``old_role``."""
    expected = [
        new_role if role == old_role else role
        for role in rules.rules[EXPECTED_ROLES_RULE].kwargs["value_set"]
    ]
    return with_additional_roles(rules, new_role).edit(
        EXPECTED_ROLES_RULE, value_set=expected
    )


def revised_rules() -> RuleSet:
    """Return the planned revision of the standard rules, with working-age limits and three additional roles."""
    return with_additional_roles(
        with_working_age(standard_rules()), "Administrator", "Intern", "Contractor"
    )
