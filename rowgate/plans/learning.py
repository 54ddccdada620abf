"""Learn table rules from historical batches for validating new batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from rowgate.functions.columns import column
from rowgate.functions.statistics import bin_conditions
from rowgate.operators.ranges import DEFAULT_DEVIATIONS, learn_ranges
from rowgate.plans.validation import validate
from rowgate.rules import Rule, RuleSet, expect


def learn_bounds(
    history_df: DataFrame,
    rules: RuleSet,
    by: Sequence[str],
    deviations: float = DEFAULT_DEVIATIONS,
) -> RuleSet:
    """Return ``rules`` with each table rule's bounds learned from its per-batch metrics in ``history_df``.

    Batches are defined by grouping on ``by``. A rule with fewer than two observations is left without bounds.
    """
    observations_df = validate(history_df, rules.table_rules, by=by)
    for bounds in learn_ranges(
        observations_df, col("observed"), ["rule_no"], deviations
    ).collect():
        rules = rules.edit(
            bounds.rule_no, min_value=bounds.min_value, max_value=bounds.max_value
        )
    return rules


def learn_distribution(
    history_df: DataFrame, column_name: str, edges: Sequence[float], threshold: float
) -> Rule:
    """Build a KL divergence rule that compares a numeric column with its binned distribution in ``history_df``.

    Laplace (add-one) smoothing keeps the divergence finite for bins that were empty.
    """
    counts = history_df.agg(
        *map(count_if, bin_conditions(column(column_name), edges))
    ).first()
    weights = [(count + 1) / (sum(counts) + len(counts)) for count in counts]
    histogram = {"edges": list(edges), "weights": weights}
    return expect(
        "column_kl_divergence_to_be_less_than",
        column_name,
        partition_object=histogram,
        threshold=threshold,
    )
