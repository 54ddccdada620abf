"""Validate multiple tables using a directory with one rule file per table."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rowgate.operators.binding import Tables
from rowgate.plans.validation import validate
from rowgate.rules import KNOWN_KINDS, RuleError, RuleSet
from rowgate.sources.rule_files import load_rules
from rowgate.sources.tables import create_literal_df

log = logging.getLogger(__name__)


def validate_by_rule_folder(
    spark: SparkSession, rules_dir: str, tables: Tables
) -> DataFrame:
    """Validate each table against ``<rules_dir>/<name>.yaml`` and union the reports, adding ``table_name``.

    Rules of unknown type are reported as SKIPPED with a null kind. A table with a missing or unreadable rule file
    gets a single SKIPPED row with a null rule number. Both cases log a warning, and validation continues.
    """
    reports, load_errors = [], []
    for name in tables:
        try:
            rules = load_rules(spark, f"{rules_dir.rstrip('/')}/{name}.yaml")
        except (FileNotFoundError, RuleError, UnicodeDecodeError) as error:
            message = (
                f"there is no rule file {error}"
                if isinstance(error, FileNotFoundError)
                else str(error)
            )
            log.warning("%s is skipped: %s", name, message)
            load_errors.append({"table_name": name, "problem": message})
        else:
            reports.append(
                validate(tables[name], rules, tables=tables).withColumn(
                    "table_name", lit(name)
                )
            )

    skipped_df = create_literal_df(
        spark, load_errors, "table_name string, problem string"
    )
    report_df = reduce(
        DataFrame.unionByName, reports or [validate(spark.range(0), RuleSet())]
    )
    report_df = skipped_df.unionByName(report_df, allowMissingColumns=True)
    is_known_type = col("rule_type").isin(list(KNOWN_KINDS))
    outcome = when(is_known_type, col("outcome")).otherwise("SKIPPED")
    return report_df.withColumns(
        {"kind": when(is_known_type, col("kind")), "outcome": outcome}
    )
