"""Discovery of the built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowgate.jobs import (
    batch_routing,
    column_profiles,
    configured_checks,
    learned_rules,
    message_decoding,
    quality_reports,
    row_checks,
    stream_monitoring,
    stream_routing,
    table_checks,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    stream_routing,
    stream_monitoring,
    batch_routing,
    upkeep,
    message_decoding,
    row_checks,
    table_checks,
    configured_checks,
    quality_reports,
    column_profiles,
    learned_rules,
)


def discover_jobs() -> dict[str, Job]:
    """Return every public ``(spark, data_dir)`` function defined in a job module, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_job_summary(job: Job) -> str:
    """Return the first paragraph of a job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())
