"""Input tables and readers shared by several jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowgate.profiles import profile_schema
from rowgate.session import run_concurrently
from rowgate.sources.layers import PROCESS_DATE
from rowgate.sources.messages import FileSource, MessageSource
from rowgate.sources.tables import read_table, table_path
from rowgate.streaming.batches import MessageStream, decode_with_process_date
from rowgate.streaming.replay import replay_in_batches

MESSAGES = "profile_messages"
RECORDS = "profile_records"
UPLOADS = "profile_uploads"
PAYMENTS = "salary_payments"
GRANTS = "role_grants"
BLOCKED_EMAILS = "blocked_emails"
STORED_RULES = "quality_rules"

# The fields checked by the standard row rules.
VALIDATED_FIELDS = ("id", "age", "role", "salary", "email")


def read_dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored records, using their load date as the processing date."""
    return read_table(spark, data_dir, RECORDS).withColumnRenamed(
        "load_date", PROCESS_DATE
    )


def read_decoded_messages(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    """Read the stored messages with their arrival date and decode the given profile fields (all nine by default)."""
    return decode_with_process_date(
        read_table(spark, data_dir, MESSAGES), profile_schema(*fields)
    )


def build_message_source(
    spark: SparkSession, data_dir: str, min_batches: int = 1
) -> FileSource:
    """Build a streaming source that replays the stored messages in at least ``min_batches`` micro-batches."""
    return replay_in_batches(spark, table_path(data_dir, MESSAGES), min_batches)


def build_profile_stream(
    source: MessageSource, run_folder: str, *fields: str
) -> MessageStream:
    return MessageStream(source, profile_schema(*fields), f"{run_folder}/checkpoint")


def for_each_table(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each table concurrently and union the results, adding a ``table_name`` column."""

    def transform_table(name: str) -> DataFrame:
        return transform(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )

    return union_all(
        run_concurrently(
            spark, *(partial(transform_table, name) for name in table_names)
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
