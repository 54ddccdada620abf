"""Jobs that decode the message log and report decoding errors and schema drift in the payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from rowgate.jobs.inputs import MESSAGES, read_decoded_messages
from rowgate.operators.decoding import (
    decode_faults,
    count_field_kinds,
    summarize_key_usage,
)
from rowgate.profiles import PROFILE_FIELDS, profile_schema
from rowgate.session import new_run_folder
from rowgate.sources.layers import PROCESS_DATE, Lake, new_batch_key
from rowgate.sources.tables import read_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into the nine typed profile fields. Unparseable values become null."""
    return read_decoded_messages(spark, data_dir).select("message_id", *PROFILE_FIELDS)


def decode_faults_with_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return messages with decoding errors, including their raw payload, partition and offset."""
    errors_df = decode_faults(read_table(spark, data_dir, MESSAGES), profile_schema())
    quarantine = Lake.under(new_run_folder(spark, "decode-faults")).quarantine
    quarantine.append(
        errors_df.withColumn(PROCESS_DATE, to_date("received_at")), new_batch_key()
    )
    output_df = errors_df.select(
        "message_id", "log_partition", "log_offset", "fault", "bad_fields", "payload"
    )
    return quarantine.read(spark, output_df.schema)


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every key found in the payloads, including those that the declared schema silently drops."""
    return summarize_key_usage(read_table(spark, data_dir, MESSAGES), PROFILE_FIELDS)


def field_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why decoded fields are null: a missing key, an explicit null, or a JSON type mismatch."""
    return count_field_kinds(read_table(spark, data_dir, MESSAGES), profile_schema())
