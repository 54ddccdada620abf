"""Tests for streaming queries across stops, restarts and batch replays, using synthetic messages."""

import datetime as dt
import itertools
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowgate import (
    FileSource,
    MessageStream,
    Router,
    RuleError,
    RuleSet,
    TopicSource,
    expect,
)
from rowgate.plans.maintenance import redecode_quarantine, revalidate_layers
from rowgate.profiles import profile_schema
from rowgate.session import session_settings
from rowgate.sources.layers import BatchTable
from rowgate.sources.messages import MESSAGE_LOG_SCHEMA, topic_records_as_messages
from rowgate.streaming import monitors
from rowgate.streaming.routing import start_routing
from tests.test_routing import collect_daily_totals, data_files

NOON = dt.datetime(2025, 3, 1, 12)


def make_min_age_rules(min_age):
    return RuleSet.of([expect("column_values_to_be_between", "age", min_value=min_age)])


@pytest.fixture
def stream(tmp_path):
    (tmp_path / "inbox").mkdir()
    return MessageStream(
        FileSource(f"{tmp_path}/inbox"),
        profile_schema("id", "age"),
        f"{tmp_path}/checkpoint",
    )


@pytest.fixture
def send(frame, stream):
    """Return a function that writes one Parquet file to the stream source, with one message per age."""
    offsets = itertools.count()

    def write_messages(*ages, key="a", sent_at=NOON):
        payloads = (json.dumps({"id": key, "age": age}).encode() for age in ages)
        rows = [
            (offset, 0, offset, NOON, sent_at, "web", key, payload)
            for payload, offset in zip(payloads, offsets)
        ]
        frame(MESSAGE_LOG_SCHEMA, rows).coalesce(1).write.mode("append").parquet(
            stream.source.path
        )

    return write_messages


def collect_age_layers(spark, lake):
    return sorted((row.age, row.layer) for row in lake.read(spark, "age int").collect())


def crash(*_):
    raise OSError("the machine is gone")


@pytest.mark.parametrize(
    "limit_after_restart, layer", [(18, "quarantine"), (0, "silver")]
)
def test_replayed_batch_is_written_exactly_once(
    spark, stream, send, lake, limit_after_restart, layer
):
    send(10, 20)
    with pytest.raises(StreamingQueryException, match="machine is gone"):
        start_routing(
            spark, stream, Router(make_min_age_rules(18), lake), after_batch=crash
        ).awaitTermination()
    assert collect_age_layers(spark, lake) == [(10, "quarantine"), (20, "silver")]
    send(30)
    restarted_router = Router(make_min_age_rules(limit_after_restart), lake)
    for _ in range(2):
        start_routing(spark, stream, restarted_router).awaitTermination()
        assert collect_age_layers(spark, lake) == [
            (10, layer),
            (20, "silver"),
            (30, "silver"),
        ]
        assert sorted(
            (row.batch_id, row.total) for row in lake.report.read(spark).collect()
        ) == [(0, 2), (1, 1)]


def test_streams_sharing_a_lake_do_not_overwrite_each_other(
    spark, stream, send, lake, tmp_path
):
    send(20)
    for name in ("one", "other"):
        independent_stream = replace(stream, checkpoint=f"{tmp_path}/{name}")
        start_routing(
            spark, independent_stream, Router(RuleSet(), lake)
        ).awaitTermination()
    assert collect_age_layers(spark, lake) == [(20, "silver")] * 2


def test_empty_micro_batch_writes_nothing(spark, stream, send, lake):
    send()
    batches = []
    start_routing(
        spark, stream, Router(make_min_age_rules(18), lake), after_batch=batches.append
    ).awaitTermination()
    assert len(batches) == 1 and not Path(lake.report.path).parent.exists()


def test_only_quarantined_messages_keep_their_payload(spark, stream, send, lake):
    send("twenty", 20)
    start_routing(
        spark, stream, Router(make_min_age_rules(18), lake)
    ).awaitTermination()
    assert json.loads(lake.quarantine.read(spark).first().payload)["age"] == "twenty"
    assert "payload" not in lake.silver.read(spark).columns
    revalidate_layers(spark, Router(RuleSet(), lake))
    assert lake.silver.read(spark).count() == 2
    assert not {"payload", "rule_0"} & set(lake.silver.read(spark).columns)


def test_rules_incompatible_with_schema_raise_at_startup(spark, stream, lake):
    with pytest.raises(RuleError, match="no column"):
        start_routing(
            spark,
            stream,
            Router(RuleSet.of([expect("column_values_to_be_null", "phone")]), lake),
        )


@pytest.mark.parametrize("has_backlog", [True, False])
def test_from_latest_skips_backlog_only_on_first_start(
    spark, stream, send, lake, has_backlog
):
    live_stream = replace(
        stream,
        source=replace(stream.source, from_latest=True),
        interval="100 milliseconds",
    )
    if has_backlog:
        send(1)
    query = start_routing(spark, live_stream, Router(RuleSet(), lake))
    try:
        send(2)
        query.processAllAvailable()
    finally:
        query.stop()
    send(3)
    start_routing(
        spark, replace(live_stream, interval=None), Router(RuleSet(), lake)
    ).awaitTermination()
    assert collect_age_layers(spark, lake) == [(2, "silver"), (3, "silver")]


def test_each_non_empty_micro_batch_is_reported_once_despite_replay(
    spark, stream, send, lake, monkeypatch
):
    rules = RuleSet.of(
        [
            *make_min_age_rules(18),
            expect("column_median_to_be_between", "age", min_value=18),
        ]
    )
    stream = replace(stream, source=replace(stream.source, max_files_per_batch=1))
    original_append = BatchTable.append
    send(10, 12, 40, 50)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine is gone"
    ):
        patch.setattr(BatchTable, "append", lambda *args: crash(original_append(*args)))
        monitors.start_micro_batch_checks(
            spark, stream, rules, lake.report
        ).awaitTermination()
    send()
    send(10)
    monitors.start_micro_batch_checks(
        spark, stream, rules, lake.report
    ).awaitTermination()
    report_df = lake.report.read(spark).select("batch_id", "rule_no", "observed")
    assert sorted(map(tuple, report_df.collect())) == [
        (0, 0, 50),
        (0, 1, 26),
        (2, 0, 100),
        (2, 1, 10),
    ]


def test_redecode_promotes_valid_rows_once_without_rewriting_silver(
    spark, stream, send, lake
):
    router = Router(make_min_age_rules(18), lake)
    send("30", "10", "thirty", 20)
    start_routing(spark, stream, router).awaitTermination()
    silver_files = data_files(lake.silver)
    assert (
        redecode_quarantine(spark, router, stream.schema, quoted_numbers=True).count()
        == 3
    )
    assert (
        redecode_quarantine(spark, router, stream.schema, quoted_numbers=True) is None
    )
    assert sorted(row.age for row in lake.silver.read(spark).collect()) == [20, 30]
    assert silver_files.items() < data_files(lake.silver).items()
    quarantined = {
        json.loads(row.payload)["age"]: (row.age, row.rule_0)
        for row in lake.quarantine.read(spark).collect()
    }
    assert quarantined == {"10": (10, False), "thirty": (None, None)}
    assert collect_daily_totals(spark, lake) == [(NOON.date(), 4, 2)]


@pytest.mark.parametrize("limit, per_batch", [(500, "500"), (None, "8000000")])
def test_kafka_options_start_at_latest_tolerate_data_loss_and_limit_batch_size(
    limit, per_batch
):
    assert TopicSource(
        "broker.example:9092", "profiles", max_messages_per_batch=limit
    ).reader_options(cores=8) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "profiles",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": per_batch,
        "maxRecordsPerPartition": "1000000",
    }


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark, frame):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = frame(schema, [(b"a", b"{}", 3, 7, NOON.replace(tzinfo=dt.UTC))])
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert tuple(topic_records_as_messages(records_df).first()) == (
            3,
            7,
            NOON,
            "a",
            b"{}",
        )
