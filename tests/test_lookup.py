"""Test that lookup rules return the same verdicts with every join strategy."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, length, lit, spark_partition_id

from rowgate import RuleSet, add_verdicts, expect
from rowgate.operators import lookup
from rowgate.operators.scoring import Verdicts
from rowgate.session import session_settings
from tests.test_query_plans import get_final_plan

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(params=["broadcast", "shuffled", "salted"])
def each_join(request, spark, monkeypatch):
    """Lower the size thresholds so small inputs trigger the join strategies used for large or skewed tables."""
    if request.param != "broadcast":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    if request.param == "salted":
        monkeypatch.setattr(lookup, "SAMPLE_FRACTION", 1.0)
        monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 10)
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        yield


def is_granted(granted_pairs, key, role):
    if key is not None and role is not None:
        return (key, role) in granted_pairs
    return (
        None
        if any(
            key in (None, granted_key) and role in (None, granted_role)
            for granted_key, granted_role in granted_pairs
        )
        else False
    )


@pytest.mark.parametrize(
    "grant_count, prepare", [(0, False), (120, False), (120, True)]
)
def test_verdicts_match_python_set_membership(frame, each_join, grant_count, prepare):
    rng = random.Random(1)

    def generate_row(roles):
        return rng.choice(
            ["hot", None, "", *(str(rng.randrange(80)) for _ in range(3))]
        ), rng.choice(roles)

    profiles = [generate_row(["Dev", "User", "Ghost", None]) for _ in range(240)]
    grants = [generate_row(["Dev", "User", None]) for _ in range(grant_count)]
    pair_lookup_config = {"table": "grants", "columns": ["id", "role"]}
    rules = RuleSet.named(
        known=expect(
            "column_values_to_be_in_set",
            "id",
            value_set_from={"table": "grants", "columns": ["id"]},
        ),
        granted=expect(
            "column_pair_values_to_be_in_set",
            "id",
            column_B="role",
            value_set_from=pair_lookup_config,
        ),
        single=expect("column_values_to_be_unique", "id"),
    )
    schema = "id string, role string"
    prepared_sets = lookup.PreparedSets() if prepare else None
    validated_df = Verdicts.on(
        frame(schema, profiles),
        rules,
        {"grants": frame(schema, grants)},
        prepared=prepared_sets,
    ).judged()

    granted_keys = {key for key, _ in grants}
    key_counts = Counter(key for key, _ in profiles)
    granted_pairs = {pair for pair in grants if None not in pair}
    assert Counter(map(tuple, validated_df.collect())) == Counter(
        (
            (key, role, None, is_granted(granted_pairs, key, role), None)
            if key is None
            else (
                key,
                role,
                key in granted_keys,
                is_granted(granted_pairs, key, role),
                key_counts[key] == 1,
            )
        )
        for key, role in profiles
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_skewed_join_key_is_distributed_across_partitions(spark, hot_key):
    skewed_df = spark.range(900_000, numPartitions=64).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(-1, 900_000, 2).withColumn("found", lit(True))
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = lookup.left_join_lookup(
            skewed_df, [col("key")], lookup_df
        ).withColumn("task", spark_partition_id())
        partition_stats = (
            joined_df.groupBy("task")
            .agg(count("*").alias("rows"), count("found").alias("found"))
            .collect()
        )
    assert sum(stats.rows for stats in partition_stats) == 900_000
    assert sum(stats.found for stats in partition_stats) == (
        600_000 if hot_key == "-1" else 300_000
    )
    assert (
        len(partition_stats) == 8
        and max(stats.rows for stats in partition_stats) < 900_000 / 5
    )


def test_join_key_size_estimate_accounts_for_byte_length(frame):
    join_keys = [[col("key")], [length("key")]]
    string_key_stats, int_key_stats = lookup.measure_keys(
        frame("key string", ["x" * 100_000, None]), join_keys
    )
    assert string_key_stats.size_in_bytes > 100_000 > 100 * int_key_stats.size_in_bytes
    assert (
        lookup.measure_keys(frame("key string", []), join_keys)
        == [lookup.JoinKeyStats(0, ())] * 2
    )


def test_join_keys_for_all_rules_are_measured_in_one_pass(frame, monkeypatch):
    keys_per_call = []
    original_measure_keys = lookup.measure_keys
    monkeypatch.setattr(
        lookup,
        "measure_keys",
        lambda df, keys: keys_per_call.append(len(keys))
        or original_measure_keys(df, keys),
    )
    rules = RuleSet.of(
        expect("column_values_to_be_unique", name) for name in ("id", "role")
    )
    add_verdicts(frame("id string, role string", [("a", "b")]), rules)
    assert keys_per_call == [2]


def test_prepared_set_is_reused_without_reread_or_shuffle(spark, each_join):
    lookup_tables = {"allowed": spark.range(1000).selectExpr("id div 2 AS member")}
    rule = expect(
        "column_values_to_be_in_set",
        "id",
        value_set_from={"table": "allowed", "columns": ["member"]},
    )
    prepared_sets = lookup.PreparedSets()
    scanned_rdds = set()
    for batch_df in (spark.range(498, 501), spark.range(499, 502)):
        validated_df = Verdicts.on(
            batch_df, RuleSet.of([rule]), lookup_tables, prepared=prepared_sets
        ).judged()
        plan_lines = get_final_plan(validated_df).splitlines()
        assert all(verdict == (key < 500) for key, verdict in validated_df.collect())
        (scan_index,) = (
            i for i, line in enumerate(plan_lines) if "Scan ExistingRDD" in line
        )
        join_index = max(i for i in range(scan_index) if "Join" in plan_lines[i])
        assert not re.search(
            "Exchange|Sort ", "".join(plan_lines[join_index + 1 : scan_index])
        )
        scanned_rdds.add(plan_lines[scan_index].split("ExistingRDD")[1])
    assert len(scanned_rdds) == 1
