"""Tests for routing batches to silver and quarantine, and for layer maintenance."""

import datetime as dt
import shutil
from collections import Counter
from pathlib import Path

import pytest

from rowgate import Router, RuleError, RuleSet, expect, route_table, save_rules
from rowgate.plans import maintenance
from rowgate.plans.routing import REPORT_SCHEMA, daily_row_rule_totals
from rowgate.sources.layers import Layer
from rowgate.sources.revisions import Revision

DAY = dt.date(2025, 3, 1)
NEXT_DAY = dt.date(2025, 3, 2)
NO_SUCCESS_MARKERS_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def make_min_age_rules(min_age):
    return RuleSet.of(
        [
            expect("column_values_to_be_between", "age", min_value=min_age),
            expect("column_mean_to_be_between", "age", min_value=25),
        ]
    )


@pytest.fixture(scope="module")
def people(frame):
    return frame(
        "age int, process_date date",
        [(10, DAY), (20, DAY), (15, NEXT_DAY), (40, NEXT_DAY)],
    )


def collect_age_layers(spark, lake):
    return sorted((row.age, row.layer) for row in lake.read(spark, "age int").collect())


def collect_daily_totals(spark, lake):
    totals_df = daily_row_rule_totals(lake.report.read(spark, REPORT_SCHEMA))
    return sorted(
        (row.process_date, row.total, row.failed) for row in totals_df.collect()
    )


def make_failing_replace(failing_layer, original_replace=Revision.replace):
    def replace_or_fail(revision, table, *args):
        if table == failing_layer:
            raise OSError("storage is down")
        original_replace(revision, table, *args)

    return replace_or_fail


def data_files(layer, subdir=""):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(layer.path, subdir).rglob("*.parquet")
    }


def test_only_quarantine_stores_rule_results_and_table_rules_do_not_affect_routing(
    spark, people, lake
):
    batch_key = Router(make_min_age_rules(18), lake).route(people)
    assert lake.count_batch(spark, batch_key) == {"silver": 2, "quarantine": 2}
    assert collect_age_layers(spark, lake) == [
        (10, "quarantine"),
        (15, "quarantine"),
        (20, "silver"),
        (40, "silver"),
    ]
    assert set(lake.quarantine.read(spark).columns) - set(
        lake.silver.read(spark).columns
    ) == {"rule_0"}
    report = lake.report.read(spark).collect()
    assert {
        (row.rule_no, row.process_date, row.observed, row.outcome) for row in report
    } == {
        (0, DAY, 50, "FAILED"),
        (0, NEXT_DAY, 50, "FAILED"),
        (1, None, 21.25, "FAILED"),
    }


def test_skips_write_for_empty_batch_or_layer(spark, people, lake):
    batch_key = Router(make_min_age_rules(0), lake).route(people.limit(0))
    assert lake.count_batch(spark, batch_key) == {"silver": 0, "quarantine": 0}
    assert not Path(lake.silver.path).parent.exists()
    Router(make_min_age_rules(0), lake).route(people)
    assert not Path(lake.quarantine.path).exists()


def test_invalid_row_rule_raises_before_any_write(people, lake):
    with pytest.raises(RuleError, match="no column"):
        Router(
            RuleSet.of([expect("column_values_to_not_be_null", "phone")]), lake
        ).route(people)
    assert not Path(lake.silver.path).parent.exists()


def test_reusing_batch_key_overwrites_output_even_if_rules_change(spark, people, lake):
    Router(make_min_age_rules(18), lake).route(people, "load")
    Router(make_min_age_rules(12), lake).route(people, "load")
    assert collect_age_layers(spark, lake) == [
        (10, "quarantine"),
        (15, "silver"),
        (20, "silver"),
        (40, "silver"),
    ]
    assert lake.report.read(spark).count() == 3


def test_rerouting_one_date_preserves_other_dates_in_batch(spark, people, lake):
    Router(make_min_age_rules(18), lake).route(people, "load")
    Router(make_min_age_rules(0), lake).route(
        people.where(people.process_date == DAY), "load"
    )
    assert collect_age_layers(spark, lake) == [
        (10, "silver"),
        (15, "quarantine"),
        (20, "silver"),
        (40, "silver"),
    ]


def test_backfills_without_batch_key_append_rows(spark, people, lake, tmp_path):
    save_rules(spark, make_min_age_rules(0), f"{tmp_path}/rules.yaml")
    for _ in range(2):
        route_table(people.drop("process_date"), f"{tmp_path}/rules.yaml", lake, DAY)
    assert [row.process_date for row in lake.silver.read(spark).collect()] == [DAY] * 8


def test_rebalance_reduces_file_count_for_mixed_dates(spark, tmp_path):
    df = spark.range(64, numPartitions=8).selectExpr(
        "id", "date_add('2025-03-01', int(id % 2)) AS process_date"
    )
    layer = Layer(str(tmp_path), rebalance=True)
    layer.append(df, "load")
    assert len(data_files(layer)) == 2 and layer.read(spark).count() == 64


def test_rejects_path_traversal_in_batch_key(people, lake):
    with pytest.raises(ValueError, match="batch key"):
        lake.silver.append(people, "../elsewhere")


def test_quality_gate_holds_partition_until_table_rules_pass(
    spark, people, lake, tmp_path
):
    holding_layer = Layer(f"{tmp_path}/holding")
    Router(make_min_age_rules(18), lake).route_through_gate(
        people, holding_layer, "load"
    )
    assert collect_age_layers(spark, lake) == [
        (10, "quarantine"),
        (15, "quarantine"),
        (40, "silver"),
    ]
    assert [row.age for row in holding_layer.read(spark).collect()] == [20]

    Router(make_min_age_rules(18).edit(1, min_value=15), lake).route_through_gate(
        people, holding_layer, "load"
    )
    assert collect_age_layers(spark, lake) == [
        (10, "quarantine"),
        (15, "quarantine"),
        (20, "silver"),
        (40, "silver"),
    ]
    assert holding_layer.read(spark).isEmpty()


def test_rerun_overwrites_only_target_date_even_with_empty_output(spark, people, lake):
    Router(make_min_age_rules(18), lake).route(people)
    other_files = [
        data_files(layer, f"process_date={NEXT_DAY}") for layer in lake.layers
    ]
    for _ in range(2):
        maintenance.rerun_date(Router(make_min_age_rules(0), lake), people, DAY)
        assert collect_age_layers(spark, lake) == [
            (10, "silver"),
            (15, "quarantine"),
            (20, "silver"),
            (40, "silver"),
        ]
    assert all(other_files) and other_files == [
        data_files(layer, f"process_date={NEXT_DAY}") for layer in lake.layers
    ]


def test_rerun_marks_paths_superseded_without_deleting_files(spark, people, lake):
    Router(make_min_age_rules(18), lake).route(people, "load")
    note_path = Path(lake.silver.path, f"process_date={DAY}", "note.txt")
    note_path.write_text("kept by hand")
    files_before = data_files(lake.silver)
    maintenance.rerun_date(Router(make_min_age_rules(0), lake), people, DAY)
    assert (
        note_path.exists() and files_before.items() <= data_files(lake.silver).items()
    )
    assert lake.silver.superseded_paths(spark) == [
        lake.silver.batch_folder(DAY, "load")
    ]


@pytest.mark.parametrize("name", ["batch_key", "process_date"])
def test_data_columns_are_not_overwritten_by_partition_columns(
    spark, people, lake, tmp_path, name
):
    save_rules(spark, make_min_age_rules(0), f"{tmp_path}/rules.yaml")
    with pytest.raises(RuleError, match=name):
        route_table(people.toDF("age", name), f"{tmp_path}/rules.yaml", lake)
    assert not Path(lake.silver.path).parent.exists()


def test_rerun_and_revalidation_update_report_even_if_no_rows_move(spark, people, lake):
    Router(make_min_age_rules(18), lake).route(people)
    maintenance.rerun_date(Router(make_min_age_rules(0), lake), people, DAY)
    assert collect_daily_totals(spark, lake) == [(DAY, 2, 0), (NEXT_DAY, 2, 1)]
    maintenance.revalidate_layers(spark, Router(make_min_age_rules(5), lake))
    assert collect_daily_totals(spark, lake) == [(DAY, 2, 0), (NEXT_DAY, 2, 0)]
    row_report_df = lake.report.read(spark).where("kind = 'row'")
    assert {row.rules_version for row in row_report_df.collect()} == {
        make_min_age_rules(5).version
    }


def test_compaction_preserves_rows_across_crash_replay_and_file_expiry(
    spark, people, lake, monkeypatch
):
    for batch_key in ("one", "two"):
        Router(make_min_age_rules(18).row_rules, lake).route(people, batch_key)
    rows = Counter(lake.read(spark).collect())
    next_day_files = data_files(lake.silver, f"process_date={NEXT_DAY}")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Revision, "replace", make_failing_replace(lake.quarantine))
        maintenance.compact_layers(spark, lake, NEXT_DAY)
    assert [maintenance.compact_layers(spark, lake, NEXT_DAY) for _ in range(2)] == [
        2,
        0,
    ]
    assert Counter(lake.read(spark).collect()) == rows
    assert sorted(row[:2] for row in lake.silver.data_files(spark).collect()) == [
        (DAY, 1),
        (NEXT_DAY, 2),
    ]
    assert data_files(lake.silver, f"process_date={NEXT_DAY}") == next_day_files

    for path in (
        path for layer in lake.layers for path in layer.superseded_paths(spark)
    ):
        shutil.rmtree(path)
    Router(make_min_age_rules(0).row_rules, lake).route(people, "two")
    assert [layer for _, layer in collect_age_layers(spark, lake)] == [
        "quarantine",
        "silver",
    ] * 2 + ["silver"] * 4
    assert collect_daily_totals(spark, lake) == [(DAY, 4, 1), (NEXT_DAY, 4, 1)]
    maintenance.revalidate_layers(spark, Router(make_min_age_rules(30), lake))
    assert collect_daily_totals(spark, lake) == [(DAY, 4, 4), (NEXT_DAY, 4, 2)]
    Router(make_min_age_rules(0).row_rules, lake).route(people, "two")
    assert collect_daily_totals(spark, lake) == [(DAY, 4, 2), (NEXT_DAY, 4, 1)]
    assert Counter(layer for _, layer in collect_age_layers(spark, lake)) == {
        "quarantine": 3,
        "silver": 5,
    }


def test_partition_above_target_size_is_compacted_into_multiple_files(spark, lake):
    lake.silver.append(
        spark.range(8000, numPartitions=8).selectExpr(
            "id", f"DATE '{DAY}' AS process_date"
        ),
        "load",
    )
    size_bytes = lake.silver.data_files(spark).first().bytes
    assert [
        maintenance.compact_layers(spark, lake, NEXT_DAY, size_bytes // 3 + 1)
        for _ in range(2)
    ] == [1, 0]
    assert (
        lake.silver.data_files(spark).first().files,
        lake.silver.read(spark).distinct().count(),
    ) == (3, 8000)


def test_revalidation_is_idempotent_and_skips_unaffected_partitions(
    spark, people, lake
):
    Router(make_min_age_rules(18), lake).route(people)
    unaffected_files = [
        data_files(layer, f"process_date={DAY}") for layer in lake.layers
    ]
    revalidated_df = maintenance.revalidate_layers(
        spark, Router(make_min_age_rules(12), lake)
    )
    assert {row.age: row.movement for row in revalidated_df.collect()} == {
        15: "released",
        40: "kept",
    }
    assert collect_age_layers(spark, lake) == [
        (10, "quarantine"),
        (15, "silver"),
        (20, "silver"),
        (40, "silver"),
    ]
    assert unaffected_files == [
        data_files(layer, f"process_date={DAY}") for layer in lake.layers
    ]
    assert (
        maintenance.revalidate_layers(spark, Router(make_min_age_rules(12), lake))
        is None
    )


def test_failed_revalidation_leaves_data_unchanged_and_can_be_retried(
    spark, people, lake, monkeypatch
):
    Router(make_min_age_rules(18), lake).route(people)
    rows_before = collect_age_layers(spark, lake)
    strict_router = Router(make_min_age_rules(30), lake)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Revision, "replace", make_failing_replace(lake.quarantine))
        maintenance.revalidate_layers(spark, strict_router)
    assert collect_age_layers(spark, lake) == rows_before
    maintenance.revalidate_layers(spark, strict_router)
    assert collect_age_layers(spark, lake) == [
        (10, "quarantine"),
        (15, "quarantine"),
        (20, "quarantine"),
        (40, "silver"),
    ]


def test_only_first_concurrent_revision_commits(spark, lake):
    first, second = (Revision(spark, lake, "test", [DAY]) for _ in range(2))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_revalidation_distinguishes_old_results_and_quarantine_only_columns_from_data(
    spark, people, lake
):
    df = people.selectExpr("*", "string(age) AS raw", "true AS rule_7")
    Router(
        RuleSet.named(adult=make_min_age_rules(18).rules[0]),
        lake,
        quarantine_only=["raw"],
    ).route(df)
    silver_columns = lake.silver.read(spark).columns
    maintenance.revalidate_layers(spark, Router(make_min_age_rules(12), lake))
    assert lake.silver.read(spark).columns == silver_columns
    (quarantined,) = lake.quarantine.read(spark).collect()
    assert (
        quarantined.age,
        quarantined.raw,
        quarantined.rule_7,
        quarantined.rule_0,
    ) == (10, "10", True, False)
    assert "adult" not in quarantined


def test_unwritten_layer_is_treated_as_empty(spark, people, lake, capsys):
    Router(make_min_age_rules(0), lake).route(people)
    counts_df = maintenance.count_layers(spark, lake.layers, people.schema["age"])
    assert sorted(map(tuple, counts_df.collect())) == [
        ("quarantine", "all", 0, 0),
        ("silver", "2025-03-01", 2, 2),
        ("silver", "2025-03-02", 2, 2),
        ("silver", "all", 4, 4),
    ]
    maintenance.show_layer(spark, lake.quarantine)
    assert "is empty" in capsys.readouterr().out
