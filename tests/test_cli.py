"""End-to-end CLI tests covering arguments, output files and exit codes."""

import pytest

from rowgate import Lake, save_rules
from rowgate.cli import EXIT_ERROR, EXIT_VALIDATION_FAILED, main
from rowgate.profiles import revised_rules

DEFAULT_RULE_ARGS = ["--rules", "packaged:profiles"]


@pytest.fixture
def records(spark, sample_dir):
    return f"{sample_dir}/profile_records.parquet"


def count_stored_rows(spark, lake_path):
    return Lake.under(lake_path).read(spark, "id string").count()


def test_stream_then_inspect(spark, sample_dir, tmp_path, capsys):
    messages_path = f"{sample_dir}/profile_messages.parquet"
    lake_path = f"{tmp_path}/lake"
    assert (
        main(
            [
                "stream",
                *DEFAULT_RULE_ARGS,
                "--files",
                messages_path,
                "--lake",
                lake_path,
                "--checkpoint",
                f"{tmp_path}/checkpoint",
            ]
        )
        == 0
    )
    assert "expect_column_mean_to_be_between" in capsys.readouterr().out
    assert (
        count_stored_rows(spark, lake_path) == spark.read.parquet(messages_path).count()
    )
    assert main(["inspect", "--lake", lake_path]) == 0
    assert "rule_4: boolean" in capsys.readouterr().out


def test_route_then_rerun_then_rejudge(spark, records, tmp_path, capsys):
    lake_path = f"{tmp_path}/lake"
    revised_rules_path = f"{tmp_path}/revised.yaml"
    assert (
        main(
            [
                "route",
                records,
                *DEFAULT_RULE_ARGS,
                "--lake",
                lake_path,
                "--date",
                "2025-02-19",
            ]
        )
        == 0
    )
    assert count_stored_rows(spark, lake_path) == spark.read.parquet(records).count()
    date_args = ["--date", "2025-02-19", "--date-column", "load_date"]
    assert (
        main(["rerun", records, *DEFAULT_RULE_ARGS, "--lake", lake_path, *date_args])
        == 0
    )
    assert (
        count_stored_rows(spark, lake_path)
        == spark.read.parquet(records).where("load_date = '2025-02-19'").count()
    )
    save_rules(spark, revised_rules(), revised_rules_path)
    assert main(["rejudge", "--rules", revised_rules_path, "--lake", lake_path]) == 0
    assert main(["compact", "--lake", lake_path, "--first-open", "2030-01-01"]) == 0
    assert (
        main(
            [
                "redecode",
                "--rules",
                revised_rules_path,
                "--lake",
                lake_path,
                "--keys",
                "email",
                "e_mail",
            ]
        )
        == 0
    )
    assert "released" in capsys.readouterr().out


def test_suggest_then_validate(spark, records, tmp_path):
    suggest_args = [
        "suggest",
        records,
        "--out",
        f"{tmp_path}/rules.yaml",
        "--kinds",
        "not_null",
        "unique",
        "type_check",
    ]
    assert main(suggest_args) == 0
    assert main(suggest_args) == EXIT_ERROR
    assert main(["validate", records, "--rules", f"{tmp_path}/rules.yaml"]) == 0
    daily_report_args = ["--by", "load_date", "--report", f"{tmp_path}/report"]
    assert (
        main(["validate", records, *DEFAULT_RULE_ARGS, *daily_report_args])
        == EXIT_VALIDATION_FAILED
    )
    assert (
        spark.read.parquet(f"{tmp_path}/report").select("rule_no").distinct().count()
        == 8
    )


def test_lint_reports_invalid_rules(records, capsys):
    assert main(["lint", records, *DEFAULT_RULE_ARGS]) == 0
    assert (
        main(["lint", records, "--rules", "packaged:records_draft"])
        == EXIT_VALIDATION_FAILED
    )
    assert "rule_2: the table has no column 'bonus'" in capsys.readouterr().out
    assert main(["lint", records, "--rules", "no-such-file.yaml"]) == EXIT_ERROR


@pytest.mark.parametrize("name", ["missing", "unreadable"])
def test_unreadable_table_exits_with_error_not_validation_failure(
    spark, tmp_path, name
):
    (tmp_path / "unreadable").write_text("not a Parquet file")
    assert main(["validate", f"{tmp_path}/{name}", *DEFAULT_RULE_ARGS]) == EXIT_ERROR


def test_profile_reads_csv(spark, tmp_path, capsys):
    (tmp_path / "people.csv").write_text("contact\nsomeone@mail.example\n")
    assert main(["profile", f"{tmp_path}/people.csv", "--format", "csv"]) == 0
    assert " email|" in capsys.readouterr().out


def test_jobs_are_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "table_rule_suite: " in capsys.readouterr().out
    assert (
        main(["job", "table_rule_suite", sample_dir, "--out", f"{tmp_path}/result"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 12
