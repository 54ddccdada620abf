"""Command-line interface. Exits with 1 if rules fail or are invalid, and with 2 if a command cannot run."""

from __future__ import annotations

import datetime as dt
import logging
import sys
import traceback
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowgate.jobs.catalog import discover_jobs, get_job_summary
from rowgate.operators.profiling import estimate_profile, profile_table
from rowgate.operators.scoring import NullPolicy
from rowgate.plans import maintenance
from rowgate.plans.routing import REPORT_SCHEMA, Router, route_table
from rowgate.plans.rule_folder import validate_by_rule_folder
from rowgate.plans.suggestion import RULE_TYPE_OF_KIND, suggest_rules
from rowgate.plans.validation import find_faults, show_report, validate
from rowgate.profiles import profile_schema
from rowgate.rules import RuleError
from rowgate.session import build_session, cached, has_rows
from rowgate.sources.layers import PROCESS_DATE, BatchTable, Lake, new_batch_key
from rowgate.sources.messages import FileSource, MessageSource, TopicSource
from rowgate.sources.rule_files import load_rules, save_rules
from rowgate.sources.tables import TableFolder
from rowgate.streaming.batches import MessageStream, MicroBatch
from rowgate.streaming.routing import route_messages

EXIT_VALIDATION_FAILED = 1
EXIT_ERROR = 2

_MAX_DISPLAY_ROWS = 1000

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        print(
            "\n".join(
                f"{name}: {get_job_summary(job)}"
                for name, job in discover_jobs().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowgate").setLevel(logging.INFO)
    try:
        return args.run(build_session(args.master), args) or 0
    except (RuleError, AnalysisException, FileNotFoundError, FileExistsError) as error:
        print(
            f"rowgate {args.command}: {type(error).__name__}: {error}", file=sys.stderr
        )
    except Exception:
        # An uncaught exception would exit with 1, which is reserved for validation failures.
        traceback.print_exc()
    return EXIT_ERROR


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Decode, score, report on and route a stream of JSON messages."""
    lake = _lake(args)

    def show_batch(batch: MicroBatch) -> None:
        _show_batch(spark, lake, batch.key)

    route_messages(
        spark,
        args.rules,
        MessageStream(
            _build_source(args), _resolve_schema(args), args.checkpoint, args.every
        ),
        lake,
        tables=_tables(spark, args),
        null_policy=args.null_policy,
        after_batch=None if args.quiet else show_batch,
    ).awaitTermination()


def _route(spark: SparkSession, args: Namespace) -> None:
    """Score, report on and route a stored table as one batch."""
    lake = _lake(args)
    batch_key = args.batch_key or new_batch_key()
    options = {
        "fields": args.fields,
        "tables": _tables(spark, args),
        "null_policy": args.null_policy,
    }
    route_table(
        _read(spark, args), args.rules, lake, args.date, batch_key=batch_key, **options
    )
    _show_batch(spark, lake, batch_key)


def _validate(spark: SparkSession, args: Namespace) -> int:
    """Report on a table without routing it."""
    rules = load_rules(spark, args.rules)
    report = validate(
        _read(spark, args),
        rules,
        by=args.by,
        fields=args.fields,
        tables=_tables(spark, args),
    )
    with cached(report):
        if args.report:
            BatchTable(args.report).append(report, new_batch_key())
        show_report(report, args.by)
        return (
            EXIT_VALIDATION_FAILED
            if has_rows(report.where("outcome != 'PASSED'"))
            else 0
        )


def _validate_folder(spark: SparkSession, args: Namespace) -> int:
    """Report on every table of a folder, each by the rule file of its name."""
    report = validate_by_rule_folder(
        spark, args.rules_dir, TableFolder(spark, args.data_dir, args.only)
    )
    with cached(report):
        show_report(report, ["table_name"])
        return (
            EXIT_VALIDATION_FAILED
            if has_rows(report.where("outcome IN ('FAILED', 'ERROR')"))
            else 0
        )


def _lint(spark: SparkSession, args: Namespace) -> int:
    """Check a rule file against a table's schema, without reading any rows."""
    rule_errors = find_faults(
        _read(spark, args), load_rules(spark, args.rules), _tables(spark, args)
    )
    for label, error in rule_errors.items():
        print(f"{label}: {error}")
    return EXIT_VALIDATION_FAILED if rule_errors else 0


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Show the statistics of every column of a table."""
    profile_fn = estimate_profile if args.estimate else profile_table
    profile_fn(_read(spark, args)).show(_MAX_DISPLAY_ROWS, truncate=60)


def _suggest(spark: SparkSession, args: Namespace) -> None:
    """Propose rules for a table and save them as a new rule file."""
    rules = suggest_rules(_read(spark, args), args.name, args.kinds)
    save_rules(spark, rules, args.out)
    print(f"{len(rules)} rules saved to {args.out}")


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Show the schema, first rows and row counts of silver and quarantine."""
    layers = _lake(args).layers
    for layer in layers:
        maintenance.show_layer(spark, layer)
    (key_field,) = StructType.fromDDL(args.key)
    maintenance.count_layers(spark, layers, key_field).orderBy("layer", "scope").show(
        _MAX_DISPLAY_ROWS
    )


def _rerun(spark: SparkSession, args: Namespace) -> None:
    """Route one date of a table again, in place of what both layers hold for that date."""
    df = _read(spark, args).withColumnRenamed(args.date_column, PROCESS_DATE)
    maintenance.rerun_date(_build_router(spark, args), df, args.date)


def _revalidate(spark: SparkSession, args: Namespace) -> None:
    """Apply edited rules to the rows that are already stored, and move those whose status changes."""
    _show_changes(
        maintenance.revalidate_layers(spark, _build_router(spark, args)),
        maintenance.MOVEMENT,
    )


def _redecode(spark: SparkSession, args: Namespace) -> None:
    """Decode the quarantined payloads again with corrections, and release the rows that now pass."""
    key_aliases = {field: keys for field, *keys in args.keys}
    redecoded_df = maintenance.redecode_quarantine(
        spark,
        _build_router(spark, args),
        _resolve_schema(args),
        key_aliases,
        quoted_numbers=args.quoted_numbers,
    )
    _show_changes(redecoded_df, "status")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of closed dates."""
    print(
        f"{maintenance.compact_layers(spark, _lake(args), args.first_open, args.file_bytes)} date folders rewritten"
    )


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made jobs on a folder of profile tables."""
    result = discover_jobs()[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=60)


def _read(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.load(args.table, format=args.format, header=True)


def _tables(spark: SparkSession, args: Namespace) -> TableFolder | None:
    return TableFolder(spark, args.tables) if args.tables else None


def _lake(args: Namespace) -> Lake:
    defaults = Lake.under(args.lake)
    silver = args.silver or defaults.silver.path
    quarantine = args.quarantine or defaults.quarantine.path
    return Lake.at(silver, quarantine, defaults.report.path, rebalance=args.rebalance)


def _build_router(spark: SparkSession, args: Namespace) -> Router:
    return Router(
        load_rules(spark, args.rules),
        _lake(args),
        args.fields,
        _tables(spark, args),
        args.null_policy,
    )


def _build_source(args: Namespace) -> MessageSource:
    if args.files:
        return FileSource(
            args.files,
            from_latest=args.start == "latest",
            max_files_per_batch=args.batch_limit,
        )
    return TopicSource(
        *args.kafka,
        from_latest=args.start != "earliest",
        max_messages_per_batch=args.batch_limit,
    )


def _show_batch(spark: SparkSession, lake: Lake, batch_key: str) -> None:
    report = lake.report.read_batch(spark, batch_key, REPORT_SCHEMA)
    if has_rows(report):
        show_report(report, [PROCESS_DATE])
    counts = (
        f"{count} rows in {layer}"
        for layer, count in lake.count_batch(spark, batch_key).items()
    )
    print(f"{batch_key}: {', '.join(counts)}")


def _show_changes(changes_df: DataFrame | None, group_column: str) -> None:
    if changes_df is None:
        print("nothing changed")
    else:
        changes_df.groupBy(group_column).count().show()


def _resolve_schema(args: Namespace) -> StructType:
    return StructType.fromDDL(args.schema) if args.schema else profile_schema()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rowgate",
        description="Rule-driven data quality for Spark tables and streams.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.set_defaults(fields=None, rebalance=False)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(sub)
        return sub

    sub = add_command("stream", _stream, _add_routing_options)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="read a Kafka topic"
    )
    source.add_argument("--files", metavar="PATH", help="read a Parquet message log")
    sub.add_argument(
        "--checkpoint", required=True, help="durable folder for the stream's progress"
    )
    sub.add_argument(
        "--schema",
        help="the payload's fields, such as 'id string, age int'; by default a profile's",
    )
    sub.add_argument(
        "--start",
        choices=["latest", "earliest"],
        help="by default latest for a topic, else earliest",
    )
    sub.add_argument(
        "--every",
        help="run on at this interval, such as '10 seconds'; by default end when caught up",
    )
    sub.add_argument(
        "--batch-limit",
        type=int,
        help="most messages of a topic, or files, per micro-batch",
    )
    sub.add_argument(
        "--quiet",
        action="store_true",
        help="store each micro-batch's report without printing it",
    )

    sub = add_command(
        "route", _route, _add_table_options, _add_routing_options, _add_field_options
    )
    sub.add_argument(
        "--date",
        type=dt.date.fromisoformat,
        help="the processing date; by default today in UTC",
    )
    sub.add_argument(
        "--batch-key",
        help="names the batch, so that a second run for the same date replaces it",
    )

    sub = add_command(
        "validate", _validate, _add_table_options, _add_rule_options, _add_field_options
    )
    sub.add_argument(
        "--by",
        nargs="+",
        default=[],
        help="judge each group of these columns on its own",
    )
    sub.add_argument("--report", help="folder to append the report to")

    sub = add_command("validate-folder", _validate_folder)
    sub.add_argument(
        "data_dir", help="the folder that holds the tables as <name>.parquet"
    )
    sub.add_argument(
        "rules_dir", help="the folder that holds their rules as <name>.yaml"
    )
    sub.add_argument("--only", nargs="+", help="the tables to validate; by default all")

    add_command("lint", _lint, _add_table_options, _add_rule_options)

    sub = add_command("profile", _profile, _add_table_options)
    sub.add_argument(
        "--estimate",
        action="store_true",
        help="use sketches in place of exact distinct counts",
    )

    sub = add_command("suggest", _suggest, _add_table_options)
    sub.add_argument(
        "--out", required=True, help="the rule file to write, which must not exist yet"
    )
    sub.add_argument("--name", help="the name of the rule set")
    sub.add_argument(
        "--kinds",
        nargs="+",
        choices=list(RULE_TYPE_OF_KIND),
        default=list(RULE_TYPE_OF_KIND),
    )

    sub = add_command("inspect", _inspect, _add_lake_options)
    sub.add_argument(
        "--key",
        default="id string",
        help="name and type of the column whose values are counted",
    )

    sub = add_command(
        "rerun", _rerun, _add_table_options, _add_routing_options, _add_field_options
    )
    sub.add_argument("--date", type=dt.date.fromisoformat, required=True)
    sub.add_argument(
        "--date-column",
        default=PROCESS_DATE,
        help="the table's column that holds the date",
    )

    add_command("rejudge", _revalidate, _add_routing_options)

    sub = add_command("redecode", _redecode, _add_routing_options)
    sub.add_argument("--schema", help="the payload's fields; by default a profile's")
    sub.add_argument(
        "--keys",
        nargs="+",
        action="append",
        default=[],
        help="a field, then other keys to try for it",
    )
    sub.add_argument(
        "--quoted-numbers",
        action="store_true",
        help="accept numbers that were sent as strings",
    )

    sub = add_command("compact", _compact, _add_lake_options)
    sub.add_argument(
        "--first-open",
        type=dt.date.fromisoformat,
        required=True,
        help="earlier dates are compacted",
    )
    sub.add_argument("--file-bytes", type=int, default=maintenance.TARGET_FILE_BYTES)

    sub = add_command("job", _run_job)
    sub.add_argument(
        "name",
        choices=list(discover_jobs()),
        metavar="name",
        help="as listed by 'rowgate jobs'",
    )
    sub.add_argument(
        "data_dir", help="the folder that holds the tables as <name>.parquet"
    )
    sub.add_argument(
        "--out",
        help="a new folder for the result; by default its first rows are printed",
    )

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="path of the table")
    parser.add_argument(
        "--format",
        default="parquet",
        help="any format that Spark reads; by default parquet",
    )


def _add_field_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fields",
        nargs="+",
        help="the columns that rules about the table's shape count",
    )


def _add_rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules", required=True, help="a YAML rule file, or packaged:<name>"
    )
    parser.add_argument(
        "--tables",
        help="folder with the other tables that rules name, as <name>.parquet",
    )


def _add_lake_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake",
        required=True,
        help="the folder that holds silver, quarantine and report",
    )
    parser.add_argument("--silver", help="another place for silver")
    parser.add_argument("--quarantine", help="another place for quarantine")


def _add_routing_options(parser: ArgumentParser) -> None:
    _add_rule_options(parser)
    _add_lake_options(parser)
    parser.add_argument(
        "--null-policy",
        type=NullPolicy,
        choices=list(NullPolicy),
        default=NullPolicy.PROPAGATE,
    )
    parser.add_argument(
        "--rebalance",
        action="store_true",
        help="shuffle before writing, for files of even size",
    )
