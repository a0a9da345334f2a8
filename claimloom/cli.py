"""Command-line interface: ``python -m claimloom <job> ...`` and ``python -m claimloom query <name> ...``.

Each subcommand wraps a library function. Its help text comes from the function's docstring, and its options are
the ``OPTIONS`` entries that match the function's parameter names.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.plans import (
    adjudication,
    collection,
    exports,
    intake,
    lifecycle,
    links,
    maintenance,
    masters,
    orders,
    payment,
    recovery,
)
from claimloom.plans.audit import logged_if_failing
from claimloom.queries.catalog import QUERIES
from claimloom.reports.views import create_views
from claimloom.rules import Rules
from claimloom.session import build_session
from claimloom.sources import tables
from claimloom.sources.feeds import read_feeds
from claimloom.sources.files import SchemaMismatch, read_checked_table
from claimloom.sources.warehouse import Overtaken, Warehouse
from claimloom.streaming import alerts, calls, processing, totals
from claimloom.streaming.inbox import Pace

# Jobs allowed to create the warehouse. For any other job, a missing warehouse is most likely a mistyped path.
SETUP_JOBS = (
    maintenance.take_over,
    masters.stage_feeds,
    masters.load_members,
    masters.load_providers,
)

JOBS = (
    *SETUP_JOBS,
    lifecycle.process_day,
    masters.upsert_members,
    masters.refresh_providers,
    masters.migrate_provider_ids,
    masters.record_warnings,
    adjudication.adjudicate,
    intake.take_in,
    intake.issue_short_claim_ids,
    adjudication.match_members,
    adjudication.match_providers,
    adjudication.check_service_dates,
    adjudication.check_tax_ids,
    adjudication.check_staging,
    adjudication.load_core,
    adjudication.clear_staging,
    adjudication.resume_staging,
    adjudication.repair_staging,
    payment.pay_claims,
    payment.pay_and_offset,
    recovery.post_recoveries,
    orders.post_orders,
    links.record_links,
    links.recover_and_collect,
    collection.collect_debts,
    collection.write_off_debts,
    collection.catch_up,
    exports.export_letters,
    calls.stream_calls,
    calls.retry_unreadable_files,
    calls.call_answers,
    processing.stream_claims,
    processing.stream_payments,
    processing.stream_recoveries,
    totals.stream_intake_volume,
    totals.stream_ledger_totals,
    alerts.stream_resubmission_alerts,
    alerts.stream_early_repayments,
    maintenance.compact_tables,
    maintenance.show_runs,
)

TABLES = {
    value.name: value
    for module in (tables, totals, alerts, calls)
    for value in vars(module).values()
    if isinstance(value, tables.Table)
}


@dataclass(frozen=True)
class Option:
    flag: str
    help: str
    # Validates and parses the raw CLI string before Spark starts.
    parse: Callable[[str], Any] = str
    # Resolves the parsed value to the function argument, for options that need a SparkSession.
    open: Callable[[SparkSession, Any], Any] = lambda spark, value: value


def table_named(name: str) -> tables.Table:
    if name not in TABLES:
        raise argparse.ArgumentTypeError(
            f"no table {name!r}; there are {', '.join(sorted(TABLES))}"
        )
    return TABLES[name]


def rules_file(path: str) -> Rules:
    try:
        return Rules.from_json(Path(path).read_text())
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def zoneless_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError(
            "the tables keep times without a zone, so leave it out"
        )
    return timestamp


def _input_table_option(table: tables.Table, flag: str = "--input") -> Option:
    return Option(
        flag,
        f"folder with {table.name}.parquet",
        open=partial(read_checked_table, table=table),
    )


OPTIONS = {
    "warehouse": Option("--warehouse", "folder of the stored tables"),
    "data_dir": Option(
        "--data", "a warehouse, or a folder of <name>.parquet tables; it is only read"
    ),
    "export_folder": Option("--from", "folder of the exported <name>.parquet tables"),
    "input_folder": Option(
        "--input", "folder with the day's submissions, payment requests and repayments"
    ),
    "feed_lines": Option(
        "--input",
        "folder with <feed>/<file>.csv, or with feed_lines.parquet",
        open=read_feeds,
    ),
    "submissions": _input_table_option(tables.SUBMISSIONS),
    "requests": _input_table_option(tables.PAYMENT_REQUESTS),
    "payments": _input_table_option(tables.RECOVERY_PAYMENTS),
    "orders": _input_table_option(tables.ORDERS),
    "links": _input_table_option(tables.NEW_LINKS, "--links"),
    "corrections": _input_table_option(tables.CORRECTIONS, "--corrections"),
    "releases": _input_table_option(tables.RELEASES, "--releases"),
    "notices": _input_table_option(tables.WARNING_NOTICES),
    "folder": Option("--inbox", "folder in which the Parquet files arrive"),
    "repayment_folder": Option(
        "--repayment-inbox", "folder in which repayments arrive"
    ),
    "request_folder": Option(
        "--request-inbox", "folder in which payment requests arrive"
    ),
    "pace": Option(
        "--every", "keep running and look for files this often, as in '1 minute'", Pace
    ),
    "monitors": Option(
        "--monitors",
        "also keep intake volume, resubmission alerts and early repayments current",
    ),
    "run_time": Option(
        "--run-time",
        "the time that the run works as of, as in 2026-10-01T06:00",
        zoneless_time,
    ),
    "first_day": Option("--first-day", "first day of the period", date.fromisoformat),
    "last_day": Option("--last-day", "last day of the period", date.fromisoformat),
    "days_per_commit": Option(
        "--days-per-commit", "how many days are worked out and stored at a time", int
    ),
    "cut_off": Option(
        "--cut-off", "the end of the period that is closed", zoneless_time
    ),
    "train_before": Option(
        "--train-before", "learn from the rows before this time", zoneless_time
    ),
    "mature_before": Option(
        "--mature-before",
        "debts older than this have had time to be repaid",
        zoneless_time,
    ),
    "model_dir": Option(
        "--model-dir", "folder of the model; it is trained only if it is not there yet"
    ),
    "output_dir": Option(
        "--keep-in", "folder in which to keep the tables that the query writes"
    ),
    "percent": Option("--percent", "the deduction to try", Decimal),
    "claim_ids": Option(
        "--claim-ids",
        "only these claims, separated by commas",
        partial(str.split, sep=","),
    ),
    "start_after": Option(
        "--start-after", "the last number issued before the first run", int
    ),
    "numbers_per_range": Option(
        "--numbers-per-range", "how many consecutive ids are stored together", int
    ),
    "rules": Option(
        "--rules",
        "JSON file with the collection rules that differ from the standard",
        rules_file,
    ),
    "statement": Option("--statement", "a Spark SQL query"),
    "tables": Option(
        "--tables",
        "table names, separated by commas",
        lambda text: [*map(table_named, text.split(","))],
    ),
}


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL query against the current warehouse tables. ``SHOW VIEWS`` lists them."""
    create_views(warehouse, TABLES.values())
    return warehouse.spark.sql(statement)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "claimloom", description="Health-insurance claims processing on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, as in 'local[8]'; leave it out under spark-submit",
    )
    job_subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in (*JOBS, sql):
        _add_command(job_subparsers, job)
    query = job_subparsers.add_parser(
        "query",
        help="Run a report, train a model, or try a job without changing any table.",
    )
    query_subparsers = query.add_subparsers(required=True, metavar="name")
    for function in QUERIES.values():
        _add_command(query_subparsers, function)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, then await its streaming query, write its rows to ``--output`` or show a preview."""
    try:
        kwargs = _resolve_options(spark, args)
        result = (
            args.function(spark, **kwargs)
            if "data_dir" in kwargs
            else args.function(**kwargs)
        )
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        Overtaken,
        SchemaMismatch,
    ) as error:
        raise SystemExit(f"claimloom: {error}") from error
    if isinstance(result, payment.Payments):
        result = result.outcomes
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)


def _resolve_options(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    provided = {
        name: value
        for name, value in vars(args).items()
        if name in OPTIONS and value is not None
    }
    kwargs, audit_context = {}, nullcontext()
    if "warehouse" in provided:
        warehouse = kwargs["warehouse"] = Warehouse(spark, provided.pop("warehouse"))
        if not warehouse.version and args.function not in SETUP_JOBS:
            raise FileNotFoundError(
                f"there is no warehouse in {args.warehouse}; start one with take-over"
            )
        if warehouse.version and "run_time" in provided:
            audit_context = logged_if_failing(
                warehouse, args.function.__name__, provided["run_time"]
            )
    with audit_context:
        return kwargs | {
            name: OPTIONS[name].open(spark, value) for name, value in provided.items()
        }


def _add_command(subparsers, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    signature = inspect.signature(function)
    summary = description.splitlines()[0].split(". ")[0].removesuffix(".") + "."
    command = subparsers.add_parser(
        function.__name__.replace("_", "-"), help=summary, description=description
    )
    command.set_defaults(function=function)
    for name, parameter in signature.parameters.items():
        option = OPTIONS.get(name)
        if option and parameter.annotation is bool:
            command.add_argument(
                option.flag, dest=name, action="store_true", help=option.help
            )
        elif option:
            # Dates and timestamps are always required, so a report never runs with a default as-of date by accident.
            required = parameter.default is parameter.empty or isinstance(
                parameter.default, date
            )
            command.add_argument(
                option.flag,
                dest=name,
                type=option.parse,
                required=required,
                help=option.help,
            )
    if signature.return_annotation in (DataFrame, payment.Payments):
        command.add_argument(
            "--output", help="new folder to write all resulting rows to, as Parquet"
        )
