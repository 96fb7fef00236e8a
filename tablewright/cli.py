"""Clean, normalize and maintain order data on Spark."""

from __future__ import annotations

import datetime
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright import queries, schema
from tablewright.jobs import (
    csv_files,
    loading,
    maintenance,
    normalize,
    people,
    queues,
    upserts,
)
from tablewright.jobs.folders import (
    closing_reports,
    open_incremental_load,
    open_tables,
    open_warehouse,
)
from tablewright.jobs.output import ForeignFolder, IncompleteLoad, RunOutput
from tablewright.learning.resolution import learn_rules
from tablewright.operators.constraints import ConstraintViolation
from tablewright.plans import model
from tablewright.session import start_session
from tablewright.sources.csv_exports import HiddenExports
from tablewright.sources.data_folder import read_raw_orders
from tablewright.sources.parquet import read_table
from tablewright.streaming import cleaning, duplicates, exports, tables
from tablewright.streaming.base import read_feed

EXIT_REJECTED = 3
REJECTION_ERRORS = (
    ConstraintViolation,
    FileNotFoundError,
    ForeignFolder,
    HiddenExports,
    IncompleteLoad,
)

FEED_JOBS = {
    "clean": cleaning.CleanOrders,
    "drop-copies": duplicates.DropCopies,
    "best-version": duplicates.BestOrderVersion,
    "rekeyed-alerts": duplicates.RekeyedAlerts,
    "customers": tables.CustomerUpsert,
    "daily-revenue": tables.DailyRevenue,
    "quality": tables.QualityMonitor,
}
EXPORT_JOBS = {
    "load-csv": exports.LoadExports,
    "csv-to-tables": exports.ExportsToTables,
}


def _report_load(report: DataFrame) -> int:
    report.filter("violations > 0").show(len(model.CONSTRAINTS), truncate=False)
    return 0 if report.first().loaded else EXIT_REJECTED


def _normalize(spark: SparkSession, args: Namespace) -> None:
    """Turn a Parquet export into four validated tables, setting bad rows aside."""
    audit = normalize.run(
        spark, args.input, args.output, args.run_id, args.keep_lines, args.corrections
    )
    audit.show(vertical=True, truncate=False)


def _normalize_strict(spark: SparkSession, args: Namespace) -> int:
    """Like normalize, but refuse the whole load if a bad row survives deduplication."""
    raw = read_raw_orders(spark, args.input)
    return _report_load(
        normalize.normalize_or_refuse(raw, RunOutput(spark, args.output))
    )


def _normalize_csv(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of CSV exports into four clean CSV exports."""
    audit = csv_files.normalize_folder(
        spark, args.input, args.output, args.run_id, args.keep_lines, args.corrections
    )
    audit.filter("is_total").show(vertical=True, truncate=False)


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV exports into a raw Parquet table."""
    csv_files.load_exports(args.input, RunOutput(spark, args.output))


def _load_checked(spark: SparkSession, args: Namespace) -> int:
    """Copy four Parquet tables if they keep every constraint."""
    report = loading.load_checked(
        open_tables(spark, args.input), RunOutput(spark, args.output)
    )
    return _report_load(report)


def _load_sound_rows(spark: SparkSession, args: Namespace) -> None:
    """Copy four Parquet tables without the rows that break constraints or depend on one."""
    loading.load_sound_rows(
        open_tables(spark, args.input), RunOutput(spark, args.output)
    )


def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export four Parquet tables as CSV."""
    csv_files.export_tables(
        open_tables(spark, args.input), RunOutput(spark, args.output)
    )


def _make_dirty(spark: SparkSession, args: Namespace) -> None:
    """Turn four Parquet tables into a dirty CSV export."""
    clean = model.drop_replayed_orders(open_tables(spark, args.input))
    csv_files.make_dirty_export(clean, args.output, args.seed)


def _review(spark: SparkSession, args: Namespace) -> None:
    """Replace the queues of doubtful rows and suggested repairs for a Parquet export."""
    queues.queue_all(read_raw_orders(spark, args.input), RunOutput(spark, args.output))


def _resolve_people(spark: SparkSession, args: Namespace) -> None:
    """Resolve the rows of a Parquet export into people, with learned match rules."""
    raw = read_raw_orders(spark, args.input)
    output = RunOutput(spark, args.output)
    if args.rules_from:
        rules = people.read_rules(spark, args.rules_from)
    else:
        rules = learn_rules(raw, read_table(spark, args.pairs, schema.REVIEWED_PAIRS))
    people.write_people(raw, rules, output)


def _update_warehouse(
    spark: SparkSession,
    args: Namespace,
    change: Callable,
    *inputs,
    may_be_new: bool = False,
) -> None:
    warehouse = open_warehouse(spark, args.output)
    start = open_tables(spark, args.start_from) if args.start_from else None
    if not (may_be_new or start or warehouse.exists()):
        raise IncompleteLoad(
            f"{args.output} has no tables to correct; see --start-from."
        )
    if not args.skip_checks:
        report = upserts.checked(warehouse, lambda _: change(warehouse, *inputs), start)
        summary = report.groupBy(report.drop("row_id").columns).count()
        summary.orderBy("outcome").show(3 * len(model.CONSTRAINTS), truncate=False)
        return
    if start:
        warehouse.start_from(model.drop_replayed_orders(start))
    change(warehouse, *inputs)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet export into a warehouse, keeping the ids in use."""
    raw = read_raw_orders(spark, args.input)
    _update_warehouse(spark, args, upserts.merge_export, raw, may_be_new=True)


def _fix_contacts(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet log of corrected phones and places to a warehouse."""
    fixes = read_table(spark, args.input, schema.CONTACT_FIXES)
    _update_warehouse(spark, args, maintenance.fix_contacts, fixes)


def _update_prices(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet log of list prices to a warehouse, as of a given day."""
    price_changes = read_table(spark, args.input, schema.PRICE_CHANGES)
    _update_warehouse(spark, args, maintenance.update_prices, price_changes, args.day)


def _merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Merge the duplicate customers of a warehouse, and move their orders along."""
    _update_warehouse(spark, args, maintenance.merge_duplicate_customers)


def _apply_verdicts(spark: SparkSession, args: Namespace) -> None:
    """Like normalize, with judged repeat purchases restored and judged copies removed."""
    raw = read_raw_orders(spark, args.input)
    pairs = read_table(spark, args.pairs, schema.REVIEWED_PAIRS)
    actions = normalize.normalize_with_verdicts(
        raw, pairs, RunOutput(spark, args.output)
    )
    actions.groupBy("action").count().show()


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take one CSV export back out of the tables that the csv-to-tables stream keeps."""
    exports.ExportsToTables(spark, args.output).withdraw(args.file_name)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Show the first order lines and the revenue by category of any job's four tables."""
    _show_or_write(closing_reports(spark, args.input), args, rows=1_000)


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Add one Parquet delivery to an incremental load."""
    raw = read_raw_orders(spark, args.input)
    open_incremental_load(spark, args.output).apply(raw, args.delivery_id)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    if args.job in EXPORT_JOBS:
        job = EXPORT_JOBS[args.job](spark, args.output)
    elif args.job == "link":
        known = open_tables(spark, args.dimensions)
        job = cleaning.LinkDimensions(
            spark, args.output, known["customers"], known["products"]
        )
        job.release()
    else:
        job = FEED_JOBS[args.job](spark, args.output)
    read = exports.read_export_folder if args.job in EXPORT_JOBS else read_feed
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    pace = (
        {"maxFilesPerTrigger": str(args.files_per_batch)}
        if args.files_per_batch
        else {}
    )
    job.start(read(spark, args.input, **pace), **trigger).awaitTermination()


def _show_or_write(result: DataFrame, args: Namespace, rows: int = 20) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(rows, truncate=60)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _show_or_write(queries.catalog()[args.name](spark, args.input), args)


def _spark_setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tablewright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run, input="")
        for positional in positionals or ("input", "output"):
            options.add_argument(positional)
        options.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_spark_setting,
            metavar="KEY=VALUE",
            help="a Spark setting; may be repeated",
        )
        return options

    for whole_job in (command(_normalize), command(_normalize_csv)):
        whole_job.add_argument(
            "--run-id", help="use the same id to restart a stopped run"
        )
        whole_job.add_argument(
            "--keep-lines", action="store_true", help="allow multi-line orders"
        )
        whole_job.add_argument(
            "--corrections", help="raw rows to replace those with their row_seq"
        )
    for run in (_normalize_strict, _load_csv, _load_checked, _load_sound_rows):
        command(run)
    command(_apply_verdicts).add_argument(
        "--pairs", required=True, help="judged pairs of rows"
    )
    command(_withdraw, "file_name", "output")
    command(_report, "input").add_argument(
        "--output", help="a new folder for the reports"
    )
    command(_export_csv)
    command(_make_dirty).add_argument("--seed", type=int, default=42)
    command(_review)
    rules = command(_resolve_people).add_mutually_exclusive_group(required=True)
    rules.add_argument(
        "--pairs", help="judged pairs of the export's rows, to learn rules from"
    )
    rules.add_argument(
        "--rules-from", help="the output of an earlier run, to use its rules"
    )
    prices = command(_update_prices)
    prices.add_argument("--day", required=True, type=datetime.date.fromisoformat)
    merges = [
        command(_upsert),
        command(_fix_contacts),
        prices,
        command(_merge_customers, "output"),
    ]
    for options in merges:
        options.add_argument("--start-from", help="the first tables of a new warehouse")
        options.add_argument(
            "--skip-checks", action="store_true", help="report no violations"
        )
    command(_deliver).add_argument(
        "--delivery-id", required=True, help="an id counts only once"
    )
    stream = command(_stream)
    stream.add_argument(
        "--job", required=True, choices=[*FEED_JOBS, "link", *EXPORT_JOBS]
    )
    stream.add_argument("--dimensions", help="for link: the folder of the four tables")
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )
    command(_query, "name", "input").add_argument(
        "--output", help="a new folder for the result"
    )
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def _find_usage_error(args: Namespace) -> str | None:
    if args.run is _query and args.name not in queries.catalog():
        return f"there is no query {args.name}; see 'tablewright list'"
    if args.run is _stream and args.job == "link" and not args.dimensions:
        return "the link job needs --dimensions"
    if args.output and f"{args.input.rstrip('/')}/".startswith(
        f"{args.output.rstrip('/')}/"
    ):
        return "the input lies inside the output, where it could be overwritten"
    return None


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0, or ``REFUSED`` for bad data or a wrong folder."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is None:
        for name, query in queries.catalog().items():
            print(f"{name:30}{query.__doc__}")
        return 0
    if mistake := _find_usage_error(args):
        parser.error(mistake)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    try:
        return args.run(start_session(dict(args.conf)), args) or 0
    except REJECTION_ERRORS as refusal:
        logging.getLogger(__name__).error("Nothing was loaded: %s", refusal)
        return EXIT_REJECTED
