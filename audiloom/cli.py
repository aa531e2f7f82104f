"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from audiloom import queries
from audiloom.functions.days import parse_day
from audiloom.operators.categories import PINNED_EDITION
from audiloom.plans import (
    authoring,
    delivery,
    erasure,
    estimates,
    intake,
    live,
    release,
    retention,
)
from audiloom.plans.daily import DailyJob
from audiloom.plans.repair import backfill_late_input
from audiloom.session import build_session
from audiloom.sources.brand_file import read_brand_file
from audiloom.sources.database import read_targets
from audiloom.sources.inputs import Inputs
from audiloom.sources.schemas import DICTIONARY, EVENTS_TABLE, PROFILES
from audiloom.sources.scratch import scratch_scope
from audiloom.sources.warehouse import UnpublishedDayError, Warehouse
from audiloom.streaming.job import read_input_stream

log = logging.getLogger(__name__)

STEPS = {
    "all": DailyJob.run,
    "dictionary": DailyJob.publish_dictionary,
    "memberships": DailyJob.publish_memberships,
    "profiles": DailyJob.publish_profiles,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("audiloom").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.action(build_session(args.master), args)
    except (ValueError, UnpublishedDayError) as error:
        log.error("%s", error)
        return 1
    return 0


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in `audiloom.queries` whose first parameters are `spark` and `data_dir`, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    input_options = argparse.ArgumentParser(add_help=False)
    input_options.add_argument(
        "--inputs", required=True, help="the folder of input tables"
    )
    input_options.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )

    warehouse_options = argparse.ArgumentParser(add_help=False, parents=[input_options])
    warehouse_options.add_argument(
        "--warehouse", required=True, help="the folder of published tables"
    )
    warehouse_options.add_argument(
        "--database", help="the catalog database of the published tables"
    )
    warehouse_options.add_argument(
        "--brand-file", help="read the brand entries from this CSV file"
    )
    warehouse_options.add_argument(
        "--targets-from",
        nargs=2,
        metavar=("URL", "TABLE"),
        help="read the targets over JDBC",
    )
    warehouse_options.add_argument(
        "--stored-events",
        action="store_true",
        help="read the events that load-events has stored",
    )
    warehouse_options.add_argument(
        "--stored-inputs",
        action="store_true",
        help="read the tables that load-inputs has stored",
    )

    date_options = argparse.ArgumentParser(add_help=False, parents=[warehouse_options])
    date_options.add_argument(
        "--date", required=True, type=_day, help="the run date, as yyyyMMdd"
    )

    parser = argparse.ArgumentParser(
        prog="audiloom", description="Audience segmentation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, parent: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[parent], help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run, date_options)
    run_parser.add_argument("--step", choices=STEPS, default="all")

    backfill_parser = add_command("backfill", _backfill, warehouse_options)
    backfill_parser.add_argument(
        "--first", required=True, type=_day, help="the first run date"
    )
    backfill_parser.add_argument(
        "--last", required=True, type=_day, help="the last run date"
    )
    backfill_parser.add_argument(
        "--reset", action="store_true", help="start from empty output tables"
    )

    repair_parser = add_command("repair", _repair, warehouse_options)
    repair_parser.add_argument(
        "--late", required=True, nargs=2, action="append", metavar=("TABLE", "DAY")
    )
    repair_parser.add_argument(
        "--output", help="a new folder for the corrections as Parquet"
    )

    for daily_parser in (run_parser, backfill_parser, repair_parser):
        daily_parser.add_argument(
            "--edition",
            type=_day,
            default=PINNED_EDITION,
            help="the edition of the product taxonomy",
        )
        daily_parser.add_argument(
            "--audit",
            action="store_true",
            help="hold back a thin profile day, and stop",
        )

    add_command("held", _held, warehouse_options)
    add_command("release-held", _release_held, date_options)
    add_command("undo-release", _undo_release, date_options)

    keyword_audience_parser = add_command(
        "add-keyword-audience", _add_keyword_audience, date_options
    )
    keyword_audience_parser.add_argument("audience", help="the audience's code")
    keyword_audience_parser.add_argument("words", nargs="+")
    keyword_audience_parser.add_argument(
        "--way",
        choices=("or", "and"),
        default="or",
        help="entries need any or all of the words",
    )
    keyword_audience_parser.add_argument(
        "--sign",
        choices=("or", "and"),
        default="or",
        help="devices need any or all of the codes",
    )

    query_audience_parser = add_command(
        "add-query-audience", _add_query_audience, date_options
    )
    query_audience_parser.add_argument("audience", help="the audience's code")
    query_audience_parser.add_argument(
        "sql_file", type=Path, help="a file with one query that yields scode"
    )

    add_command("deliver", _deliver, date_options)
    add_command("sketch", _sketch, date_options)
    add_command("load-events", _load_events, warehouse_options)
    add_command("load-inputs", _load_inputs, warehouse_options)
    add_command("quarantine", _quarantine, warehouse_options)
    add_command("superseded", _superseded, warehouse_options)

    expire_parser = add_command("expire", _expire, warehouse_options)
    expire_parser.add_argument(
        "--cutoff",
        required=True,
        type=_day,
        help="the earliest day that a run may still read",
    )

    erase_parser = add_command("erase", _erase, warehouse_options)
    erase_parser.add_argument(
        "--devices",
        required=True,
        help="a text file or folder with one device id per line",
    )

    stream_parser = add_command("stream", _stream, date_options)
    stream_parser.add_argument("name", choices=live.JOB_NAMES)
    stream_parser.add_argument(
        "--arrivals",
        required=True,
        help="the folder in which the job's input files arrive",
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch this often, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--open-days",
        type=int,
        help="keep state for only this many newest days; by default for all",
    )

    query_parser = add_command("query", _query, input_options)
    query_parser.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--date", type=_day, help="the run date, for queries that have one"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def _day(text: str) -> str:
    try:
        parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
    return text


def _open(spark: SparkSession, args: argparse.Namespace) -> tuple[Inputs, Warehouse]:
    warehouse = Warehouse(spark, args.warehouse, args.database)
    overrides = {}
    if args.brand_file:
        overrides["brands"] = read_brand_file(spark, args.brand_file)
    if args.targets_from:
        overrides["targets"] = read_targets(spark, *args.targets_from)
    if args.stored_events:
        overrides["commerce_events"] = warehouse.read(EVENTS_TABLE)
    inputs = Inputs(spark, args.inputs, **overrides)
    return (
        retention.with_stored_inputs(inputs, warehouse)
        if args.stored_inputs
        else inputs
    ), warehouse


def _build_daily_job(spark: SparkSession, args: argparse.Namespace) -> DailyJob:
    return DailyJob(*_open(spark, args), args.edition, audited=args.audit)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dictionary, memberships and profiles for one run date."""
    STEPS[args.step](_build_daily_job(spark, args), args.date)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily job for a range of dates in order."""
    _build_daily_job(spark, args).backfill(args.first, args.last, args.reset)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish the partitions affected by late-arriving input and show correction counts."""
    late_days_by_table = {
        name: [day for table, day in args.late if table == name]
        for name, _ in args.late
    }
    corrections_df = backfill_late_input(
        _build_daily_job(spark, args), late_days_by_table
    )
    if args.output:
        corrections_df.write.parquet(args.output)
    corrections_df.groupBy("output", "day", "action").count().orderBy(
        "day", "output", "action"
    ).show(1000)


def _held(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the profile partitions held by a failed audit, with the write ID and reason for each."""
    _, warehouse = _open(spark, args)
    for staged_write, reason in warehouse.held_offers(PROFILES).items():
        print(staged_write.day, staged_write.write, reason)


def _release_held(spark: SparkSession, args: argparse.Namespace) -> None:
    """Override the audit and release the held profiles for a date."""
    _, warehouse = _open(spark, args)
    release.release_held_profiles(warehouse, args.date)


def _undo_release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the latest profile release for a date."""
    _, warehouse = _open(spark, args)
    if not warehouse.undo_release(PROFILES, args.date):
        raise ValueError(f"no profiles of {args.date} have been released")


def _add_keyword_audience(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register an audience from the segment codes that match keywords in the date's published dictionary."""
    _, warehouse = _open(spark, args)
    dictionary_df = warehouse.read_day(DICTIONARY, args.date)
    authoring.register_keyword_audience(
        warehouse,
        dictionary_df,
        args.audience,
        args.words,
        args.date,
        way=args.way,
        sign=args.sign,
    )


def _add_query_audience(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register an audience defined by SQL."""
    inputs, warehouse = _open(spark, args)
    authoring.register_query_audience(
        warehouse, inputs, args.audience, args.sql_file.read_text("utf-8"), args.date
    )


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """After a run, publish audience lists, audience changes and each device's latest profile."""
    _, warehouse = _open(spark, args)
    delivery.deliver(warehouse, args.date)


def _sketch(spark: SparkSession, args: argparse.Namespace) -> None:
    """After a run, store the sketches used to estimate reach."""
    inputs, warehouse = _open(spark, args)
    estimates.publish_sketches(warehouse, inputs, args.date)


def _load_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load commerce events, overwriting existing partitions for the delivered days."""
    inputs, warehouse = _open(spark, args)
    intake.load_events(warehouse, inputs["commerce_events"])


def _load_inputs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all six incremental tables, overwriting existing partitions for the delivered days."""
    inputs, warehouse = _open(spark, args)
    retention.store_inputs(warehouse, inputs)


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire old partitions of the stored inputs and print the directories that can now be deleted."""
    _, warehouse = _open(spark, args)
    for directory in retention.expire_inputs(warehouse, args.cutoff):
        print(directory)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print unreferenced directories and commit files. Run only while nothing is being published."""
    _, warehouse = _open(spark, args)
    for path in retention.superseded_paths(warehouse):
        print(path)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Permanently erase devices from the published tables and print the old directories that must still be deleted."""
    _, warehouse = _open(spark, args)
    for directory in erasure.erase_devices(
        warehouse, spark.read.text(args.devices).selectExpr("value AS scode")
    ):
        print(directory)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine input rows whose device ID is ineligible for a profile."""
    inputs, warehouse = _open(spark, args)
    counts_df = intake.quarantine_device_ids(warehouse, inputs)
    counts_df.groupBy("source").pivot("verdict").sum("row_count").show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on incoming files, resuming from its last checkpoint."""
    job = live.create_stream_job(args.name, *_open(spark, args), args.date)
    job.run(
        read_input_stream(spark, job.source, args.arrivals),
        args.interval,
        args.open_days,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on the inputs."""
    query = get_builtin_queries()[args.name]
    use_run_date = args.date and "run_date" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.inputs, run_date=args.date)
        if use_run_date
        else query(spark, args.inputs)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
