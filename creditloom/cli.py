"""Build, maintain and profile credit label and feature stores."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from creditloom.catalog import JOBS, STREAMS, parameters
from creditloom.months import Months, month_starts, parse_date
from creditloom.operators.schema import MissingColumnsError
from creditloom.plans import maintenance, profiling, retention, stores
from creditloom.plans import versions as store_versions
from creditloom.plans.datamart import Datamart
from creditloom.policy import DEFAULT_LABEL, REPORTING_MONTHS, LabelDefinition
from creditloom.schemas import ALL_SOURCES, CORRECTIONS, LOANS, MONTHLY_SOURCES
from creditloom.session import get_session
from creditloom.sources.extracts import (
    Extracts,
    MissingExtractError,
    get_extract_path,
    read_extract,
    read_raw,
)
from creditloom.sources.manifest import ConcurrentWriteError, MissingVersionError
from creditloom.sources.monthly_store import MissingMonthsError
from creditloom.sources.tables import save_table

_MAX_DISPLAY_ROWS = 200
_USER_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    MissingColumnsError,
    MissingExtractError,
    MissingMonthsError,
    MissingVersionError,
)


def _months(args: Namespace) -> Months:
    return month_starts(args.start, args.end)


def _build_label_definition(args: Namespace) -> LabelDefinition:
    return LabelDefinition(args.dpd, args.mob)


def _resolve_extracts(spark: SparkSession, args: Namespace) -> Extracts:
    in_folder = ALL_SOURCES if args.extracts else ()
    return {
        source.name: get_extract_path(spark, args.extracts, source)
        for source in in_folder
    } | dict(args.extract)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Land one snapshot date of some sources in bronze."""
    mart = Datamart(spark, args.datamart, args.date_format)
    extracts = _resolve_extracts(spark, args)
    day = args.snapshot_date
    for source in MONTHLY_SOURCES:
        if source.name in args.sources:
            print(
                f"{mart.land_extract(source, extracts, [day])[day]} {source.name} rows landed for {day}"
            )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Build bronze, silver and gold for a range of months, writing only the months that are missing or stale."""
    common = {
        "months": _months(args),
        "output": args.datamart,
        "resume": not args.start_over,
    }
    if not common["months"]:
        print("The range holds no months; nothing was changed")
        return
    if args.branch == "features":
        report = stores.feature_store_backfill(
            spark, _resolve_extracts(spark, args), **common
        )
    else:
        job = (
            stores.label_store_backfill
            if args.branch == "labels"
            else stores.datamart_backfill
        )
        report = job(
            spark,
            _resolve_extracts(spark, args),
            definition=_build_label_definition(args),
            **common,
        )
    report.orderBy(report.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring all stores in line with a new delivery in one version, and show the months that were rebuilt."""
    with Datamart(spark, args.datamart).publication(
        "refreshed from a new delivery"
    ) as draft:
        delivery = draft.delivery(_resolve_extracts(spark, args))
        report = store_versions.refresh_and_compare(
            draft, delivery, _months(args), _build_label_definition(args)
        )
    report.filter("rebuilt").drop("rebuilt").orderBy("store", "snapshot_date").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def versions(spark: SparkSession, args: Namespace) -> None:
    """List the kept versions of the stores, or the folders that none of them needs."""
    mart = Datamart(spark, args.datamart)
    history = (
        f"{version.number}  {version.published_at}  {version.note}"
        for version in mart.manifest.history()
    )
    for line in mart.unneeded_folders() if args.unneeded else history:
        print(line)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Make an earlier version of the stores the current one, without rebuilding anything."""
    restored = Datamart(spark, args.datamart).manifest.restore(args.version)
    print(f"Version {args.version} is current again, as version {restored.number}")


def expire(spark: SparkSession, args: Namespace) -> None:
    """Give up all but the latest versions, and list the folders that may then be deleted."""
    mart = Datamart(spark, args.datamart)
    mart.manifest.expire(mart.manifest.current().kept[: -max(args.keep, 1)])
    for folder in mart.unneeded_folders():
        print(folder)


def purge(spark: SparkSession, args: Namespace) -> None:
    """Erase the customers of whom no extract has a row from a day on, and give up all earlier versions."""
    sources = (
        read_raw(spark, _resolve_extracts(spark, args), source)
        for source in MONTHLY_SOURCES
    )
    retention.purge(
        Datamart(spark, args.datamart),
        retention.get_active_customers(sources, args.cutoff),
    )


def relabel(spark: SparkSession, args: Namespace) -> None:
    """Replace a range of months in the label store under another definition."""
    counts = Datamart(spark, args.datamart).build_labels(
        _months(args), _build_label_definition(args)
    )
    print(f"{sum(counts.values())} labels written in {len(counts)} months")


def correct(spark: SparkSession, args: Namespace) -> None:
    """Rerun the label branch for the months that loan corrections touch."""
    loans, corrections = (
        read_extract(spark, _resolve_extracts(spark, args), source)
        for source in (LOANS, CORRECTIONS)
    )
    mart = Datamart(spark, args.datamart)
    touched = maintenance.rerun_corrected_months(
        mart, loans, corrections, _months(args), _build_label_definition(args)
    )
    print(f"Months rerun: {', '.join(map(str, touched)) or 'none'}")


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows, schemas, sizes and months of the stores that have been built."""
    mart = Datamart(spark, args.datamart).at()
    built = [
        name for name in ("gold_labels", "gold_features") if mart.stores[name].months()
    ]
    if not built:
        raise SystemExit(f"No gold store has been built under {args.datamart}")
    mart.show(*built)
    stores.describe_stores(mart, built).show(_MAX_DISPLAY_ROWS, truncate=False)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export all months of the silver features as one CSV data set."""
    stores.export_silver_features(Datamart(spark, args.datamart), args.output)


def profile(spark: SparkSession, args: Namespace) -> None:
    """Write all profiles of the silver features and show a line per column."""
    profiling.write_profile(Datamart(spark, args.datamart).at(), args.output).orderBy(
        "column_name"
    ).show(_MAX_DISPLAY_ROWS)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job by name, on extracts or on a datamart, and show or save its result."""
    job = JOBS[args.job]
    if args.datamart and "data" not in parameters(job):
        raise SystemExit(
            f"{args.job} starts from extracts; name the folder that it writes to with --output"
        )
    data = (
        Datamart(spark, args.datamart).at(args.version)
        if args.datamart
        else _resolve_extracts(spark, args)
    )
    options = {
        "months": _months(args),
        "definition": _build_label_definition(args),
        "output": args.output,
    }
    options["scorecard"] = args.scorecard
    result = job(
        spark,
        data,
        **{name: value for name, value in options.items() if name in parameters(job)},
    )
    (save_table(result, args.save) if args.save else result).show(
        args.rows, truncate=40
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a store current from the files that arrive in an inbox."""
    STREAMS[args.job](
        spark,
        args.inbox,
        args.output,
        args.format,
        _months(args),
        _build_label_definition(args),
    ).run(args.every)


def _day(text: str) -> date:
    try:
        return parse_date(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a day written as YYYY-MM-DD"
        ) from None


def _named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path or name not in (names := [source.name for source in ALL_SOURCES]):
        raise argparse.ArgumentTypeError(
            f"expected SOURCE=PATH with one of these sources: {', '.join(names)}"
        )
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    extracts, datamart, scope, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    extracts.add_argument(
        "--extracts",
        metavar="FOLDER",
        help="folder holding <table>.parquet or <table>.csv",
    )
    extracts.add_argument(
        "--extract",
        metavar="SOURCE=PATH",
        type=_named_path,
        action="append",
        default=[],
        help="the path of one source",
    )
    datamart.add_argument(
        "--datamart", metavar="FOLDER", required=True, help="root folder of the stores"
    )
    scope.add_argument(
        "--start",
        type=_day,
        default=REPORTING_MONTHS[0],
        help="a day of the first month (%(default)s)",
    )
    scope.add_argument(
        "--end",
        type=_day,
        default=REPORTING_MONTHS[-1],
        help="a day of the last month (%(default)s)",
    )
    scope.add_argument(
        "--dpd",
        type=int,
        default=DEFAULT_LABEL.dpd,
        help="days past due that make a loan bad (%(default)s)",
    )
    scope.add_argument(
        "--mob",
        type=int,
        default=DEFAULT_LABEL.mob,
        help="month on book of the label (%(default)s)",
    )
    output.add_argument(
        "--output", metavar="FOLDER", required=True, help="folder to write to"
    )

    parser = argparse.ArgumentParser(prog="creditloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__,
            parents=shared,
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        return subparser

    ingesting = command(ingest, extracts, datamart)
    ingesting.add_argument(
        "--snapshot-date", type=_day, required=True, help="YYYY-MM-DD"
    )
    names = [source.name for source in MONTHLY_SOURCES]
    ingesting.add_argument(
        "--sources",
        nargs="+",
        choices=names,
        default=[LOANS.name],
        help="by default the loans",
    )
    ingesting.add_argument(
        "--date-format",
        help="a second spelling of dates in CSV extracts, such as dd/MM/yyyy",
    )

    backfilling = command(backfill, extracts, datamart, scope)
    backfilling.add_argument(
        "--branch", choices=["both", "labels", "features"], default="both"
    )
    backfilling.add_argument(
        "--start-over",
        action="store_true",
        help="write the months that are up to date too",
    )

    command(refresh, extracts, datamart, scope)
    command(versions, datamart).add_argument(
        "--unneeded", action="store_true", help="list folders instead"
    )
    command(restore, datamart).add_argument(
        "--version", type=int, required=True, help="its number"
    )
    command(expire, datamart).add_argument(
        "--keep", type=int, required=True, help="how many versions stay"
    )
    command(purge, extracts, datamart).add_argument(
        "--cutoff", type=_day, required=True, help="YYYY-MM-DD"
    )
    command(relabel, datamart, scope)
    command(correct, extracts, datamart, scope)
    command(inspect, datamart)
    command(export, datamart, output)
    command(profile, datamart, output)

    running = command(run, extracts, scope)
    running.formatter_class = argparse.RawDescriptionHelpFormatter
    running.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    running.add_argument("job", choices=JOBS, metavar="JOB")
    running.add_argument(
        "--datamart", metavar="FOLDER", help="read these stores instead of extracts"
    )
    running.add_argument(
        "--version",
        type=int,
        help="read this version of the stores and not the current one",
    )
    running.add_argument(
        "--output",
        metavar="FOLDER",
        help="folder for the stores, models or quarantines that the job writes",
    )
    running.add_argument(
        "--save", metavar="FOLDER", help="write the result here as Parquet"
    )
    running.add_argument(
        "--scorecard", metavar="FOLDER", help="score with this saved scorecard"
    )
    running.add_argument(
        "--rows", type=int, default=20, help="rows to show (%(default)s)"
    )

    streaming = command(stream, scope, output)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--inbox",
        metavar="FOLDER",
        required=True,
        help="files arrive in <inbox>/<table>/",
    )
    streaming.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help="poll, such as every '1 minute'; otherwise catch up and stop",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Arguments are checked before Spark is started."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if "extracts" in args and not (
        args.extracts or args.extract or (args.action is run and args.datamart)
    ):
        parser.error("name the input with --extracts or --extract")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    try:
        args.action(get_session(), args)
    except _USER_ERRORS as error:
        raise SystemExit(f"creditloom: {error}") from None
