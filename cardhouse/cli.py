"""Keep a bank-card warehouse and its fraud report."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from cardhouse import tables as T
from cardhouse.jobs import discover_jobs, get_job_description
from cardhouse.plans.history.restatement import apply_restatement
from cardhouse.plans.loading.compaction import compact_tables
from cardhouse.plans.loading.load_log import get_published_dates
from cardhouse.plans.loading.nightly import BatchRefused, run_nightly, get_table_counts
from cardhouse.plans.loading.rollback import roll_back
from cardhouse.plans.loading.startup import import_existing_tables
from cardhouse.plans.loading.stored_ids import refresh_loaded_id_filter
from cardhouse.plans.loading.strict import StrictAudit
from cardhouse.plans.quality.preflight import preflight
from cardhouse.runtime.scratch import tidied_up
from cardhouse.runtime.session import build_session
from cardhouse.sources.dataset import JdbcSource, Dataset, TableSource
from cardhouse.sources.drop_folder import DropFolder
from cardhouse.sources.warehouse import Warehouse
from cardhouse.streaming.jobs import STREAMS, Inbox
from cardhouse.streaming.runner import Sink

log = logging.getLogger(__name__)

# How the text of `--set name=value` becomes a job's argument, by the type of that parameter.
ARG_TYPE_PARSERS = {date: date.fromisoformat, int: int, float: float, str | None: str}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a date was refused or a dropped file could not be loaded."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.command(args) or 0


def _adopt(args: Namespace) -> None:
    """Start a warehouse from existing Parquet tables."""
    spark = build_session()
    import_existing_tables(
        Warehouse(spark, args.warehouse), Dataset(spark, args.tables)
    )


def _nightly(args: Namespace) -> int:
    """Load every waiting date and add its fraud cases to the report."""
    spark = build_session()
    audit = (
        StrictAudit(Warehouse.at_or_scratch(spark, args.reports))
        if args.strict
        else None
    )
    options = {
        "archive_folder": args.archive,
        "load_audit": audit,
        "accept_late": not args.strict,
    }
    try:
        outcome = run_nightly(
            spark,
            args.drop_folder,
            args.warehouse,
            _create_source(spark, args),
            **options,
        )
    except BatchRefused as refusal:
        log.error("refused %s; the rows are in %s", refusal, audit.reports.root)
        return 1
    return int(bool(outcome.left_behind))


def _preflight(args: Namespace) -> int:
    """Foretell what the waiting dates would refuse and change, and land their input for the other checks."""
    spark = build_session()
    forecast = preflight(
        spark,
        args.drop_folder,
        args.warehouse,
        _create_source(spark, args),
        args.output,
    )
    forecast.orderBy("batch_date", "load_name").show(forecast.count(), truncate=False)
    return int(not forecast.where("NOT clean").isEmpty())


def _rollback(args: Namespace) -> None:
    """Take back a published date and all later ones, and return their files to the drop folder."""
    spark = build_session()
    undone = roll_back(
        Warehouse(spark, args.warehouse),
        DropFolder(spark, args.drop_folder, args.archive),
        args.date,
    )
    undone.groupBy("table_name").sum("rows_removed", "rows_restored").show(
        truncate=False
    )


def _restate(args: Namespace) -> None:
    """Apply backdated source corrections to the dimensions, their histories and the report."""
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.draft() as draft:
        apply_restatement(
            draft, warehouse.snapshot(draft.version), _create_source(spark, args)
        )


def _compact(args: Namespace) -> None:
    """Move adopted tables in and merge appended folders, then list the folders that only older versions need."""
    warehouse = Warehouse(build_session(), args.warehouse)
    compact_tables(warehouse, *T.WAREHOUSE_TABLES)
    refresh_loaded_id_filter(warehouse)
    print(*warehouse.retired_folders(args.keep), sep="\n")


def _status(args: Namespace) -> None:
    """Show the last published date and the size of each table."""
    published = Warehouse(build_session(), args.warehouse).snapshot()
    print(
        f"version {published.version}, last batch date {max(get_published_dates(published), default=None)}"
    )
    get_table_counts(published).show(truncate=False)


def _jobs(_: Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in discover_jobs().items():
        print(f"{name:26} {get_job_description(job)}")


def _run(args: Namespace) -> None:
    """Run one job on a warehouse or a folder of Parquet tables."""
    job = discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    settable = {
        name: ARG_TYPE_PARSERS[p.annotation]
        for name, p in parameters.items()
        if p.annotation in ARG_TYPE_PARSERS
    }
    given = dict(setting.partition("=")[::2] for setting in args.set)
    if given.keys() - settable.keys():
        raise SystemExit(
            f"{args.job} takes only these settings: {', '.join(settable) or 'none'}"
        )
    spark = build_session()
    with tidied_up(spark):
        result = job(
            spark,
            args.location,
            **{name: settable[name](text) for name, text in given.items()},
        )
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=False)


def _stream(args: Namespace) -> None:
    """Run a streaming job from where it last stopped."""
    spark = build_session()
    inbox = Inbox(spark, args.inbox)
    sink = Sink(Warehouse(spark, args.output), args.every)
    inbox.attend(STREAMS[args.job](inbox, Warehouse(spark, args.warehouse), sink))


def _create_source(spark: SparkSession, args: Namespace) -> TableSource:
    return (
        Dataset(spark, args.source)
        if args.source
        else JdbcSource(spark, **json.loads(args.database.read_text()))
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cardhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Namespace], int | None], *positionals: str
    ) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name in positionals:
            sub.add_argument(name)
        return sub

    add(_adopt, "tables", "warehouse")
    nightly = add(_nightly, "drop_folder", "warehouse")
    nightly.add_argument(
        "--strict",
        action="store_true",
        help="refuse a whole date if any of its rows is faulty",
    )
    nightly.add_argument(
        "--reports",
        help="where --strict leaves the faulty rows; by default in the shared folder",
    )
    rollback = add(_rollback, "drop_folder", "warehouse")
    rollback.add_argument(
        "date",
        type=date.fromisoformat,
        help="the first date to take back, as yyyy-mm-dd",
    )
    for sub in (nightly, rollback):
        sub.add_argument(
            "--archive",
            help="where loaded files go; by default 'archive' next to the drop folder",
        )
    for sub in (
        nightly,
        add(_preflight, "drop_folder", "warehouse", "output"),
        add(_restate, "warehouse"),
    ):
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--source", help="folder with the operational tables as Parquet"
        )
        source.add_argument(
            "--database",
            type=Path,
            help="JSON file with the JDBC options of the operational system",
        )
    add(_compact, "warehouse").add_argument(
        "--keep", type=int, default=7, help="versions that must stay readable"
    )
    add(_status, "warehouse")
    add(_jobs)
    run = add(_run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("location")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    stream = add(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox", help=Inbox.__doc__)
    stream.add_argument(
        "warehouse", help="the warehouse whose dimensions and blacklist the job reads"
    )
    stream.add_argument(
        "output",
        help="the warehouse that the job writes, and nothing else at the same time",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser
