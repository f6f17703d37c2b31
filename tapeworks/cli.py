"""The command line: run the pipeline on a warehouse, ask it questions, or run any job."""

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tapeworks.market import GRAINS, WATCHLIST
from tapeworks.operators.documents import iter_merged_document
from tapeworks.operators.requests import PATHS
from tapeworks.plans.catalog import discover_jobs
from tapeworks.session import build_session
from tapeworks.snapshot import take_snapshot
from tapeworks.sources.capture import Capture
from tapeworks.sources.cassandra import get_cassandra_bar_tables
from tapeworks.sources.folders import Folder
from tapeworks.sources.frames import read_frames
from tapeworks.sources.trade_log import KafkaLog
from tapeworks.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, by default the process's own."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(build_session(args.master, dict(args.conf)), args)
    except ValueError as error:
        parser.error(str(error))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Turn recorded frames into trade-log messages and last prices."""
    _build_warehouse(spark, args).ingest(
        _read_frame_stream(spark, args), args.watchlist, args.every
    )


def aggregate(spark: SparkSession, args: Namespace) -> None:
    """Turn the trade log into minute and hour bars."""
    _build_warehouse(spark, args).aggregate(args.every)


def run(spark: SparkSession, args: Namespace) -> None:
    """Ingest and aggregate in one application."""
    _build_warehouse(spark, args).run(
        _read_frame_stream(spark, args), args.watchlist, args.every
    )


def ask(spark: SparkSession, args: Namespace) -> None:
    """Print the answer to one of the six questions as a JSON object."""
    warehouse = _open_existing_warehouse(spark, args)
    answer = warehouse.respond(
        args.path, args.symbol, args.minutes, args.top_n, args.as_of
    )
    sys.stdout.writelines(iter_merged_document(answer))
    print()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small writes in the tables of a stopped warehouse."""
    _open_existing_warehouse(spark, args).compact()


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the table folders that a retention policy may expire."""
    for folder in _open_existing_warehouse(spark, args).superseded_folders():
        print(folder)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Copy a warehouse into a new capture, for the jobs to read."""
    take_snapshot(_open_existing_warehouse(spark, args), Capture(spark, args.capture))


def job(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, model or replay over a capture."""
    options = {
        option.name: getattr(args, option.name)
        for option in _get_keyword_only_params(args.job)
    }
    result = args.job(spark, args.capture, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    log = KafkaLog(spark, args.kafka, args.topic) if args.kafka else None
    bars = get_cassandra_bar_tables(spark, args.keyspace) if args.keyspace else None
    delays = {
        grain: getattr(args, f"{grain.name}_delay", grain.length) for grain in GRAINS
    }
    return Warehouse(spark, args.warehouse, log, bars, delays)


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not Folder(spark, args.warehouse).names():
        raise ValueError(f"there is no warehouse in {args.warehouse}")
    return _build_warehouse(spark, args)


def _read_frame_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_frames(
        spark,
        args.frames,
        streaming=True,
        format=args.format,
        files_per_batch=args.files_per_batch,
    )


def _build_parser() -> ArgumentParser:
    stores = ArgumentParser(add_help=False)
    stores.add_argument("warehouse", help="the folder for tables and checkpoints")
    stores.add_argument(
        "--kafka", metavar="SERVERS", help="keep the trade log in Kafka"
    )
    stores.add_argument(
        "--topic", default="transactions", help="the topic of the trade log"
    )
    stores.add_argument("--keyspace", help="keep the bars in this Cassandra keyspace")

    feed = ArgumentParser(add_help=False)
    feed.add_argument("frames", help="the file or folder of recorded frames")
    feed.add_argument("--format", default="parquet", choices=("parquet", "orc", "json"))
    feed.add_argument("--watchlist", nargs="+", default=WATCHLIST, metavar="SYMBOL")
    feed.add_argument(
        "--files-per-batch", type=int, help="work through a backlog in such steps"
    )

    pace = ArgumentParser(add_help=False)
    pace.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running at this interval, instead of catching up once",
    )

    waiting = ArgumentParser(add_help=False)
    for grain in GRAINS:
        waiting.add_argument(
            f"--{grain.name}-delay",
            type=_seconds,
            default=grain.length,
            metavar="SECONDS",
            help=f"how long {grain.name} bars wait for late trades; by default one {grain.name}",
        )

    question = ArgumentParser(add_help=False)
    question.add_argument("path", choices=PATHS, metavar="path", help=", ".join(PATHS))
    question.add_argument("--symbol")
    question.add_argument("--minutes", type=int)
    question.add_argument("--top-n", type=int)
    question.add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC time; by default now"
    )

    parser = ArgumentParser(prog="tapeworks", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of the environment"
    )
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(ingest, feed, stores, pace)
    add(aggregate, stores, pace, waiting)
    add(run, feed, stores, pace, waiting)
    add(ask, stores, question)
    add(compact, stores)
    add(superseded, stores)
    add(snapshot, stores).add_argument("capture", help="the folder to write")
    _add_job_subcommands(add(job))
    return parser


def _add_job_subcommands(parser: ArgumentParser) -> None:
    """Give ``parser`` a subcommand per job, with the job's keyword arguments as options."""
    jobs = parser.add_subparsers(required=True, metavar="name")
    for name, function in discover_jobs().items():
        one = jobs.add_parser(name, help=function.__doc__, description=function.__doc__)
        one.set_defaults(job=function)
        one.add_argument("capture", help="the folder of captured tables")
        one.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        one.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="or print this much"
        )
        for option in _get_keyword_only_params(function):
            kind, *_ = get_args(option.annotation) or (option.annotation,)
            one.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=datetime.fromisoformat if kind is datetime else kind,
                nargs="+" if get_origin(option.annotation) is Sequence else None,
                **_get_default_kwargs(option, kind),
            )


def _get_default_kwargs(option: inspect.Parameter, kind: type) -> dict:
    """A job's own default times and symbols describe the sample capture, not the user's."""
    if option.name == "as_of":
        return {"default": datetime.now(UTC), "help": "UTC time; by default now"}
    if kind is datetime:
        return {"required": True, "help": "UTC time"}
    default = WATCHLIST if option.name == "symbols" else option.default
    return {"default": default, "help": "default: %(default)s"}


def _get_keyword_only_params(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
