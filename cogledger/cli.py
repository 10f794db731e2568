"""Load games into a store, query it, update tables from a stream, or run a built-in job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cogledger.loading import imports
from cogledger.operators import catalog
from cogledger.plans.inputs import read_pending_lines
from cogledger.plans.registry import discover_jobs
from cogledger.session import build_session
from cogledger.sources.fact_store import FactStore
from cogledger.sources.tables import SCHEMAS
from cogledger.sources.text import LandingZone
from cogledger.streaming import live
from cogledger.streaming.feeds import read_feed
from cogledger.streaming.imports import LatestImports, LoaderService

# Streaming job name -> (service class, table that defines the schema of its input feed).
_STREAMING_SERVICES = {
    "loader": (LoaderService, "import_requests"),
    "latest": (LatestImports, "raw_data"),
    "facts": (live.LiveFacts, "live_lines"),
    "balances": (live.LiveBalances, "live_lines"),
    "stalls": (live.StallAlerts, "live_lines"),
    "health": (live.FeedHealth, "live_lines"),
    "sessions": (live.PlaySessions, "live_lines"),
    "unlocks": (live.ResearchUnlocks, "live_lines"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:30}{_get_doc_summary(job)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cogledger").setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except FileNotFoundError as exc:
        parser.error(str(exc))


def _import(spark: SparkSession, args: Namespace) -> None:
    """Load one game's history log and tech file."""
    import_date = imports.import_game(
        FactStore(spark, args.store), args.log, args.tech, args.game
    )
    print(f"imported {args.game!r} at {import_date}")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load pending lines from a data folder, skipping completed imports unless --replace is set."""
    store = FactStore(spark, args.store)
    pending_lines = read_pending_lines(spark, args.data)
    if args.replace:
        imports.replace_imports(store, *pending_lines)
    else:
        print(
            f"loaded {imports.load_pending(store, *pending_lines, args.instalments)} imports"
        )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the loads of a fact store into a single load."""
    FactStore(spark, args.store).compact()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the facts, views and rejections of a fact store."""
    store = FactStore(spark, args.store)
    catalog.register_store_views(store)
    store.table("rejections").createOrReplaceTempView("rejections")
    _show_or_write(spark.sql(args.query), args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from Parquet files arriving in a folder."""
    service_cls, table_name = _STREAMING_SERVICES[args.job]
    extra_args = [LandingZone(spark, args.inbox)] if "inbox" in args else []
    extra_args += [FactStore(spark, args.trees).latest()] if "trees" in args else []
    trigger = {"processingTime": args.every} if args.every else {}
    feed_df = read_feed(spark, args.feed, SCHEMAS[table_name])
    service_cls(spark, args.store, *extra_args).start(
        feed_df, **trigger
    ).awaitTermination()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a data folder."""
    _show_or_write(discover_jobs()[args.job](spark, args.data), args.output)


def _build_parser() -> ArgumentParser:
    store = _build_option_parser("--store", "folder of the store")
    data = _build_option_parser("--data", "folder of input tables")
    output = _build_option_parser(
        "--output", "new folder for the result; without it, a preview", required=False
    )
    feed = _build_option_parser("--feed", "folder to watch")
    every = _build_option_parser(
        "--every", "such as '1 minute'; without it, catch up and stop", required=False
    )
    extra_options = {
        "loader": [
            _build_option_parser("--inbox", "folder of the files that requests name")
        ],
        "unlocks": [
            _build_option_parser("--trees", "fact store with the games' tech trees")
        ],
    }

    parser = ArgumentParser(prog="cogledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable | None, *options: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_doc_summary(command) if command else "List the ready-made jobs."
        subparser = commands.add_parser(name, parents=options, help=summary)
        subparser.set_defaults(command=command)
        return subparser

    import_parser = add_command("import", _import, store)
    import_parser.add_argument("log", help="path of the history log")
    import_parser.add_argument("tech", help="path of the tech file")
    import_parser.add_argument("game", help="name of the game")
    load_mode = add_command("load", _load, store, data).add_mutually_exclusive_group()
    load_mode.add_argument(
        "--replace", action="store_true", help="replace stored imports"
    )
    load_mode.add_argument(
        "--instalments", type=int, default=1, help="number of separate commits"
    )
    add_command("compact", _compact, store)
    add_command("sql", _sql, store, output).add_argument("query")
    stream_commands = add_command("stream", _stream).add_subparsers(
        dest="job", required=True
    )
    for name, (service_cls, _) in _STREAMING_SERVICES.items():
        options = [feed, store, every, *extra_options.get(name, [])]
        stream_commands.add_parser(
            name, parents=options, help=_get_doc_summary(service_cls)
        )
    add_command("jobs", None)
    add_command("run", _run, data, output).add_argument(
        "job", choices=sorted(discover_jobs()), metavar="job"
    )
    return parser


def _build_option_parser(
    flag: str, help_text: str, required: bool = True
) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(flag, required=required, help=help_text)
    return parser


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=False)
    else:
        df.write.parquet(output_path)
