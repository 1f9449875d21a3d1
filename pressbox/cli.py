"""Command-line interface. See ``python -m pressbox --help``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from pressbox.errors import PressboxError, RequestError, require_known
from pressbox.plans.loads import CANARY_FIGURE, CANARY_SEASON
from pressbox.plans.registry import discover_jobs
from pressbox.releases.canary import require_healthy, run_canary
from pressbox.releases.catalog import PARTITION_KEY
from pressbox.releases.client import ReleaseClient
from pressbox.releases.publishing import PublishedSource
from pressbox.session import build_session
from pressbox.sources.mirror import Mirror
from pressbox.sources.readers import read_raw_tables
from pressbox.sources.season_store import SeasonStore
from pressbox.sources.specs import DECLARED_TABLES, PARTITIONED_TABLES
from pressbox.workspace import materialize

Arguments = argparse.Namespace

_MODES = ("offline", "strict", "refresh", "admissible_only")
_CLIENT_SETTINGS = ("cache_dir", "report_dir", "ttl", *_MODES)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if the request is rejected or a check fails."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except PressboxError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _list_jobs(_: Arguments) -> None:
    """List the ready-made jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: Arguments) -> None:
    """Run a ready-made job."""
    require_known("job", [arguments.job], discover_jobs())
    job = discover_jobs()[arguments.job]
    store_args = [] if arguments.store is None else [arguments.store]
    if (
        store_args
        and not {"out_dir", "cache_dir"} & inspect.signature(job).parameters.keys()
    ):
        raise RequestError(f"{arguments.job} keeps no store.")
    _output_result(job(build_session(), arguments.data_dir, *store_args), arguments)


def _load_table(arguments: Arguments) -> None:
    """Load a verified table from one source's releases, or from all."""
    result = _build_client(arguments).load(
        arguments.table,
        arguments.seasons,
        source=arguments.source,
        all_seasons=arguments.all_seasons,
        columns=arguments.columns,
        version=arguments.version,
    )
    _output_result(result.rows(), arguments)
    print(f"Failed sources and fallbacks are listed in {result.report}")


def _prefetch(arguments: Arguments) -> None:
    """Copy tables and seasons into the cache."""
    partitions = _build_client(arguments).prefetch(
        arguments.source, arguments.tables, arguments.version, arguments.seasons
    )
    _output_result(
        partitions.select(*PARTITION_KEY, "outcome", "served_tag", "n_bytes"), arguments
    )


def _purge_cache(arguments: Arguments) -> None:
    """Drop one release, one source or everything from the cache."""
    _output_result(
        _build_client(arguments).purge(arguments.source, arguments.tag), arguments
    )


def _run_canary(arguments: Arguments) -> None:
    """Check sources from end to end, and fail if any check does."""
    mirror = _build_client(arguments).mirror(arguments.source)
    report = materialize(run_canary(mirror, CANARY_SEASON, CANARY_FIGURE))
    _output_result(report, arguments)
    require_healthy(report)


def _publish_release(arguments: Arguments) -> None:
    """Publish a folder's tables as an immutable release."""
    spark = build_session()
    source = PublishedSource(spark, arguments.root, arguments.source)
    tables = read_raw_tables(spark, arguments.data_dir, arguments.tables)
    source.publish(arguments.tag, arguments.version, tables)
    _output_result(source.entries(arguments.tag), arguments)


def _sync_table(arguments: Arguments) -> None:
    """Bring a stored table to a new delivery, rewriting only the seasons that changed."""
    spark = build_session()
    snapshot = read_raw_tables(spark, arguments.data_dir, [arguments.table])[
        arguments.table
    ]
    _output_result(
        SeasonStore(spark, arguments.store).sync(arguments.table, snapshot), arguments
    )


def _build_client(arguments: Arguments) -> ReleaseClient:
    options = vars(arguments)
    settings = {
        name: options[name]
        for name in _CLIENT_SETTINGS
        if options.get(name) is not None
    }
    spark = build_session()
    if arguments.publisher:
        return ReleaseClient.following(
            spark, arguments.data_dir, url=arguments.url, **settings
        )
    return ReleaseClient(Mirror.from_tables(spark, arguments.data_dir), **settings)


def _parse_days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _output_result(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output is None:
        df.show(arguments.show, truncate=False)
    else:
        df.write.parquet(arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pressbox", description="Baseball data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )

    def add_command(
        name: str, handler: Callable[[Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "data_dir", help="the folder with one <table>.parquet per table"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise print this many rows"
        )
        return subparser

    run = add_command("run", _run_job)
    run.add_argument("job")
    run.add_argument(
        "--store", help="where a job that keeps a store or a cache keeps it"
    )

    load = add_command("load", _load_table)
    prefetch = add_command("prefetch", _prefetch)
    purge = add_command("purge", _purge_cache)
    for command in (load, prefetch, purge, add_command("canary", _run_canary)):
        command.add_argument("--source", help="default: all sources")
        command.add_argument(
            "--publisher", action="store_true", help="data_dir is a publisher's"
        )
        command.add_argument(
            "--url", help="the address by which manifests know that folder"
        )
    for command in (load, prefetch, purge):
        command.add_argument("--cache-dir", required=command is not load)
    for command in (load, prefetch):
        command.add_argument("--seasons", nargs="+")
        command.add_argument("--version", help="an upstream version or a release date")
        command.add_argument(
            "--ttl", type=_parse_days, help="how many days a pointer is trusted"
        )
        command.add_argument(
            "--report-dir", help="where failures and fallbacks are listed"
        )
        for mode in _MODES:
            command.add_argument(f"--{mode.replace('_', '-')}", action="store_true")
    load.add_argument("table")
    load.add_argument("--columns", nargs="+")
    load.add_argument("--all-seasons", action="store_true")
    prefetch.add_argument("--tables", nargs="+", help="default: all tables")
    purge.add_argument("--tag", help="default: all of the source's releases")

    publish = add_command("publish", _publish_release)
    publish.add_argument("root", help="the folder of published sources")
    for name in ("--source", "--tag", "--version"):
        publish.add_argument(name, required=True)
    publish.add_argument(
        "--tables", nargs="+", choices=DECLARED_TABLES, default=[*DECLARED_TABLES]
    )

    sync = add_command("sync", _sync_table)
    sync.add_argument("table", choices=PARTITIONED_TABLES)
    sync.add_argument("store", help="the folder of stored tables")
    return parser
