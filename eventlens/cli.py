"""Command-line interface: ``python -m eventlens --help``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import re
import signal
from collections.abc import Callable
from contextlib import ExitStack
from datetime import UTC, datetime, timedelta
from enum import EnumType
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventlens import scratch
from eventlens.functions.times import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from eventlens.operators.sliding import SlidingWindow
from eventlens.plans import catalog
from eventlens.plans.ingestion import loading, repair
from eventlens.plans.traffic.hourly_table import HourlyTraffic
from eventlens.session import session_builder
from eventlens.sinks.batches import BatchTable
from eventlens.sinks.compaction import TARGET_BYTES, compact
from eventlens.sinks.console import print_rows
from eventlens.sources.feeds import (
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    LINE_FEEDS,
    LineFeed,
)
from eventlens.sources.locations import (
    ParquetFolder,
    Source,
    TextFolder,
    Topic,
    source_at,
)
from eventlens.streaming.job import Job

_DURATION_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
_SOURCE_HELP = "a Parquet folder, text:FOLDER, topic:FOLDER or kafka://SERVERS/TOPIC; ?limit=N bounds a micro-batch"


def duration(text: str) -> timedelta:
    """Parse a duration such as ``250ms``, ``6s``, ``15m``, ``1h`` or ``2d``."""
    if not (parts := re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)):
        raise ValueError(text)
    return int(parts[1]) * _DURATION_UNITS[parts[2]]


def size_and_slide(text: str) -> SlidingWindow:
    """Parse a sliding window spec, e.g. ``1h/5m`` for a one-hour window that slides every five minutes."""
    size, slide = text.split("/")
    return SlidingWindow(duration(size), duration(slide))


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def line_feed(name: str) -> LineFeed:
    """Look up a line feed by name, such as ``login_lines``."""
    for feed in LINE_FEEDS:
        if feed.name == name:
            return feed
    raise ValueError(name)


def words(text: str) -> tuple[str, ...]:
    """Parse a comma-separated list."""
    return tuple(text.split(","))


def topic(address: str) -> Topic:
    source = source_at(address)
    if not isinstance(source, ParquetFolder | Topic):
        raise ValueError(address)
    return TextFolder(source.path) if isinstance(source, ParquetFolder) else source


_ARG_PARSERS: dict[object, Callable[[str], object]] = {
    timedelta: duration,
    timedelta | None: duration,
    SlidingWindow: size_and_slide,
    datetime: moment,
    LineFeed: line_feed,
    tuple[str, ...]: words,
    Source: source_at,
    Source | None: source_at,
    str | None: str,
}


def main() -> None:
    args = build_parser().parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with (
        session_builder()
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate() as spark
    ):
        execute(spark, args)


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = dict(vars(args))
    with scratch.scope():
        settings.pop("command")(spark, **settings)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventlens", description="Analytics for the event feeds of an online shop."
    )
    subparsers = parser.add_subparsers(required=True)

    job_subparsers = subparsers.add_parser(
        "stream", help="Run a streaming job."
    ).add_subparsers(required=True, metavar="JOB")
    for name, function in catalog.get_streaming_jobs().items():
        job_parser = _add_command(
            job_subparsers, name, partial(_run_streaming_job, function), function
        )
        job_parser.add_argument(
            "--output", required=True, help="folder for the output tables, or 'console'"
        )
        job_parser.add_argument("--checkpoint", required=True, help="restart location")
        job_parser.add_argument(
            "--strict", action="store_true", help="fail on an invalid record"
        )
        run_mode = job_parser.add_mutually_exclusive_group()
        run_mode.add_argument(
            "--every", type=duration, help="keep running, with a micro-batch this often"
        )
        run_mode.add_argument(
            "--drain",
            action="store_true",
            help="the input is complete: close everything",
        )
        _add_options_from_signature(job_parser, function, skip=1)

    query_subparsers = subparsers.add_parser(
        "query", help="Run a query on a data folder."
    )
    query_subparsers = query_subparsers.add_subparsers(required=True, metavar="QUERY")
    for name, function in catalog.queries().items():
        query_parser = _add_command(
            query_subparsers, name, partial(_run_query, function), function
        )
        query_parser.add_argument(
            "--data", required=True, help="folder with one <name>.parquet per table"
        )
        _add_result_options(query_parser)
        _add_options_from_signature(query_parser, function, skip=2)

    load_parser = _add_command(subparsers, "load", _load)
    load_parser.add_argument(
        "--feed", nargs=2, action="append", required=True, metavar=("NAME", "SOURCE")
    )
    load_parser.add_argument("--output", required=True)
    load_parser.add_argument(
        "--delivery",
        required=True,
        help="loading under the same name again replaces the rows",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="write nothing if any line is invalid"
    )

    merge_parser = _add_command(subparsers, "merge-traffic", _merge_traffic)
    merge_parser.add_argument(
        "--source", type=source_at, required=True, help=_SOURCE_HELP
    )
    merge_parser.add_argument("--table", required=True)

    _add_command(subparsers, "repair", _repair).add_argument(
        "--output", required=True, help="the folder given to load"
    )

    compact_parser = _add_command(subparsers, "compact", _compact)
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_BYTES >> 20,
        help="the size of merged files",
    )

    publish_parser = _add_command(subparsers, "publish", _publish)
    publish_parser.add_argument(
        "--source", type=ParquetFolder, required=True, help="typed behaviour events"
    )
    publish_parser.add_argument(
        "--topic", type=topic, required=True, help="kafka://SERVERS/TOPIC, or a folder"
    )
    publish_parser.add_argument(
        "--held-back", required=True, help="new table for the rows that cannot be sent"
    )

    show_parser = _add_command(subparsers, "show", _show)
    show_parser.add_argument("table")
    show_parser.add_argument(
        "--key",
        type=words,
        help="for an upserted table: show the current row of each key",
    )
    _add_result_options(show_parser)
    return parser


def _add_command(
    subparsers, name: str, handler: Callable, doc_source: Callable | None = None
) -> argparse.ArgumentParser:
    description = inspect.getdoc(doc_source or handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(command=handler)
    return parser


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet table instead of printing it",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")


def _add_options_from_signature(
    parser: argparse.ArgumentParser, function: Callable, skip: int
) -> None:
    for parameter in list(inspect.signature(function).parameters.values())[skip:]:
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = _ARG_PARSERS.get(parameter.annotation, parameter.annotation)
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif arg_type is source_at:
            parser.add_argument(
                flag,
                type=arg_type,
                required=parameter.default is not None,
                help=_SOURCE_HELP,
            )
        else:
            choices = list(arg_type) if isinstance(arg_type, EnumType) else None
            help_text = f"default: {_format_cli_value(parameter.default)}"
            parser.add_argument(
                flag,
                type=arg_type,
                choices=choices,
                default=parameter.default,
                help=help_text,
            )


def _format_cli_value(value: object) -> str:
    """Format a value as it would be passed on the command line."""
    match value:
        case timedelta():
            unit = (
                next(
                    unit
                    for unit in reversed(_DURATION_UNITS)
                    if not value % _DURATION_UNITS[unit]
                )
                if value
                else "s"
            )
            return f"{value // _DURATION_UNITS[unit]}{unit}"
        case SlidingWindow(size, slide):
            return f"{_format_cli_value(size)}/{_format_cli_value(slide)}"
        case datetime():
            return value.isoformat()
        case LineFeed():
            return value.name
        case tuple():
            return ",".join(value)
    return str(value)


def _run_streaming_job(
    function: Callable,
    spark: SparkSession,
    output,
    checkpoint,
    strict,
    every,
    drain,
    **settings,
) -> None:
    job = Job(spark, output, checkpoint, strict, every, drain)
    with ExitStack() as stack:
        for signum in (signal.SIGINT, signal.SIGTERM):
            stack.callback(
                signal.signal, signum, signal.signal(signum, lambda *_: job.stop())
            )
        function(job, **settings)


def _run_query(
    function: Callable,
    spark: SparkSession,
    data: str,
    save: str | None,
    rows: int,
    **settings,
) -> None:
    _write_or_show(function(spark, data, **settings), save, rows)


def _load(
    spark: SparkSession, feed: list[list[str]], output: str, delivery: str, strict: bool
) -> None:
    """Load a delivery of raw lines into typed tables partitioned by date."""
    lines_by_feed = {
        line_feed(name): source_at(address).read(spark, line_feed(name).schema)
        for name, address in feed
    }
    loading.LoadedTables(spark, output).load(lines_by_feed, delivery, strict)


def _repair(spark: SparkSession, output: str) -> None:
    """Repair quarantined lines from the comma-separated feeds and replay them into the loaded tables."""
    repair.replay_quarantine(loading.LoadedTables(spark, output))


def _compact(spark: SparkSession, table: str, target_mb: int) -> None:
    """Compact the small files of a date-partitioned table."""
    print_rows(table, compact(spark, table, target_mb << 20))


def _merge_traffic(spark: SparkSession, source: Source, table: str) -> None:
    """Merge a delivery of behaviour lines into the hourly traffic table."""
    behavior_df = BEHAVIOR_LINES.events(source.read(spark, BEHAVIOR_LINES.schema))
    print(
        "merged"
        if HourlyTraffic(spark, table).merge(behavior_df, BEHAVIOR_LINES.name)
        else "already merged"
    )


def _publish(
    spark: SparkSession, source: ParquetFolder, topic: Topic, held_back: str
) -> None:
    """Replay stored behaviour events onto a topic."""
    report = loading.publish_behavior(
        source.read(spark, BEHAVIOR_EVENTS.schema), topic, held_back
    )
    print(f"published {report.published} records, held back {report.held_back} rows")


def _show(
    spark: SparkSession,
    table: str,
    key: tuple[str, ...] | None,
    save: str | None,
    rows: int,
) -> None:
    """Print or export an output table of a streaming job."""
    batch_table = BatchTable(spark, table)
    _write_or_show(batch_table.current(key) if key else batch_table.rows(), save, rows)


def _write_or_show(df: DataFrame, save: str | None, rows: int) -> None:
    if save:
        df.write.parquet(save)
    else:
        df.show(rows, truncate=False)
