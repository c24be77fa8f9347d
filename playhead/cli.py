"""Command-line interface. See `python -m playhead --help`."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from playhead.domain import CATALOG_TOPIC, EVENTS_TOPIC, STORM_THRESHOLD
from playhead.functions.times import MINUTE
from playhead.jobs import JOBS
from playhead.operators.counts import lookup_view_counts
from playhead.plans.archive.backfill import backfill
from playhead.plans.archive.inspection import count_lines
from playhead.plans.archive.transfer import replay
from playhead.runtime import build_session
from playhead.sinks.messages import view_messages
from playhead.sinks.tables import RETAINED_VERSIONS, Table, publish
from playhead.sinks.topics import FolderTarget, KafkaTarget
from playhead.sources.archive import read_archive
from playhead.sources.topics import FolderSource, KafkaSource
from playhead.streaming.app import DEFAULT_NAMESPACE, PlaybackApp, current_views
from playhead.streaming.job import DEFAULT_INTERVAL
from playhead.streaming.state import ALERTS, PARTITION_LAG, TRENDING

_TIME_COLUMNS = {"event": "event_ts", "arrival": "record_ts"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playhead").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in sorted(JOBS.items()):
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    output_dir = f"{options.target}/{options.job}"
    job_kwargs = (
        {"target": output_dir} if "target" in inspect.signature(job).parameters else {}
    )
    publish(job(_session(), options.data, **job_kwargs), output_dir, "result").show()


def _run_app(options: argparse.Namespace) -> None:
    spark = _session()
    inputs = (options.events, options.catalog)
    io_options = dict(options.option)
    if servers := options.kafka:
        source = KafkaSource(
            spark, servers, *inputs, options=io_options, replayed=options.replayed
        )
        target = KafkaTarget(servers, options=io_options)
    else:
        source = FolderSource(spark, *inputs, io_options)
        target = FolderTarget(spark, options.target)
    time_settings = {"time": _TIME_COLUMNS[options.time], "lag": options.lag * MINUTE}
    app = PlaybackApp(
        source,
        target,
        options.state,
        options.namespace,
        titles_as_played=options.titles_as_played,
        strict_catalog=options.strict_catalog,
        sessions=options.sessions,
        trending=replace(TRENDING, **time_settings),
        alerts=replace(
            ALERTS,
            minimum=options.threshold,
            deduplicate=not options.count_repeats,
            **time_settings,
        ),
    )
    if options.once:
        app.catch_up()
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        # Set the event from another thread: the handler may interrupt code holding its lock.
        signal.signal(
            signum, lambda *_: threading.Thread(target=stop_event.set).start()
        )
    app.run_until(stop_event, options.interval)


def _lookup_views(options: argparse.Namespace) -> None:
    spark = _session()
    views = current_views(spark, options.state, options.namespace)
    requests = F.posexplode(F.lit(options.content)).alias("request_id", "content_id")
    view_counts = lookup_view_counts(
        spark.range(1).select(requests),
        views.filter(F.col("content_id").isin(options.content)),
    )
    for message in view_messages(view_counts.orderBy("request_id")).collect():
        print(message.value)


def _replay(options: argparse.Namespace) -> None:
    if options.kafka and not options.target:
        raise SystemExit("--kafka needs --target, where malformed lines are set aside")
    spark = _session()
    if options.target:
        records = replay(spark, options.archive, options.target, options.strict)
        if options.kafka:
            KafkaTarget(options.kafka, options=dict(options.option)).replay(records)
        counts = Table(spark, f"{options.target}/topic_counts").read()
    else:
        counts = count_lines(read_archive(spark, options.archive))
    counts.orderBy("topic").show(truncate=False)


def _backfill(options: argparse.Namespace) -> None:
    backfill(read_archive(_session(), options.archive), options.target)


def _list_expired(options: argparse.Namespace) -> None:
    for folder in Table(_session(), options.table).expired_folders(options.keep):
        print(folder)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playhead", description="Video playback analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs, "list the jobs")

    run = add_command("run", _run_job, "run a job over stored tables")
    run.add_argument("job", choices=sorted(JOBS), metavar="job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--target", required=True, help="outputs go to TARGET/<job>")

    app = add_command(
        "app", _run_app, "run the live application until it is told to stop"
    )
    io_group = app.add_mutually_exclusive_group(required=True)
    io_group.add_argument(
        "--kafka", metavar="SERVERS", help="read and write topics on this cluster"
    )
    io_group.add_argument(
        "--target", help="read folders, and keep the output topics in this one"
    )
    app.add_argument(
        "--events", default=EVENTS_TOPIC, help="topic or folder of player records"
    )
    app.add_argument(
        "--catalog", default=CATALOG_TOPIC, help="topic or folder of catalog records"
    )
    app.add_argument(
        "--state", required=True, help="shared folder for progress and state"
    )
    app.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="prefix of the output topics"
    )
    app.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between micro-batches"
    )
    app.add_argument(
        "--strict-catalog", action="store_true", help="fail on an unreadable item"
    )
    app.add_argument(
        "--sessions", action="store_true", help="also publish viewing sessions"
    )
    app.add_argument(
        "--time", choices=_TIME_COLUMNS, default="event", help="what windows go by"
    )
    app.add_argument(
        "--threshold", type=int, default=STORM_THRESHOLD, help="bufferings per alert"
    )
    app.add_argument(
        "--count-repeats", action="store_true", help="repeated bufferings count too"
    )
    app.add_argument(
        "--replayed", action="store_true", help="keep the times of a replay to Kafka"
    )
    app.add_argument(
        "--titles-as-played", action="store_true", help="name counts as of their time"
    )
    app.add_argument(
        "--lag",
        type=float,
        default=PARTITION_LAG / MINUTE,
        help="minutes by which the input may be out of arrival order",
    )
    app.add_argument(
        "--once", action="store_true", help="process the waiting input and stop"
    )

    views = add_command(
        "views", _lookup_views, "print the application's current view counts"
    )
    views.add_argument("content", nargs="+", help="content ids")
    views.add_argument("--state", required=True, help="the application's state folder")
    views.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="the application's namespace"
    )

    replay_cmd = add_command(
        "replay", _replay, "load an archive of JSON-lines files into its topics"
    )
    replay_cmd.add_argument("archive")
    replay_cmd.add_argument(
        "--target", help="where to publish; without it records are only counted"
    )
    replay_cmd.add_argument(
        "--kafka", metavar="SERVERS", help="also send the records to this cluster"
    )
    replay_cmd.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )

    for command_parser in (app, replay_cmd):
        command_parser.add_argument(
            "--option",
            action="append",
            default=[],
            type=_parse_key_value,
            metavar="NAME=VALUE",
            help="an option of the Kafka connector or the file stream; may be repeated",
        )

    backfill_cmd = add_command(
        "backfill", _backfill, "rebuild all outputs from an archive"
    )
    backfill_cmd.add_argument("archive")
    backfill_cmd.add_argument(
        "--target", required=True, help="folder of the output tables"
    )

    expired = add_command(
        "expired", _list_expired, "list the folders that a table no longer needs"
    )
    expired.add_argument("table")
    expired.add_argument(
        "--keep", type=int, default=RETAINED_VERSIONS, help="versions kept readable"
    )
    return parser
