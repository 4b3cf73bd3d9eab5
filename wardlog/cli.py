"""Ingest security logs, run the detection rules over them and query the results."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlog.analytics import sketches
from wardlog.cluster import scratch
from wardlog.cluster.concurrency import run_concurrently
from wardlog.cluster.session import build_session
from wardlog.jobs import detection, export, incidents, ingest, merge, retention, scoring
from wardlog.parsing.syslog import LENIENT, STRICT
from wardlog.plans import catalog
from wardlog.rules import availability, ssh, usb
from wardlog.rules.schedule import Schedule
from wardlog.sources import feeds
from wardlog.sources.feeds import Feed
from wardlog.storage.store import Store
from wardlog.storage.table import Table
from wardlog.streaming import detection as live_rules
from wardlog.streaming import ingest as live_ingest
from wardlog.streaming.arrivals import usb_arrival_stream
from wardlog.streaming.collect import collect_stream
from wardlog.streaming.stream import DrainedError, Stream

Command = Callable[[SparkSession, Namespace], None]

_INGEST_STREAMS = {
    "syslog": (feeds.RAW_SYSLOG, live_ingest.syslog_stream),
    "beats": (feeds.RAW_BEATS, live_ingest.beats_stream),
    "probes": (feeds.PROBES, live_ingest.probe_stream),
    "distinct-winlog": (feeds.WINLOG, live_ingest.distinct_winlog_stream),
    "sender-status": (feeds.RAW_SYSLOG, live_ingest.sender_status_stream),
}
_RULE_STREAMS = {
    "ssh": (feeds.SYSLOG_EVENTS, live_rules.ssh_alert_stream),
    "usb": (feeds.WINLOG, live_rules.winlog_usb_alert_stream),
    "usb-on-arrival": (feeds.WINLOG, usb_arrival_stream),
    "outages": (feeds.PROBES, live_rules.outage_stream),
    "breaches": (feeds.SYSLOG_EVENTS, live_rules.breach_alert_stream),
    "attack-sessions": (feeds.SYSLOG_EVENTS, live_rules.attack_session_stream),
}
_STORED_TABLES: dict[str, Callable[[Store], DataFrame]] = {
    "alerts": lambda store: store.alerts.current(),
    "daily-activity": retention.daily_activity,
    "hourly-volume": retention.hourly_volume,
    "distinct-remotes": lambda store: sketches.distinct_remotes(
        store.remote_sketches.current()
    ),
    "sender-status": lambda store: store.sender_status.current(),
    "attack-sessions": lambda store: store.attack_sessions.read(),
    "usb-arrivals": lambda store: store.usb_arrivals.read(),
    "ssh-evidence": lambda store: store.ssh_evidence.read(),
    "usb-evidence": lambda store: store.usb_evidence.read(),
    "outage-evidence": lambda store: store.outage_evidence.read(),
    "refused-probes": lambda store: store.refused_probes.read(),
}
_RAW_FEEDS = {
    "syslog": feeds.RAW_SYSLOG,
    "beats": feeds.RAW_BEATS,
    "probes": feeds.PROBES,
}


def _moment(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_ARGUMENTS = {
    "input": {"help": "folder of landed files"},
    "output": {"help": "new folder to write"},
    "landing": {"help": "folder in which to land the feed"},
    "content": {"choices": ("syslog", "beats")},
    "feed": {"choices": _INGEST_STREAMS},
    "rule": {"choices": _RULE_STREAMS},
    "table": {"choices": _STORED_TABLES},
    "model": {"help": "folder of a saved model"},
    "landed": {
        "nargs": "?",
        "help": "folder of landed files; default: the store's own table, read by date",
    },
    "name": {
        "choices": catalog.named_queries(),
        "metavar": "name",
        "help": "see list-queries",
    },
    "--store": {"required": True, "help": "root folder of the stores"},
    "--syslog": {"required": True, "help": "folder of landed syslog lines"},
    "--beats": {"required": True, "help": "folder of landed Windows documents"},
    "--probes": {"required": True, "help": "folder of landed probes"},
    "--data": {
        "required": True,
        "help": "folder of recorded tables, or the root of a store",
    },
    "--cutoff": {"type": _moment, "help": "ISO time up to which a model learns"},
    "--model-dir": {"help": "new folder in which to keep a model"},
    "--save": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
    "--format": {
        "choices": feeds.FORMATS,
        "default": "parquet",
        "help": "format of landed files",
    },
    "--lenient": {
        "dest": "dialect",
        "action": "store_const",
        "const": LENIENT,
        "default": STRICT,
        "help": "accept more host names and sudo lines",
    },
    "--keep-noise": {
        "action": "store_true",
        "help": "also store the lines that are dropped",
    },
    "--origin": {
        "default": ingest.SOURCE_IMPORT,
        "help": "name of the collector that numbered the lines",
    },
    "--tick": {
        "type": _moment,
        "help": "run the last tick up to this ISO time or 'now'; default: all",
    },
    "--limit": {
        "type": int,
        "default": ssh.DEPLOYED_RULE.limit,
        "help": "events that make an SSH alert",
    },
    "--failures-only": {
        "action": "store_true",
        "help": "count only failed authentications",
    },
    "--all-hosts": {
        "action": "store_true",
        "help": "let every host alert, not only a window's busiest",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first date to keep whole",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "dates to read; default: all",
    },
    "--delay": {
        "type": _seconds,
        "default": live_rules.DELAY,
        "help": "seconds to wait for late rows",
    },
    "--intrusions": {
        "action": "store_true",
        "help": "also raise breach alerts and record attack sessions",
    },
    "--rows-per-file": {
        "type": int,
        "default": merge.ROWS_PER_FILE,
        "help": "size of a merged file",
    },
    "--batch-bytes": {
        "type": int,
        "help": "about how much input makes a micro-batch; default: 64 MB a core",
    },
    "--until": {
        "choices": ("stopped", "caught-up", "ended"),
        "default": "stopped",
        "help": "keep running, stop when all landed files are read, or also close the open windows",
    },
}

_commands: list[tuple[Command, tuple[str, ...]]] = []


def register_command(*arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given arguments from ``_ARGUMENTS``."""

    def decorator(func: Command) -> Command:
        _commands.append((func, arg_names))
        return func

    return decorator


_LOAD_ARGS = ("input", "--store", "--format")
_PIPELINE_ARGS = ("--syslog", "--beats", "--probes", "--store", "--format", "--lenient")
_BURST_RULE_ARGS = ("--limit", "--failures-only", "--all-hosts")
_STREAMING_ARGS = ("--batch-bytes", "--until")


@register_command(*_LOAD_ARGS, "--lenient", "--keep-noise")
def ingest_syslog(spark: SparkSession, args: Namespace) -> None:
    """Normalize and store syslog lines, and audit sudo commands."""
    ingest.ingest_syslog(
        *_load_feed_and_store(spark, args, feeds.RAW_SYSLOG),
        args.dialect,
        args.keep_noise,
    )


@register_command(*_LOAD_ARGS)
def ingest_beats(spark: SparkSession, args: Namespace) -> None:
    """Validate and store documents from Windows agents."""
    ingest.ingest_beats(*_load_feed_and_store(spark, args, feeds.RAW_BEATS))


@register_command(*_LOAD_ARGS)
def ingest_probes(spark: SparkSession, args: Namespace) -> None:
    """Store probe results partitioned by date."""
    ingest.ingest_probes(*_load_feed_and_store(spark, args, feeds.PROBES))


@register_command(*_LOAD_ARGS, "--lenient")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill lines from rotated log files using their original event times."""
    ingest.backfill_archive(
        *_load_feed_and_store(spark, args, feeds.ARCHIVED_LINES), args.dialect
    )


@register_command(*_LOAD_ARGS, "--origin")
def import_events(spark: SparkSession, args: Namespace) -> None:
    """Import syslog events normalized by another collector."""
    ingest.import_events(
        *_load_feed_and_store(spark, args, feeds.SYSLOG_EVENTS), args.origin
    )


@register_command(*_LOAD_ARGS)
def import_alerts(spark: SparkSession, args: Namespace) -> None:
    """Import the change log of another alert store."""
    alert_log, store = _load_feed_and_store(spark, args, feeds.ALERT_LOG)
    store.alerts.compact(imported=alert_log)


@register_command(*_LOAD_ARGS)
def import_responses(spark: SparkSession, args: Namespace) -> None:
    """Raise alerts from saved search responses."""
    detection.raise_alerts_from_responses(
        *_load_feed_and_store(spark, args, feeds.SEARCH_RESPONSES)
    )


@register_command("--store", "--tick", *_BURST_RULE_ARGS)
def ssh_rule(spark: SparkSession, args: Namespace) -> None:
    """Run the SSH burst rule over the syslog store."""
    store = Store(spark, args.store)
    events, tick = _read_for_tick(store.syslog, ssh.SCHEDULE, args)
    detection.run_ssh_rule(events, store, tick, _build_burst_rule(args))


@register_command("--store", "--tick", "--all-hosts")
def usb_rule(spark: SparkSession, args: Namespace) -> None:
    """Run the USB rule over the beats store."""
    store = Store(spark, args.store)
    events, tick = _read_for_tick(store.beats, usb.SCHEDULE, args)
    detection.run_usb_rule(events, store, tick, _get_max_usb_hosts(args))


@register_command("landed", "--store", "--format", "--tick")
def availability_rule(spark: SparkSession, args: Namespace) -> None:
    """Open and resolve incidents for one tick, or apply all pending probes."""
    store = Store(spark, args.store)
    probes, tick = _read_for_tick(store.probes, availability.SCHEDULE, args)
    if args.landed:
        probes = feeds.PROBES.read(spark, args.landed, args.format)
    if tick:
        incidents.run_availability_rule(probes, store, tick)
    else:
        incidents.apply_pending_probes(probes, store)


@register_command(*_PIPELINE_ARGS, *_BURST_RULE_ARGS)
def detect(spark: SparkSession, args: Namespace) -> None:
    """Ingest all three feeds and replay the sudo, SSH, USB and availability rules."""
    raw_dfs = (
        feed.read(spark, getattr(args, name), args.format)
        for name, feed in _RAW_FEEDS.items()
    )
    detection.detect_all(
        *raw_dfs,
        Store(spark, args.store),
        args.dialect,
        _build_burst_rule(args),
        _get_max_usb_hosts(args),
    )


@register_command(
    *_PIPELINE_ARGS,
    *_BURST_RULE_ARGS,
    *_STREAMING_ARGS,
    "--delay",
    "--keep-noise",
    "--intrusions",
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Ingest all three feeds and run the same rules as detect, in streaming mode."""
    landing_dfs = (
        _read_landing_stream(spark, args, feed, getattr(args, name))
        for name, feed in _RAW_FEEDS.items()
    )
    options = _build_live_options(args, args.intrusions)
    _run_streams(
        spark,
        live_rules.all_streams(*landing_dfs, Store(spark, args.store), options),
        args,
    )


@register_command(
    *_LOAD_ARGS,
    "--lenient",
    *_BURST_RULE_ARGS,
    *_STREAMING_ARGS,
    "--delay",
    "--keep-noise",
)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest a syslog stream and monitor it for SSH bursts, breaches and attack sessions."""
    landing = _read_landing_stream(spark, args, feeds.RAW_SYSLOG, args.input)
    options = _build_live_options(args, intrusions=True)
    _run_streams(
        spark,
        live_rules.syslog_streams(landing, Store(spark, args.store), options),
        args,
    )


@register_command("content", "input", "landing", "--until")
def collect(spark: SparkSession, args: Namespace) -> None:
    """Assign IDs and timestamps to lines from plain text files, and write them to a landing directory."""
    _run_streams(
        spark,
        [collect_stream(spark, args.input, _RAW_FEEDS[args.content], args.landing)],
        args,
    )


@register_command("feed", *_LOAD_ARGS, *_STREAMING_ARGS, "--lenient", "--keep-noise")
def stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Incrementally ingest one feed, loading each new file exactly once."""
    feed, factory = _INGEST_STREAMS[args.feed]
    landing = _read_landing_stream(spark, args, feed, args.input)
    store = Store(spark, args.store)
    _run_streams(
        spark,
        [
            _build_stream(
                factory,
                landing,
                store,
                dialect=args.dialect,
                keep_noise=args.keep_noise,
            )
        ],
        args,
    )


@register_command("rule", *_LOAD_ARGS, *_BURST_RULE_ARGS, *_STREAMING_ARGS, "--delay")
def stream_rule(spark: SparkSession, args: Namespace) -> None:
    """Run one rule over a stream of structured events or probes."""
    feed, factory = _RULE_STREAMS[args.rule]
    landing = _read_landing_stream(spark, args, feed, args.input)
    store = Store(spark, args.store)
    options = {
        "delay": args.delay,
        "rule": _build_burst_rule(args),
        "max_hosts": _get_max_usb_hosts(args),
    }
    _run_streams(spark, [_build_stream(factory, landing, store, **options)], args)


@register_command(*_LOAD_ARGS)
def apply_updates(spark: SparkSession, args: Namespace) -> None:
    """Apply partial updates to stored incidents."""
    incidents.merge_updates(*_load_feed_and_store(spark, args, feeds.INCIDENT_UPDATES))


@register_command("--store")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the alert store to the current version of each alert."""
    Store(spark, args.store).alerts.compact()


@register_command("--store", "--rows-per-file")
def merge_files(spark: SparkSession, args: Namespace) -> None:
    """Compact small event files in time order, and print the directories that can then be deleted."""
    for directory in merge.compact_event_files(
        Store(spark, args.store), args.rows_per_file
    ):
        print(directory)


@register_command("--store", *_BURST_RULE_ARGS)
def keep_evidence(spark: SparkSession, args: Namespace) -> None:
    """Archive the source events of every alert in tables that do not expire."""
    store = Store(spark, args.store)
    source_dfs = (table.read() for table in (store.syslog, store.beats, store.probes))
    detection.archive_alert_evidence(
        *source_dfs, store, _build_burst_rule(args), _get_max_usb_hosts(args)
    )


@register_command(*_LOAD_ARGS)
def summarize(spark: SparkSession, args: Namespace) -> None:
    """Store address sketches, attack sessions and the status of each sender in the input."""
    retention.summarize_activity(*_load_feed_and_store(spark, args, feeds.RAW_SYSLOG))


@register_command("--store", "--before")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Aggregate expired syslog partitions by hour, and print the directories that can then be deleted."""
    for directory in retention.summarize_expired(Store(spark, args.store), args.before):
        print(f"{args.store}/{directory}")


@register_command("--store", "--dates")
def sketch_remotes(spark: SparkSession, args: Namespace) -> None:
    """Refresh the sketches of distinct remote addresses per host and day."""
    store = Store(spark, args.store)
    store.remote_sketches.upsert(
        sketches.remote_sketches(store.syslog.read(args.dates))
    )


@register_command("output", "--store")
def export_alerts(spark: SparkSession, args: Namespace) -> None:
    """Write the current alerts as JSON Lines, partitioned by kind."""
    export.export_alerts(Store(spark, args.store).alerts.current(), args.output)


@register_command("input", "output", "--format")
def route(spark: SparkSession, args: Namespace) -> None:
    """Route syslog lines to destinations based on their priority."""
    export.export_routes(
        feeds.RAW_SYSLOG.read(spark, args.input, args.format), args.output
    )


@register_command("model", "input", "output", "--format", "--lenient")
def score_addresses(spark: SparkSession, args: Namespace) -> None:
    """Score the remote addresses in syslog lines with a saved hostile-address model."""
    raw_syslog = feeds.RAW_SYSLOG.read(spark, args.input, args.format)
    scoring.score_new_addresses(raw_syslog, args.model, args.output, args.dialect)


@register_command("table", "--store", "--save")
def show(spark: SparkSession, args: Namespace) -> None:
    """Show or save one of a store's tables or summaries."""
    _save_or_show(_STORED_TABLES[args.table](Store(spark, args.store)), args)


@register_command("name", "--data", "--save", "--cutoff", "--model-dir")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over recorded tables or a store."""
    named_query = catalog.named_queries()[args.name]
    options = {
        name: value
        for name in ("cutoff", "model_dir")
        if (value := getattr(args, name))
    }
    if unsupported := options.keys() - inspect.signature(named_query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    _save_or_show(named_query(spark, args.data, **options), args)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=60)


def _load_feed_and_store(
    spark: SparkSession, args: Namespace, feed: Feed
) -> tuple[DataFrame, Store]:
    return feed.read(spark, args.input, args.format), Store(spark, args.store)


def _read_for_tick(
    table: Table, schedule: Schedule, args: Namespace
) -> tuple[DataFrame, datetime | None]:
    """Read the partitions a run needs and return them with its tick, which is None for a full replay."""
    if args.tick is None:
        return table.read(), None
    tick = schedule.last_tick(args.tick)
    return table.read(schedule.dates_at(tick)), tick


def _build_burst_rule(args: Namespace) -> ssh.BurstRule:
    max_hosts = None if args.all_hosts else ssh.DEPLOYED_RULE.max_hosts
    return ssh.BurstRule(args.limit, max_hosts, failures_only=args.failures_only)


def _get_max_usb_hosts(args: Namespace) -> int | None:
    return None if args.all_hosts else usb.MAX_HOSTS


def _build_live_options(args: Namespace, intrusions: bool) -> live_rules.LiveOptions:
    rule_settings = (_build_burst_rule(args), _get_max_usb_hosts(args))
    return live_rules.LiveOptions(
        args.delay, args.dialect, *rule_settings, args.keep_noise, intrusions
    )


def _read_landing_stream(
    spark: SparkSession, args: Namespace, feed: Feed, path: str
) -> DataFrame:
    return feed.stream(
        spark,
        path,
        args.format,
        args.batch_bytes or feeds.get_default_batch_bytes(spark),
    )


def _build_stream(
    factory: Callable[..., Stream], landing: DataFrame, store: Store, **options: object
) -> Stream:
    """Build a stream, passing only the ``options`` that ``factory`` accepts."""
    accepted_params = inspect.signature(factory).parameters
    return factory(
        landing,
        store,
        **{name: value for name, value in options.items() if name in accepted_params},
    )


def _run_streams(
    spark: SparkSession, streams: Sequence[Stream], args: Namespace
) -> None:
    if args.until == "stopped":
        active_queries = [s.start() for s in streams]
        try:
            spark.streams.awaitAnyTermination()
        finally:
            for active_query in active_queries:
                active_query.stop()
        return
    drain_actions = [s.drain for s in streams]
    try:
        run_concurrently(spark, *(s.run_available for s in streams))
    except DrainedError:
        # Drain again in case the previous drain was interrupted.
        if args.until == "ended":
            run_concurrently(spark, *drain_actions)
        raise
    if args.until == "ended":
        run_concurrently(spark, *drain_actions)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="wardlog", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list-queries", help="Describe the named queries."
    ).set_defaults(run=None)
    for func, arg_names in _commands:
        help_text = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=func)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its scratch directories."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, named_query in catalog.named_queries().items():
            print(f"{name}: {catalog.summary(named_query)}")
        return
    spark = SparkSession.getActiveSession() or build_session("wardlog")
    try:
        args.run(spark, args)
    finally:
        scratch.clear_scratch_dirs(spark)
