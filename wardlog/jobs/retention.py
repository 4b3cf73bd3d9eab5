"""Retention for the syslog store: roll up expired events into hourly counts.

Each summary is published together with the list of data files it covers. Every file is therefore
counted exactly once, even if a run is interrupted or late data arrives in an expired partition.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    substring_index,
    zeroifnull,
)

from wardlog.analytics import senders, sketches
from wardlog.cluster import scratch
from wardlog.cluster.concurrency import run_concurrently
from wardlog.functions.clock import HOUR, floor_time, utc_date
from wardlog.jobs.ingest import import_events
from wardlog.operators.frames import empty_frame, union_all
from wardlog.operators.joins import lookup_join
from wardlog.parsing.sshd import is_failure
from wardlog.rules import intrusion
from wardlog.storage.store import SYSLOG_FOLDER, Store

_COUNTS_SCHEMA = "hour_start TIMESTAMP, host STRING, line_count BIGINT, failures BIGINT"
_FILES_SCHEMA = "event_date DATE, file_name STRING"
_FILE_KEY = ["event_date", "file_name"]


def summarize_activity(raw: DataFrame, store: Store) -> None:
    """Store the aggregates retained after expiry: address sketches, attack sessions and ``raw``'s sender status.

    Sessions are matched on address and end time, so one truncated by expiry is not stored twice.
    """
    events = store.syslog.read()
    new_sessions = intrusion.attack_sessions(events).join(
        store.attack_sessions.read(), ["rhost", "ended"], "anti"
    )
    (next_version,) = (
        store.sender_status.current().select(zeroifnull(F.max("version") + 1)).first()
    )
    run_concurrently(
        store.spark,
        lambda: store.remote_sketches.upsert(sketches.remote_sketches(events)),
        lambda: store.attack_sessions.append_new(new_sessions),
        lambda: store.sender_status.upsert(
            senders.build_sender_status(
                senders.get_first_and_last_lines(raw), next_version
            )
        ),
    )


def summarize_expired(store: Store, cutoff: date) -> list[str]:
    """Summarise the partitions before ``cutoff`` and return their folders, relative to the store root.

    The returned folders are safe to delete, but deletion is left to the store's owner.
    """
    expired_dates = [day for day in store.syslog.periods() if day < cutoff]
    events = _filter_unsummarized(store.syslog.read(expired_dates), store)
    if not events.isEmpty():
        with store.hourly_summaries.writing() as folder:
            run_concurrently(
                store.spark,
                lambda: _compute_hourly_counts(events).write.parquet(
                    f"{folder}/counts"
                ),
                lambda: events.select(_FILE_KEY)
                .distinct()
                .write.parquet(f"{folder}/files"),
            )
    return [
        f"{SYSLOG_FOLDER}/{store.syslog.partition_name(day)}" for day in expired_dates
    ]


def build_store_with_retention(
    df: DataFrame,
    cutoff: date,
    load: Callable[[DataFrame, Store], None] = import_events,
) -> Store:
    """Populate a scratch store using ``load``, then summarise and delete its partitions before ``cutoff``."""
    scratch_dir = scratch.create_scratch_dir(df.sparkSession, "aged-store")
    store = Store(df.sparkSession, scratch_dir.path)
    load(df, store)
    for expired_folder in summarize_expired(store, cutoff):
        scratch_dir.remove(expired_folder)
    return store


def hourly_volume(store: Store) -> DataFrame:
    """Return line and failure counts per hour and host, for both the ``summary`` and ``detail`` tiers."""
    grouped_summaries = _read_summaries(store, "counts", _COUNTS_SCHEMA).groupBy(
        "hour_start", "host"
    )
    summary_counts = grouped_summaries.agg(
        *(F.sum(name).alias(name) for name in ("line_count", "failures"))
    )
    detail_counts = _compute_hourly_counts(
        _filter_unsummarized(store.syslog.read(), store)
    )
    return union_all(
        summary_counts.withColumn("tier", lit("summary")),
        detail_counts.withColumn("tier", lit("detail")),
    ).select("hour_start", "host", "tier", "line_count", "failures")


def daily_activity(store: Store) -> DataFrame:
    """Return one row per date with log lines, from the stored summaries, sketches, sessions and sender status."""

    def count_by_date(df: DataFrame, time_col: str, count_col: str) -> DataFrame:
        return df.groupBy(utc_date(time_col).alias("event_date")).agg(
            count("*").alias(count_col)
        )

    report = (
        hourly_volume(store)
        .groupBy(utc_date("hour_start").alias("event_date"))
        .agg(
            F.max("tier").alias("tier"),
            *(F.sum(name).alias(name) for name in ("line_count", "failures")),
            count_distinct("host").alias("host_count"),
        )
    )
    for counts in (
        sketches.estimate_daily_distinct_remotes(store.remote_sketches.current()),
        count_by_date(store.attack_sessions.read(), "started", "sessions"),
        count_by_date(store.sender_status.current(), "last_seen", "senders_last_heard"),
    ):
        report = report.join(counts, "event_date", "left")
    return report.fillna(0)


def get_summarized_dates(store: Store) -> set[date]:
    """Return the dates that have at least one summarised file."""
    return {
        day
        for (day,) in _read_summaries(store, "files", _FILES_SCHEMA)
        .select("event_date")
        .distinct()
        .collect()
    }


def _compute_hourly_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(floor_time("ts", HOUR).alias("hour_start"), "host").agg(
        count("*").alias("line_count"), count_if(is_failure()).alias("failures")
    )


def _filter_unsummarized(events: DataFrame, store: Store) -> DataFrame:
    file_name = substring_index(input_file_name(), "/", -1).alias("file_name")
    events_with_file = events.select(
        "ts", "host", "authentication", "event_date", file_name
    )
    if not store.hourly_summaries.latest():
        return events_with_file
    return lookup_join(
        events_with_file,
        _read_summaries(store, "files", _FILES_SCHEMA),
        _FILE_KEY,
        "anti",
    )


def _read_summaries(store: Store, table_name: str, schema: str) -> DataFrame:
    folders = [f"{folder}/{table_name}" for folder in store.hourly_summaries.complete()]
    if not folders:
        return empty_frame(store.spark, schema)
    return store.spark.read.schema(schema).parquet(*folders)
