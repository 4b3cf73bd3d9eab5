"""Tests for storage behavior under reruns, overlapping loads and interrupted jobs."""

import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.support import (
    time_at,
    list_data_files,
    make_event,
    create_events_df,
    create_df,
    rows,
    sql,
)
from wardlog import schemas
from wardlog.cluster import files, scratch
from wardlog.cluster.files import ManagedDirectory
from wardlog.jobs import detection, ingest, merge, retention
from wardlog.plans.catalog import sql_definitions
from wardlog.sources import feeds
from wardlog.storage import table
from wardlog.storage.snapshots import SnapshotStore

DAY = 86_400


def stop(*_):
    raise InterruptedError


@pytest.fixture
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def landed(spark, small):
    return [
        feed.table(spark, small)
        for feed in (feeds.RAW_SYSLOG, feeds.RAW_BEATS, feeds.PROBES)
    ]


def test_rerunning_jobs_writes_no_new_files(spark, small, landed, store):
    def run_jobs():
        detection.detect_all(*landed, store)
        detection.raise_alerts_from_responses(
            feeds.SEARCH_RESPONSES.table(spark, small), store
        )
        ingest.store_noise(feeds.RAW_SYSLOG.table(spark, small), store)
        detection.archive_alert_evidence(
            store.syslog.read(), store.beats.read(), store.probes.read(), store
        )
        return list_data_files(store.root)

    assert run_jobs() == run_jobs()
    evidence_tables = (store.ssh_evidence, store.usb_evidence, store.outage_evidence)
    evidence_alert_ids = {
        alert_id
        for evidence in evidence_tables
        for alert_id in rows(evidence.read(), "alert_id")
    }
    assert evidence_alert_ids == set(
        rows(
            store.alerts.log().where("kind <> 'sudo' AND source_pos IS NULL"),
            "alert_id",
        )
    )


def test_rerun_recovers_missing_data_after_partial_write(landed, store):
    def run_and_read():
        detection.detect_all(*landed, store)
        dfs = (store.syslog.read(), store.beats.read(), store.invalid_beats.read())
        return [rows(df) for df in (*dfs, store.alerts.log().drop("connections"))]

    expected = run_and_read()
    for file in list_data_files(store.root)[::2]:
        file.unlink()

    assert run_and_read() == expected


def test_import_deduplicates_line_ids_per_origin(spark, store):
    ingest.import_events(
        create_events_df(spark, [make_event(0), make_event(DAY)]), store, "east"
    )
    ingest.import_events(
        create_events_df(spark, [make_event(0), make_event(DAY), make_event(-DAY)]),
        store,
        "east",
    )
    ingest.import_events(create_events_df(spark, [make_event(0)]), store, "west")

    stored_keys = rows(store.syslog.read(), "origin", "line_id")
    assert stored_keys == [("east", 0), ("east", 1), ("east", 2), ("west", 0)]
    assert store.syslog.periods() == [
        time_at(offset).date() for offset in (-DAY, 0, DAY)
    ]
    assert (
        store.syslog.read([time_at(DAY).date(), time_at(9 * DAY).date()]).count() == 1
    )


def create_two_day_syslog_df(spark):
    """Return synthetic lines one minute apart, with every hour spread across all input partitions."""
    timestamp = timestamp_seconds(col("id") * 60 + int(time_at(0).timestamp()))
    lines_df = spark.range(2880).select(
        col("id").alias("line_id"), timestamp.alias("ts")
    )
    return lines_df.withColumns(
        {"sender_ip": lit("10.0.0.1"), "message": lit("x")}
    ).repartition(8)


def read_ids_by_file(df):
    return [
        pq.read_table(file.removeprefix("file:"))["line_id"].to_pylist()
        for file in sorted(df.inputFiles())
    ]


def test_ingest_writes_few_time_ordered_files(spark, store, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    lines_df = create_two_day_syslog_df(spark)

    ingest.ingest_syslog(lines_df.union(lines_df), store)

    ids_by_file = read_ids_by_file(store.syslog.read())
    assert len(ids_by_file) in (8, 9)
    assert sum(ids_by_file, []) == list(range(2880))


def test_small_batch_with_old_rows_fetches_only_matching_keys(
    spark, store, monkeypatch
):
    lines_df = create_two_day_syslog_df(spark)
    fetched_key_counts = []
    ingest.ingest_syslog(lines_df.where("line_id < 2875"), store)

    def count_and_stage(keys_df):
        fetched_key_counts.append(keys_df.count())
        return scratch.stage(keys_df)

    monkeypatch.setattr(table, "stage", count_and_stage)
    ingest.ingest_syslog(
        lines_df.where("line_id IN (3, 1500) OR line_id >= 2870"), store
    )

    assert fetched_key_counts == [7]
    assert store.syslog.read().count() == 2880


def test_compaction_replaces_small_files_atomically(spark, store, monkeypatch):
    def ingest_batch(batch_index):
        ingest.ingest_syslog(
            create_two_day_syslog_df(spark).where(f"line_id % 4 <= {batch_index}"),
            store,
        )

    for batch_index in range(3):
        ingest_batch(batch_index)
    original_rows = rows(store.syslog.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", stop)
        merge.compact_event_files(store, 600)
    assert rows(store.syslog.read()) == original_rows

    for directory in merge.compact_event_files(store, 600):
        shutil.rmtree(directory)
    ids_by_file = read_ids_by_file(store.syslog.read())
    assert (len(ids_by_file), sum(ids_by_file, [])) == (
        4,
        [n for n in range(2880) if n % 4 < 3],
    )
    assert rows(store.syslog.read()) == original_rows
    assert merge.compact_event_files(store, 600) == []

    ingest_batch(3)
    merge.compact_event_files(store)
    assert read_ids_by_file(store.syslog.read()) == [
        list(range(1440)),
        list(range(1440, 2880)),
    ]


def test_backfill_quarantines_lines_with_unparseable_dates_once(spark, store):
    # Synthetic lines; the second uses a German month abbreviation.
    messages = ["Jan  1 10:00:00 srv1 cron: x", "Okt  1 10:00:00 srv1 cron: x"]
    lines = [(n, "a.log", n, time_at(0), 0, text) for n, text in enumerate(messages)]
    archive_df = create_df(spark, schemas.ARCHIVED_LINES, lines)

    for _ in range(2):
        ingest.backfill_archive(archive_df, store)

    assert rows(store.syslog.read(), "line_id", "origin") == [
        (0, ingest.SOURCE_ARCHIVE)
    ]
    assert rows(store.undatable_lines.read(), "file_name", "line_no") == [("a.log", 1)]


def test_ingest_handles_extreme_timestamps(spark, store):
    timestamps = ["0001-01-01T00:00:00Z", "1601-01-01T00:00:00Z"]
    timestamps += ["1969-12-31T23:59:59.5Z", "9999-12-31T23:59:59Z"]
    payloads = [
        json.dumps({"@timestamp": ts, "type": "wineventlog"}) for ts in timestamps
    ]
    raw_df = create_df(
        spark,
        schemas.RAW_BEATS,
        [(n, time_at(0), text) for n, text in enumerate([*payloads, "{cut"])],
    )

    for _ in range(2):
        ingest.ingest_beats(raw_df, store)

    assert [day.isoformat() for (day,) in rows(store.beats.read(), "event_date")] == [
        ts[:10] for ts in timestamps
    ]
    assert rows(store.invalid_beats.read(), "payload") == [("{cut",)]


def test_run_without_alerts_creates_no_files(spark, store):
    detection.run_ssh_rule(
        create_events_df(spark, [make_event(1)]), store, time_at(300)
    )

    assert not Path(store.root).exists()
    assert store.alerts.current().isEmpty()


def test_interrupted_compaction_preserves_existing_alert_log(spark, store, monkeypatch):
    versions = [
        {"alert_id": "a", "version": version, "ts": time_at(0)} for version in (0, 1)
    ]
    store.alerts.append("outage", create_df(spark, schemas.ALERT_LOG, versions))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", stop)
        store.alerts.compact()
    assert rows(store.alerts.log(), "version") == [(0,), (1,)]

    for _ in range(2):
        store.alerts.compact()
        assert rows(store.alerts.log(), "kind", "version") == [("outage", 1)]


def test_retention_counts_each_line_once_despite_interruptions(
    spark, store, monkeypatch
):
    def get_line_counts_by_tier():
        return rows(retention.hourly_volume(store).groupBy("tier").sum("line_count"))

    cutoff = time_at(0).date()
    ingest.import_events(
        create_events_df(
            spark, [make_event(-2 * DAY), make_event(-1), make_event(-1), make_event(0)]
        ),
        store,
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", stop)
        retention.summarize_expired(store, cutoff)
    assert get_line_counts_by_tier() == [("detail", 4)]

    expired_paths = retention.summarize_expired(store, cutoff)
    assert get_line_counts_by_tier() == [("detail", 1), ("summary", 3)]

    shutil.rmtree(Path(store.root) / expired_paths[0])
    ingest.import_events(create_events_df(spark, [make_event(-1)]), store, "late")
    retention.summarize_expired(store, cutoff)
    assert get_line_counts_by_tier() == [("detail", 1), ("summary", 4)]


def test_store_with_retention_keeps_only_recent_partitions(spark):
    retention_store = retention.build_store_with_retention(
        create_events_df(spark, [make_event(-1), make_event(0)]), time_at(0).date()
    )

    assert retention_store.syslog.periods() == [time_at(0).date()]


def test_prune_preserves_snapshots_from_other_runs(spark, tmp_path):
    with SnapshotStore(spark, str(tmp_path)).writing() as other_run_snapshot:
        pass
    snapshots = SnapshotStore(spark, str(tmp_path))
    for _ in range(3):
        with snapshots.writing() as latest_snapshot:
            pass

    snapshots.prune(keep=1)

    assert list(snapshots.complete()) == [latest_snapshot, other_run_snapshot]


def test_managed_directory_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        ManagedDirectory(spark, str(tmp_path), "own").remove("../other")


def test_cluster_session_requires_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_cluster_session({}))


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)

    checkpoint_dir = scratch.get_checkpoint_dir(session)

    assert Path(checkpoint_dir).is_dir()
    assert scratch.get_checkpoint_dir(session) == checkpoint_dir
