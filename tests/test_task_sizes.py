"""Tests that task count scales with input size while task size stays bounded. All log lines are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, rpad, spark_partition_id

from tests.support import (
    BASE_TIME,
    time_at,
    list_data_files,
    make_event,
    create_events_df,
    create_df,
    rows,
)
from wardlog import schemas
from wardlog.jobs import detection, export, ingest, retention
from wardlog.operators import frames
from wardlog.parsing import envelope

NUM_LINES = 1200
MAX_ROWS_PER_TASK = 300


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the target task size to about 200 lines."""
    monkeypatch.setattr(frames, "TASK_BYTES", 100_000)


@pytest.fixture
def raw(spark):
    """Return raw syslog lines spanning midnight, with every tenth line duplicated."""
    message = "<38>Jan  2 00:00:00 srv1 sshd[7]: Failed password for alice from 192.0.2.1 port 4022 ssh2"
    lines = [
        (n, time_at(n - NUM_LINES // 2), "10.0.0.1", message) for n in range(NUM_LINES)
    ]
    return create_df(spark, schemas.RAW_SYSLOG, lines + lines[::10])


@pytest.fixture
def imported(spark):
    return create_events_df(
        spark, [make_event(n - NUM_LINES // 2) for n in range(NUM_LINES)]
    )


def get_max_task_rows(directory):
    """Return the maximum rows written by a single task, identified by the task and job IDs in the file name prefix."""
    rows_by_task = Counter()
    for file in list_data_files(str(directory).removeprefix("file:")):
        rows_by_task[file.name.partition(".")[0]] += pq.read_metadata(file).num_rows
    return max(rows_by_task.values())


def test_incremental_load_limits_task_size(raw, imported, store):
    ingest.import_events(imported, store)
    ingest.ingest_syslog(raw.where(col("line_id") < NUM_LINES // 2), store)
    ingest.ingest_syslog(raw, store)

    origins = (ingest.SOURCE_FEED, ingest.SOURCE_IMPORT)
    assert rows(store.syslog.read(), "line_id", "origin") == [
        (n, origin) for n in range(NUM_LINES) for origin in origins
    ]
    assert get_max_task_rows(store.syslog.path) <= MAX_ROWS_PER_TASK


def test_build_store_with_retention_limits_task_size(imported):
    retention_store = retention.build_store_with_retention(imported, BASE_TIME.date())

    assert rows(retention.hourly_volume(retention_store), "tier", "line_count") == [
        ("detail", 600),
        ("summary", 600),
    ]
    assert get_max_task_rows(retention_store.syslog.path) <= MAX_ROWS_PER_TASK


def test_detect_all_limits_task_size(spark, raw, store):
    probes_df = create_df(
        spark,
        schemas.PROBES,
        [(n, time_at(n), "srv1", 22, True) for n in range(NUM_LINES)],
    )

    detection.detect_all(raw, create_df(spark, schemas.RAW_BEATS, []), probes_df, store)

    for table in (store.syslog, store.probes):
        assert table.read().count() == NUM_LINES
        assert get_max_task_rows(table.path) <= MAX_ROWS_PER_TASK


def test_rule_replays_scale_up_shuffle_partitions(
    spark, raw, store, configure, monkeypatch
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    failed_probes = [(n, time_at(n), f"srv{n}", 22, False) for n in range(NUM_LINES)]
    task_counts, original_conf = {}, spark.conf.getAll

    def count_tasks(kind, alerts_df):
        task_counts[kind] = len(set(rows(alerts_df, spark_partition_id())))

    monkeypatch.setattr(store.alerts, "append", count_tasks)

    detection.detect_all(
        raw,
        create_df(spark, schemas.RAW_BEATS, []),
        create_df(spark, schemas.PROBES, failed_probes),
        store,
    )

    assert task_counts["ssh"] > 1 and task_counts["outage"] > 1
    assert spark.conf.getAll == original_conf


def test_ingest_uses_more_tasks_for_long_lines(raw, store):
    ingest.ingest_syslog(raw.withColumn("message", rpad("message", 1600, " ")), store)

    assert rows(store.syslog.read(), "line_id") == [(n,) for n in range(NUM_LINES)]
    assert get_max_task_rows(store.syslog.path) <= MAX_ROWS_PER_TASK / 3


def test_retention_with_activity_summary_limits_task_size(raw):
    def ingest_and_summarize(lines_df, store):
        ingest.ingest_syslog(lines_df, store)
        retention.summarize_activity(lines_df, store)

    retention_store = retention.build_store_with_retention(
        raw, BASE_TIME.date(), ingest_and_summarize
    )

    assert rows(retention.daily_activity(retention_store), "tier", "failures") == [
        ("detail", 600),
        ("summary", 600),
    ]
    assert get_max_task_rows(retention_store.syslog.path) <= MAX_ROWS_PER_TASK


@pytest.mark.parametrize("copies", [0, 500])
def test_export_routes_limits_task_size_with_and_without_skew(
    spark, raw, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr(envelope, "_FREQUENT_COPIES", 100)
    monkeypatch.setattr(envelope, "_SAMPLED_SHARE", 0.5)
    duplicates_df = raw.where("line_id = 7").crossJoin(spark.range(copies)).drop("id")

    routed_df = export.export_routes(raw.union(duplicates_df), str(tmp_path / "routes"))

    destinations = ("auth.log", "forward", "xconsole")
    assert rows(routed_df, "line_id", "destination") == [
        (n, name) for n in range(NUM_LINES) for name in destinations
    ]
    assert (
        get_max_task_rows(tmp_path / "routes") <= len(destinations) * MAX_ROWS_PER_TASK
    )
