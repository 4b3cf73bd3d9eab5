"""Queries that run the detection rules in batch and return the resulting alert store contents."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from wardlog.jobs import detection, incidents, ingest
from wardlog.plans.common import (
    INCIDENT_FIELDS,
    union_by_kind,
    create_empty_store,
    load_probe_results,
    create_store_with_alerts,
    read_stored_alerts,
    read_stored_ssh_alerts,
    read_stored_usb_alerts,
    load_syslog_events,
    load_windows_events,
)
from wardlog.rules.alerts import OUTAGE, SUDO
from wardlog.sources.feeds import (
    INCIDENT_UPDATES,
    PROBES,
    RAW_BEATS,
    RAW_SYSLOG,
    SEARCH_RESPONSES,
)
from wardlog.storage.table import Table

DEFAULT_TICK = datetime(2025, 1, 2, 0, 5, tzinfo=UTC)


def sudo_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sudo audit trail: one alert per invocation, including lines that fail to parse."""
    store = create_empty_store(spark)
    ingest.audit_sudo(RAW_SYSLOG.table(spark, data_dir), store)
    alert_columns = (
        col("source_id").alias("line_id"),
        "alert_id",
        "kind",
        "ts",
        "host",
    )
    command_columns = ("user_name", "tty", "pwd", "sudo_user", "command")
    return store.alerts.log(SUDO).select(
        *alert_columns, *command_columns, "message", "parse_failed"
    )


def ssh_burst_run(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Return the SSH burst alerts from one scheduled run."""
    store = create_empty_store(spark)
    detection.run_ssh_rule(load_syslog_events(spark, data_dir), store, tick)
    return read_stored_ssh_alerts(store)


def ssh_burst_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SSH burst alerts from replaying every five-minute run over the full history."""
    store = create_empty_store(spark)
    detection.run_ssh_rule(load_syslog_events(spark, data_dir), store)
    return read_stored_ssh_alerts(store)


def usb_alert_run(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Return the USB alerts from one scheduled run."""
    store = create_empty_store(spark)
    detection.run_usb_rule(load_windows_events(spark, data_dir), store, tick)
    return read_stored_usb_alerts(store)


def usb_alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USB alerts from replaying every one-minute run over the full history."""
    store = create_empty_store(spark)
    detection.run_usb_rule(load_windows_events(spark, data_dir), store)
    return read_stored_usb_alerts(store)


def availability_run(
    spark: SparkSession, data_dir: str, tick: datetime = DEFAULT_TICK
) -> DataFrame:
    """Run the availability rule for one tick and return all incidents with the action taken on each."""
    store = create_store_with_alerts(spark, data_dir)
    changes = incidents.run_availability_rule(
        load_probe_results(spark, data_dir), store, tick
    )
    action = when(col("resolved"), "resolved").otherwise("opened").alias("action")
    return (
        store.alerts.current(OUTAGE)
        .join(changes.select("alert_id", action), "alert_id", "left")
        .select(_stored_incident_id(), *INCIDENT_FIELDS, "version", "action")
        .fillna({"action": "none"})
    )


def outage_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full probe backlog to the stored incidents and return all incidents."""
    store = create_store_with_alerts(spark, data_dir)
    incidents.apply_pending_probes(load_probe_results(spark, data_dir), store)
    return store.alerts.current(OUTAGE).select(
        _stored_incident_id(), *INCIDENT_FIELDS, "version"
    )


def _stored_incident_id() -> Column:
    """Return the id of a preloaded incident, or null for a new one, whose ``source_id`` is its probe."""
    return when(isnull("source_id"), col("alert_id")).alias("stored_id")


def outage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every outage in the probe history to an empty alert store and return the incidents."""
    store = create_empty_store(spark)
    detection.record_outage_history(load_probe_results(spark, data_dir), store)
    return store.alerts.current(OUTAGE).select(
        col("source_id").alias("probe_id"), *INCIDENT_FIELDS
    )


def incident_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending partial updates and return all incidents with their update counts."""
    store = create_store_with_alerts(spark, data_dir)
    update_counts = incidents.merge_updates(
        INCIDENT_UPDATES.table(spark, data_dir), store
    )
    return (
        store.alerts.current(OUTAGE)
        .join(update_counts, "alert_id", "left")
        .select("alert_id", "version", *INCIDENT_FIELDS, "update_count")
        .fillna({"update_count": 0})
    )


def alerts_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SSH and USB alerts derived from saved search responses."""
    store = create_empty_store(spark)
    detection.raise_alerts_from_responses(
        SEARCH_RESPONSES.table(spark, data_dir), store
    )
    source_columns = (
        col("source_id").alias("response_id"),
        col("source_pos").alias("host_pos"),
    )
    return store.alerts.log().select(
        *source_columns, "kind", "ts", "host", "event_count", "message"
    )


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source events and probes archived as evidence for each SSH, USB and outage alert."""
    store = create_empty_store(spark)
    events = load_syslog_events(spark, data_dir)
    if "origin" not in events.columns:
        events = events.withColumn("origin", lit(ingest.SOURCE_IMPORT))
    beats = load_windows_events(spark, data_dir).withColumnRenamed(
        "entry_id", "beat_id"
    )
    detection.archive_alert_evidence(
        events, beats, load_probe_results(spark, data_dir), store
    )

    def read_evidence(
        table: Table, id_column: str, detail: Column, *extra_columns: str
    ) -> DataFrame:
        source_columns = [
            col(id_column).alias("source_id"),
            col("ts").alias("source_ts"),
            detail.alias("detail"),
        ]
        return table.read().select(
            "alert_id", "alert_ts", "host", *extra_columns, *source_columns
        )

    return union_by_kind(
        ssh=read_evidence(store.ssh_evidence, "line_id", col("rhost")),
        usb=read_evidence(store.usb_evidence, "beat_id", col("device_id")),
        outage=read_evidence(
            store.outage_evidence,
            "probe_id",
            when(col("is_up"), "up").otherwise("down"),
            "port",
        ),
    ).select(
        "alert_id",
        "kind",
        "alert_ts",
        "host",
        "port",
        "source_id",
        "source_ts",
        "detail",
    )


def full_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three raw feeds, replay every rule and return the stored alerts."""
    store = create_empty_store(spark)
    feeds = (feed.table(spark, data_dir) for feed in (RAW_SYSLOG, RAW_BEATS, PROBES))
    detection.detect_all(*feeds, store)
    return read_stored_alerts(store)
