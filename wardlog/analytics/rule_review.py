"""Evaluate the deployed rules for missed detections, alert noise and threshold sensitivity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from wardlog.functions.clock import ceil_time, shift_time, time_sequence, utc_date
from wardlog.operators.frames import union_all
from wardlog.operators.joins import lookup_join
from wardlog.operators.timeline import sessionize
from wardlog.parsing import sshd
from wardlog.parsing.syslog import STRICT, is_sudo
from wardlog.rules import availability, ssh, usb


def find_failure_bursts(
    events: DataFrame, threshold: int = ssh.DEPLOYED_RULE.limit
) -> DataFrame:
    """Find bursts counting only failures, without top-N caps, and flag those the deployed rule reports."""
    failures = events.where(sshd.is_failure() & isnotnull("rhost"))
    bursts = (
        ssh.SCHEDULE.aggregate(failures, ["host", "rhost"], [count("*").alias("lines")])
        .groupBy("ts", "host")
        .agg(
            F.sum("lines").alias("failures"),
            count("*").alias("remote_count"),
            F.min(struct(-col("lines"), "rhost"))["rhost"].alias("top_rhost"),
        )
        .where(col("failures") >= threshold)
    )
    deployed_alerts = ssh.build_burst_alerts(events).select("ts", "host", "event_count")
    joined = bursts.join(deployed_alerts, ["ts", "host"], "left")
    return joined.select(
        *bursts.columns, isnotnull("event_count").alias("deployed_alert")
    )


def sweep_thresholds(
    events: DataFrame, thresholds: Sequence[int] = (5, 10, 20, 50, 100)
) -> DataFrame:
    """Count the alerts each threshold would have raised, both for all events and for failures only.

    The events are scanned once; each threshold is just a predicate on the totals of the ranked hosts.
    """
    group_keys = ["ts", "failures_only"]
    count_modes = explode(lit([False, True]))
    mode_count = when(col("failures_only"), col("failures")).otherwise(col("lines"))
    buckets = (
        ssh.count_buckets(events)
        .withColumn("failures_only", count_modes)
        .withColumn("counted", mode_count)
    )
    hosts = ssh.get_top_remotes(
        buckets, group_keys, ssh.DEPLOYED_RULE.max_remotes, "counted"
    )
    totals = ssh.top_hosts(hosts, group_keys, ssh.DEPLOYED_RULE.max_hosts)

    # Placeholder rows keep settings that raise no alerts in the result.
    placeholders = events.sparkSession.range(1).select(
        count_modes.alias("failures_only")
    )
    meets_threshold = col("event_count") >= col("alert_limit")
    return (
        union_all(totals.where(col("event_count") >= min(thresholds)), placeholders)
        .withColumn("alert_limit", explode(lit(list(thresholds))))
        .groupBy("alert_limit", "failures_only")
        .agg(
            count_if(meets_threshold).alias("alerts"),
            count_distinct(when(meets_threshold, col("host"))).alias("host_count"),
            F.sum(when(meets_threshold, col("event_count")).otherwise(0)).alias(
                "event_total"
            ),
        )
    )


def sessionize_burst_alerts(events: DataFrame) -> DataFrame:
    """Merge each host's SSH alerts at consecutive ticks into one session, counting each log line once."""
    period = ssh.SCHEDULE.period
    lookback = ssh.SCHEDULE.lookback
    aggregations = {
        "alerts": (F.sum, lit(1)),
        "peak_count": (F.max, col("event_count")),
    }
    sessions = sessionize(
        ssh.build_burst_alerts(events), ["host"], period, aggregations
    ).withColumnsRenamed({"started": "first_tick", "ended": "last_tick"})
    # A slot is the time bucket ending at a tick. Sessions of the same host never share a slot.
    slots = explode(
        time_sequence(shift_time("first_tick", period - lookback), "last_tick", period)
    )
    lines = events.where(isnotnull("rhost")).select(
        "host", "rhost", ceil_time("ts", period).alias("slot")
    )
    return (
        lookup_join(lines, sessions.withColumn("slot", slots), ["host", "slot"])
        .groupBy(sessions.columns)
        .agg(
            count("*").alias("line_count"),
            count_distinct("rhost").alias("remote_count"),
        )
    )


def count_failed_password_attempts(raw: DataFrame) -> DataFrame:
    """Count failed password attempts, as opposed to log lines, per date, host and address.

    A 'message repeated N times' line counts as N attempts, and PAM's duplicate line for an attempt is ignored.
    """
    failures = sshd.extract_class_fields(raw, [sshd.FAILED_INVALID, sshd.FAILED])
    repeat_count = regexp_extract("msg", r"\Amessage repeated (\d{1,9}) times: \[", 1)
    return (
        failures.where(isnotnull("rhost") & STRICT.noise_reason().isNull())
        .groupBy(utc_date("ts").alias("event_date"), "host", "rhost")
        .agg(
            count("*").alias("line_count"),
            F.sum(
                when(repeat_count == "", 1).otherwise(repeat_count.cast("bigint"))
            ).alias("attempts"),
        )
    )


def find_missed_usb_alerts(events: DataFrame) -> DataFrame:
    """Find (tick, host) pairs whose USB events a live run misses because they are ``late`` or over the ``cap``."""
    is_on_time = col("collected_at") <= ceil_time("ts", usb.SCHEDULE.period)
    aggregations = [usb.event_measure(), count_if(is_on_time).alias("visible_count")]
    counts = usb.SCHEDULE.aggregate(
        events.where(usb.is_usb_event()), ["host"], aggregations
    )
    on_time_counts = counts.where(col("visible_count") > 0).withColumn(
        "event_count", col("visible_count")
    )
    missed = counts.join(usb.alerts_from_counts(on_time_counts), ["ts", "host"], "anti")
    return missed.withColumn(
        "reason", when(col("visible_count") == 0, "late").otherwise("cap")
    )


def build_daily_alert_summary(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Count SSH alerts, sudo events and outages per date and Linux host."""
    dfs_by_kind = {
        "ssh_alerts": ssh.build_burst_alerts(events),
        "sudo_events": events.where(is_sudo()),
        "outages": availability.build_outage_history(probes),
    }
    tagged_dfs = (
        df.select("ts", "host", lit(kind).alias("kind"))
        for kind, df in dfs_by_kind.items()
    )
    return (
        union_all(*tagged_dfs)
        .groupBy(utc_date("ts").alias("event_date"), "host")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in dfs_by_kind))
        .withColumn(
            "kind_count", sum((col(kind) > 0).cast("int") for kind in dfs_by_kind)
        )
    )
