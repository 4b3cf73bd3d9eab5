"""Link alerts to their source rows. Each function returns those rows with ``alert_id`` and ``alert_ts`` added."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, struct, when

from wardlog.operators.joins import lookup_join
from wardlog.operators.timeline import (
    instant_slice,
    with_running_max,
    time_slice,
    with_previous_row,
)
from wardlog.rules import availability, ssh, usb
from wardlog.rules.alerts import OUTAGE, alert_id
from wardlog.rules.availability import ENDPOINT_KEYS, PROBE_ORDER


def ssh_evidence(
    events: DataFrame, rule: ssh.BurstRule = ssh.DEPLOYED_RULE
) -> DataFrame:
    """Return one row per event and SSH alert that it contributes to."""
    alerts = ssh.build_burst_alerts(events, rule=rule).withColumnRenamed(
        "ts", "alert_ts"
    )
    alert_addresses = alerts.select(
        "alert_id", "alert_ts", "host", explode("connections.rhost").alias("rhost")
    )
    events_by_tick = events.where(isnotnull("rhost")).withColumn(
        "alert_ts", explode(ssh.SCHEDULE.ticks())
    )
    return lookup_join(events_by_tick, alert_addresses, ["alert_ts", "host", "rhost"])


def usb_evidence(events: DataFrame, max_hosts: int | None = usb.MAX_HOSTS) -> DataFrame:
    """Return the flattened Windows events that triggered a USB alert."""
    alerts = usb.usb_alerts(events, max_hosts=max_hosts).select(
        "alert_id", col("ts").alias("alert_ts"), "host"
    )
    events_by_tick = events.where(usb.is_usb_event()).withColumn(
        "alert_ts", explode(usb.SCHEDULE.ticks())
    )
    return lookup_join(events_by_tick, alerts, ["alert_ts", "host"])


def outage_evidence(probes: DataFrame) -> DataFrame:
    """Return each incident's down probes and the up probe that resolved it."""
    results = (
        availability.filter_probes_with_result(probes)
        .select(*ENDPOINT_KEYS, *PROBE_ORDER, "is_up")
        .distinct()
    )
    was_up = coalesce("previous.is_up", lit(True))
    slices = [instant_slice("probe_id"), time_slice()]
    outage_probes = with_previous_row(
        results,
        ENDPOINT_KEYS,
        PROBE_ORDER,
        slices,
        ["is_up"],
        keep=~(col("is_up") & was_up),
    )
    with_opening_probe = with_running_max(
        outage_probes,
        ENDPOINT_KEYS,
        PROBE_ORDER,
        time_slice(),
        opener=when(was_up, struct(*PROBE_ORDER)),
    )
    alert_columns = [
        alert_id(OUTAGE, "opener.probe_id").alias("alert_id"),
        col("opener.ts").alias("alert_ts"),
    ]
    return with_opening_probe.select(*results.columns, *alert_columns)
