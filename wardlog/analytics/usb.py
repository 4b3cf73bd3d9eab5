"""Device history and user attribution for USB alerts. All functions take flattened Windows events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from wardlog.analytics.windows import LOGOFF_EVENT_ID, LOGON_EVENT_ID, is_security_event
from wardlog.functions.clock import seconds_between
from wardlog.functions.text import ascii_upper
from wardlog.operators.timeline import (
    as_of_join,
    instant_slice,
    with_running_totals,
    find_state_runs,
    time_slice,
)
from wardlog.parsing.windows import is_event_log
from wardlog.rules.usb import is_usb_event

# Driver framework event IDs for device attach and detach.
ATTACH_EVENT_ID = 2003
DETACH_EVENT_ID = 2102

# Interactive Windows logon types: console, unlock, remote desktop, cached.
INTERACTIVE_LOGON_TYPES = (2, 7, 10, 11)


def _with_device(events: DataFrame) -> DataFrame:
    device_events = events.where(isnotnull("host") & isnotnull("device_id"))
    return device_events.withColumn("device", ascii_upper("device_id"))


def compute_device_first_seen(events: DataFrame) -> DataFrame:
    """Compute first and last seen times per host and device, and how many hosts saw the device earlier."""
    host_devices = (
        _with_device(events.where(is_usb_event()))
        .groupBy("host", "device")
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            count("*").alias("event_count"),
        )
    )
    new_host_counts = host_devices.groupBy("device", "first_seen").count()
    cumulative_counts = with_running_totals(
        new_host_counts,
        ["device"],
        ["first_seen"],
        time_slice("first_seen"),
        hosts=col("count"),
    )
    earlier_hosts = (col("hosts") - col("count")).alias("earlier_hosts")
    return host_devices.join(cumulative_counts, ["device", "first_seen"]).select(
        *host_devices.columns, earlier_hosts
    )


def build_device_sessions(events: DataFrame) -> DataFrame:
    """Build sessions from each device attach to the next detach, ignoring consecutive repeats of either event."""
    plug_events = _with_device(
        events.where(
            is_event_log() & col("event_id").isin(ATTACH_EVENT_ID, DETACH_EVENT_ID)
        )
    )
    slices = [instant_slice("entry_id"), time_slice()]
    state_runs = find_state_runs(
        plug_events, ["host", "device"], "entry_id", "event_id", slices
    )
    return state_runs.where(col("event_id") == ATTACH_EVENT_ID).select(
        "entry_id",
        "host",
        "device",
        col("ts").alias("attached"),
        col("until").alias("detached"),
        seconds_between("ts", "until").alias("duration_seconds"),
    )


def attribute_events_to_users(events: DataFrame) -> DataFrame:
    """Attribute each USB event to the latest interactive logon on its host, unless any user has logged off since."""
    usb_events = events.where(is_usb_event()).select("entry_id", "ts", "host")
    is_interactive = col("logon_type").isin(*INTERACTIVE_LOGON_TYPES) & isnotnull(
        "host"
    )
    session_events = events.where(
        is_security_event(LOGON_EVENT_ID, LOGOFF_EVENT_ID) & is_interactive
    )
    joined = as_of_join(
        usb_events,
        session_events,
        ["host"],
        ["entry_id", "event_id", "target_user"],
        "last",
    )
    logon = when(col("last.event_id") == LOGON_EVENT_ID, col("last"))
    return joined.select(
        *usb_events.columns,
        logon["target_user"].alias("target_user"),
        logon["ts"].alias("logon_ts")
    )
