"""Shared alert definitions: kinds, deterministic ids and JSON serialization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, unix_micros

from wardlog.functions.clock import format_iso_timestamp
from wardlog.functions.text import stable_id

SUDO = "sudo"
SSH = "ssh"
USB = "usb"
OUTAGE = "outage"
BREACH = "breach"


def alert_id(kind: str, *key_columns: Column | str) -> Column:
    """Build a deterministic id from the alert kind and key columns, so reruns produce the same id."""
    return stable_id(lit(kind), *key_columns)


def build_tick_alert_id(kind: str) -> Column:
    """Build the id of an alert raised by a scheduled rule for ``host`` at tick ``ts``."""
    return alert_id(kind, unix_micros("ts"), "host")


def format_connections_for_export() -> Column:
    """Cast ``connections`` to the schema that JSON consumers expect."""
    return col("connections").cast("array<struct<rhost: string, count: bigint>>")


def alerts_to_json(alerts: DataFrame) -> DataFrame:
    """Serialize each alert to a single-line JSON ``document``, omitting null fields."""
    timestamp = format_iso_timestamp("ts")
    document = struct(
        timestamp.alias("@timestamp"),
        "host",
        "message",
        col("event_count").alias("count"),
        format_connections_for_export().alias("connections"),
        "port",
        "resolved",
        format_iso_timestamp("resolved_time").alias("resolved_time"),
        col("user_name").alias("user"),
        "sudo_user",
        "command",
    )
    return alerts.select(
        "alert_id",
        "kind",
        timestamp.alias("timestamp_text"),
        to_json(document).alias("document"),
    )
