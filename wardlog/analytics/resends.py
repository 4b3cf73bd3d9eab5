"""Detect duplicate datagrams received under different IDs and the false positives they cause."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, sha2, unhex, when

from wardlog.cluster.scratch import stage
from wardlog.functions.clock import MILLISECOND, shift_time
from wardlog.operators.frames import union_all
from wardlog.operators.timeline import (
    instant_slice,
    with_running_max,
    time_slice,
    with_previous_row,
)
from wardlog.parsing.envelope import deduplicate_lines
from wardlog.parsing.syslog import drop_noise, normalize
from wardlog.rules import ssh

_DATAGRAM_KEY = ["sender_ip", "digest"]
_ORDER_COLUMNS = ["ts", "line_id"]


def find_resends_and_dependent_alerts(
    raw: DataFrame, max_gap: timedelta = 100 * MILLISECOND
) -> DataFrame:
    """Return resent lines (``kind`` "resend") and SSH alerts that would not fire without them (``kind`` "alert").

    A resend repeats the same sender's message within ``max_gap`` of its previous occurrence, and references the
    first line of the chain. Alert rows have ``event_count`` and ``clean_count``, the count excluding resends.
    """
    hashed = normalize(deduplicate_lines(raw)).withColumn(
        "digest", unhex(sha2("message", 256))
    )
    lines = stage(
        hashed.select(
            *_DATAGRAM_KEY,
            *_ORDER_COLUMNS,
            "host",
            "rhost",
            "authentication",
            "noise_reason"
        )
    ).rows
    resends = stage(_find_resends(lines.where(isnotnull("digest")), max_gap)).rows

    events = drop_noise(lines)
    no_threshold_rule = replace(ssh.DEPLOYED_RULE, limit=1)
    clean_counts = ssh.build_burst_alerts(
        events.join(resends, "line_id", "anti"), rule=no_threshold_rule
    )
    false_positives = (
        ssh.build_burst_alerts(events)
        .join(
            clean_counts.select("ts", "host", col("event_count").alias("clean_count")),
            ["ts", "host"],
            "left",
        )
        .fillna({"clean_count": 0})
        .where(col("clean_count") < ssh.DEPLOYED_RULE.limit)
    )
    combined = union_all(
        resends.withColumn("kind", lit("resend")),
        false_positives.withColumn("kind", lit("alert")),
    )
    return combined.select(
        "kind",
        "ts",
        "host",
        "line_id",
        "original_line_id",
        "event_count",
        "clean_count",
    )


def _find_resends(lines: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return resent lines with their original line ID. Filters to resends first, so only those are traced back."""
    slices = [instant_slice("line_id"), time_slice()]
    is_resend = col("ts") <= shift_time("previous.ts", max_gap)
    resends = with_previous_row(
        lines.select(*_DATAGRAM_KEY, *_ORDER_COLUMNS, "host"),
        _DATAGRAM_KEY,
        _ORDER_COLUMNS,
        slices,
        _ORDER_COLUMNS,
        is_resend,
    )
    with_previous = with_previous_row(
        resends.withColumnRenamed("previous", "repeated"),
        _DATAGRAM_KEY,
        _ORDER_COLUMNS,
        slices,
        _ORDER_COLUMNS,
    )
    original = when(~col("repeated").eqNullSafe(col("previous")), col("repeated"))
    with_original = with_running_max(
        with_previous, _DATAGRAM_KEY, _ORDER_COLUMNS, time_slice(), original=original
    )
    return with_original.select(
        "ts", "host", "line_id", col("original.line_id").alias("original_line_id")
    )
