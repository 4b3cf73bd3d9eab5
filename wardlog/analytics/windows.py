"""Detect failed logons and missing records in Windows event logs. All functions expect flattened events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    shiftright,
    try_subtract,
    when,
)

from wardlog.functions.text import ascii_upper
from wardlog.operators.ranking import first_per_key
from wardlog.operators.timeline import with_previous_row
from wardlog.parsing.windows import is_event_log
from wardlog.rules import ssh

# Event IDs in the Security channel.
LOGON_EVENT_ID = 4624
FAILED_LOGON_EVENT_ID = 4625
LOGOFF_EVENT_ID = 4634

_RECORD_BLOCK_BITS = 20


def is_security_event(*event_ids: int) -> Column:
    """Return a predicate matching Security channel events with one of the given IDs."""
    return (
        is_event_log()
        & (col("log_name") == "Security")
        & col("event_id").isin(*event_ids)
    )


def is_failed_logon() -> Column:
    """Return a predicate matching failed logon events."""
    return is_security_event(FAILED_LOGON_EVENT_ID)


def normalize_source_address(col_name: str = "ip_address") -> Column:
    """Return the address column with empty strings and the Windows '-' placeholder replaced by null."""
    return when(~col(col_name).isin("", "-"), col(col_name))


def detect_logon_bursts(
    events: DataFrame, limit: int = ssh.DEPLOYED_RULE.limit
) -> DataFrame:
    """Find hosts with at least ``limit`` failed logons in an SSH rule window, deduplicating resent events."""
    failures = events.where(is_failed_logon() & isnotnull("host")).select(
        "host",
        "ts",
        "record_number",
        when(isnull("record_number"), col("entry_id")).alias("unnumbered"),
        "entry_id",
        normalize_source_address().alias("address"),
        ascii_upper("target_user").alias("account"),
    )
    deduplicated = first_per_key(
        failures, ["host", "ts", "record_number", "unnumbered"], ["entry_id"]
    )
    aggregates = [
        count("*").alias("failures"),
        count_distinct("address").alias("address_count"),
        count_distinct("account").alias("user_count"),
    ]
    return ssh.SCHEDULE.aggregate(deduplicated, ["host"], aggregates).where(
        col("failures") >= limit
    )


def find_record_gaps(events: DataFrame) -> DataFrame:
    """Return the ranges of missing record numbers for each host and channel."""
    channel_keys = ["host", "log_name"]
    number = col("record_number")
    prev_number = col("previous.record_number")
    records = events.select(*channel_keys, number).dropna().distinct()
    blocks = [shiftright(number, _RECORD_BLOCK_BITS)]
    order_by = ["record_number"]
    return with_previous_row(
        records, channel_keys, order_by, blocks, order_by, keep=prev_number + 1 < number
    ).select(
        *channel_keys,
        (prev_number + 1).alias("first_missing"),
        (number - 1).alias("last_missing"),
        try_subtract(number - 1, prev_number).alias("missing_count"),
    )
