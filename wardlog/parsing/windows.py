"""Windows events: validation of the agents' JSON documents and the agents' collection rules.

Rules and reports expect *flat* events, with ``host`` and the event data as top-level columns. Both
:func:`parse_documents` and :func:`flatten` return flat events.
"""

from collections.abc import Mapping, Sequence
from datetime import MAXYEAR, MINYEAR, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, unix_micros, when, year

from wardlog.functions.clock import shift_time, utc_date
from wardlog.functions.text import stable_id
from wardlog.operators.frames import with_columns_evaluated_once
from wardlog.parsing.documents import as_integer, as_text, members, with_document

# The channels that an agent collects, and the maximum event age per channel.
AGENT_CHANNELS = ("Application", "Security", "System")
AGENT_MAX_AGE = {"Application": timedelta(hours=72)}

_PAYLOAD_FIELDS = (
    "@timestamp",
    "type",
    "log_name",
    "event_id",
    "host",
    "record_number",
    "event_data",
    "message",
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def is_event_log() -> Column:
    """Return whether a document comes from the Windows event log rather than another agent type."""
    return col("type") == "wineventlog"


def parse_documents(raw_df: DataFrame) -> DataFrame:
    """Parse each ``payload`` into flat event columns. No row is dropped.

    ``ts`` is null if and only if the payload is invalid: it is not a complete JSON object, or lacks a
    valid ISO-8601 ``@timestamp`` with an explicit UTC offset. Any other unparseable field is set to null.
    """
    parsed_df = with_document(raw_df, "payload", _PAYLOAD_FIELDS)
    document = col("document")
    event_data = col("data")
    raw_timestamp = as_text(document["@timestamp"])
    extracted_df = with_columns_evaluated_once(
        parsed_df,
        moment=when(
            raw_timestamp.rlike(_ISO_TIMESTAMP_PATTERN),
            raw_timestamp.try_cast("timestamp"),
        ),
        machine=members(document["host"], "name"),
        data=members(
            document["event_data"],
            "target_user",
            "ip_address",
            "logon_type",
            "device_id",
        ),
    )
    return extracted_df.select(
        *raw_df.columns,
        when(year(utc_date("moment")).between(MINYEAR, MAXYEAR), col("moment")).alias(
            "ts"
        ),
        as_text(document["type"]).alias("type"),
        as_text(col("machine.name")).alias("host"),
        as_text(document["log_name"]).alias("log_name"),
        as_integer(document["event_id"], "int").alias("event_id"),
        as_integer(document["record_number"], "bigint").alias("record_number"),
        as_text(event_data["target_user"]).alias("target_user"),
        as_text(event_data["ip_address"]).alias("ip_address"),
        as_integer(event_data["logon_type"], "int").alias("logon_type"),
        as_text(event_data["device_id"]).alias("device_id"),
        as_text(document["message"]).alias("message"),
    )


def flatten(winlog_df: DataFrame) -> DataFrame:
    """Flatten nested events into top-level columns. Unused nested fields are pruned from the scan."""
    with_host_df = winlog_df.withColumn("host", col("host.name"))
    return with_host_df.select("*", "event_data.*").drop("event_data")


def select_channels(
    events_df: DataFrame, channels: Sequence[str] = AGENT_CHANNELS
) -> DataFrame:
    """Filter to events whose ``log_name`` exactly matches one of ``channels``."""
    return events_df.where(col("log_name").isin(*channels))


def drop_stale_events(
    events_df: DataFrame, max_age: Mapping[str, timedelta] = AGENT_MAX_AGE
) -> DataFrame:
    """Drop events that exceeded their channel's maximum age at collection time."""
    for channel, age in max_age.items():
        is_fresh = col("collected_at") <= shift_time("ts", age)
        events_df = events_df.where(~col("log_name").eqNullSafe(channel) | is_fresh)
    return events_df


def with_event_key(winlog_df: DataFrame) -> DataFrame:
    """Add ``event_key``, a deduplication key shared by all duplicates of an event, to nested events.

    Duplicates have the same host, channel, record number and timestamp. A row missing any of these gets its own key.
    """
    key_cols = [
        col("host.name"),
        col("log_name"),
        col("record_number"),
        unix_micros("ts"),
    ]
    has_null_key = greatest(*(key_col.isNull() for key_col in key_cols))
    return winlog_df.withColumn(
        "event_key", stable_id(*key_cols, when(has_null_key, col("entry_id")))
    )
