"""Queries that expose individual normalization steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from wardlog.parsing import sshd, windows
from wardlog.parsing.envelope import (
    DAEMON_ENVELOPE,
    ENVELOPE,
    deduplicate_lines,
    parse_envelope,
)
from wardlog.parsing.syslog import LENIENT, normalize
from wardlog.plans.common import load_windows_events
from wardlog.sources.feeds import RAW_SYSLOG

_CLASSIFICATION_COLUMNS = ("line_id", "line_class", "authentication")
_PAM_COLUMNS = ("logname", "uid", "euid", "tty", "ruser")
_CLIENT_COLUMNS = ("user_name", "rhost", "port")
_PARSE_RESULT_COLUMNS = ("log_section", "shape_failed")


def syslog_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into priority, timestamp, host, program and message body."""
    lines = deduplicate_lines(RAW_SYSLOG.table(spark, data_dir))
    return parse_envelope(lines).select("line_id", *ENVELOPE.fields, "parse_failed")


def daemon_pid_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line with the daemon envelope, which preserves full program names and process ids."""
    lines = parse_envelope(
        deduplicate_lines(RAW_SYSLOG.table(spark, data_dir)), DAEMON_ENVELOPE
    )
    return lines.select("line_id", *DAEMON_ENVELOPE.fields, "parse_failed")


def sshd_line_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sshd line with its process id, message text and matching event classes."""
    return sshd.classify_lines(RAW_SYSLOG.table(spark, data_dir))


def sshd_pam_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from sshd PAM lines for both known and unknown accounts."""
    classes = [sshd.PAM_KNOWN, sshd.PAM_UNKNOWN]
    fields = sshd.extract_class_fields(RAW_SYSLOG.table(spark, data_dir), classes)
    return fields.select(
        *_CLASSIFICATION_COLUMNS,
        *_PAM_COLUMNS,
        "rhost",
        "user_name",
        "port",
        *_PARSE_RESULT_COLUMNS
    )


def sshd_password_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from sshd lines that report failed or accepted passwords."""
    classes = [sshd.FAILED_INVALID, sshd.FAILED, sshd.ACCEPTED]
    fields = sshd.extract_class_fields(RAW_SYSLOG.table(spark, data_dir), classes)
    return fields.select(
        *_CLASSIFICATION_COLUMNS,
        *_CLIENT_COLUMNS,
        *_PAM_COLUMNS,
        *_PARSE_RESULT_COLUMNS
    )


def sshd_preauth_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from sshd lines that report unknown accounts or closed connections."""
    classes = [sshd.INVALID_REQUEST, sshd.CLOSED]
    fields = sshd.extract_class_fields(RAW_SYSLOG.table(spark, data_dir), classes)
    return fields.select(
        *_CLASSIFICATION_COLUMNS,
        *_CLIENT_COLUMNS,
        "conn_state",
        *_PAM_COLUMNS,
        *_PARSE_RESULT_COLUMNS
    )


def syslog_lenient_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each line in lenient mode, flagging noise instead of dropping it."""
    return normalize(
        deduplicate_lines(RAW_SYSLOG.table(spark, data_dir)), LENIENT
    ).select(
        "line_id",
        "host",
        "program",
        "authentication",
        "rhost",
        "user_name",
        "sudo_user",
        "command",
        "parse_failed",
        isnotnull("noise_reason").alias("is_noise"),
    )


def winlog_agent_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Windows events an agent would send with the default channels and age limit."""
    collected = windows.drop_stale_events(
        windows.select_channels(load_windows_events(spark, data_dir))
    )
    return collected.select(
        "entry_id", "ts", "collected_at", "log_name", "event_id", "host"
    )
