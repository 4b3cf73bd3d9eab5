"""Audit sudo commands: denials, login attribution, rare executables and correlation with outages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    struct,
    when,
)

from wardlog.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    shift_time,
)
from wardlog.functions.text import extract_executable, is_non_empty
from wardlog.operators.timeline import as_of_join
from wardlog.parsing.envelope import LENIENT_ENVELOPE, deduplicate_lines, parse_envelope
from wardlog.parsing.shapes import ANY, NAME, LogPattern
from wardlog.parsing.sshd import is_success
from wardlog.parsing.syslog import is_sudo
from wardlog.rules.availability import build_outage_history

# Extra fields, such as GROUP= or ENV=, may appear between the target user and the command.
_DENIAL_PATTERN = LogPattern(
    "denial",
    rf"\A[^:]*: +({NAME}) : ([^=;]+) ; (?:TTY=[^;]* ; )?PWD=(?>[^\n]*? ; USER=({NAME})(?= ; ))"
    rf"[^\n]*? ; COMMAND=({ANY})",
    ("user_name", "reason", "sudo_user", "command"),
)


def get_parsed_commands(events: DataFrame) -> DataFrame:
    """Return sudo events that have a user and a command, with an added ``executable`` column."""
    commands = events.where(is_sudo() & isnotnull("user_name") & isnotnull("command"))
    return commands.withColumn("executable", extract_executable("command"))


def find_denied_commands(raw: DataFrame) -> DataFrame:
    """Return the commands that sudo denied, with the ``reason``. The audit trail stores these unparsed."""
    lines = parse_envelope(
        deduplicate_lines(raw, " ; COMMAND="), LENIENT_ENVELOPE
    ).where(is_sudo())
    return _DENIAL_PATTERN.extract(lines, "rest").select(
        "line_id", "ts", "host", *_DENIAL_PATTERN.fields
    )


def attribute_commands_to_logins(
    events: DataFrame, max_age: timedelta = 12 * HOUR
) -> DataFrame:
    """Join each sudo command to the user's latest login on that host within ``max_age``, if any."""
    user_events = events.where(is_non_empty("user_name"))
    commands = user_events.where(is_sudo()).select(
        "line_id", "ts", "host", "user_name", "command"
    )
    logins = user_events.where(is_success())
    joined = as_of_join(
        commands, logins, ["host", "user_name"], ["line_id", "rhost"], "login"
    )
    login = when(col("ts") <= shift_time("login.ts", max_age), col("login"))
    return joined.select(
        *commands.columns,
        login["line_id"].alias("login_line_id"),
        login["ts"].alias("login_ts"),
        login["rhost"].alias("rhost"),
    )


def find_rare_commands(events: DataFrame, max_accounts: int = 2) -> DataFrame:
    """Find executables run by at most ``max_accounts`` accounts, with details of the first run."""
    usage = (
        get_parsed_commands(events)
        .groupBy("executable", "user_name", "host")
        .agg(
            count("*").alias("runs"),
            count_if(col("sudo_user") == "root").alias("root_runs"),
            F.min(struct("ts", "line_id", "user_name", "command")).alias("first"),
        )
    )
    return (
        usage.groupBy("executable")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("root_runs").alias("root_runs"),
            count_distinct("user_name").alias("user_count"),
            count_distinct("host").alias("host_count"),
            F.min("first")["ts"].alias("first_seen"),
            F.min("first")["user_name"].alias("first_user"),
            F.min("first")["command"].alias("first_command"),
        )
        .where(col("user_count") <= max_accounts)
    )


def find_commands_before_outages(
    events: DataFrame, probes: DataFrame, lookback: timedelta = 10 * MINUTE
) -> DataFrame:
    """Join each outage to the sudo commands run on its host during the preceding ``lookback``.

    The join key is the host and a time bucket of width ``lookback``, so each outage is compared
    with the commands in two buckets rather than the host's entire history.
    """
    time_bucket = floor_time("ts", lookback)
    outages = build_outage_history(probes).select(
        "probe_id",
        "host",
        "port",
        col("ts").alias("opened"),
        explode(array(time_bucket, shift_time(time_bucket, -lookback))).alias("cell"),
    )
    commands = events.where(is_sudo()).select(
        "line_id", "ts", "host", "user_name", "command", time_bucket.alias("cell")
    )
    return (
        commands.join(outages, ["host", "cell"])
        .where(
            (col("ts") <= col("opened")) & (col("ts") > shift_time("opened", -lookback))
        )
        .select(
            "probe_id",
            "line_id",
            "host",
            "port",
            "opened",
            "user_name",
            "command",
            seconds_between("ts", "opened").alias("lead_seconds"),
        )
    )
