"""Rules that correlate a remote address's activity across hosts: brute-force logins and attack sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, unix_micros, when

from wardlog.functions.clock import MINUTE, floor_time
from wardlog.functions.text import is_non_empty
from wardlog.operators.joins import null_safe_join
from wardlog.operators.sliding import Neighbourhood
from wardlog.operators.timeline import with_session_start
from wardlog.parsing.sshd import is_failure, is_success
from wardlog.rules.alerts import BREACH, alert_id

BREACH_LOOKBACK = 10 * MINUTE
BREACH_MIN_FAILURES = 10
BREACH_MESSAGE = "Password login after repeated failures from the same address."

SESSION_GAP = 10 * MINUTE


def is_remote_failure() -> Column:
    """Return whether an event is a failed authentication with a non-empty remote address."""
    return is_failure() & is_non_empty("rhost")


def is_remote_login() -> Column:
    """Return whether an event is a successful password login with a non-empty remote address."""
    return is_success() & is_non_empty("rhost")


def detect_brute_force_logins(
    events: DataFrame,
    weight_column: str | None = None,
    min_failures: int = BREACH_MIN_FAILURES,
) -> DataFrame:
    """Return logins whose address had at least ``min_failures`` failures across hosts in the last ten minutes.

    Adds ``failures``, ``first_failure`` (the earliest failure time) and ``same_account`` (failures on
    the login's account). ``weight_column`` holds the number of events each row represents.
    """
    row_weight = col(weight_column) if weight_column else lit(1)
    keys = ["rhost", "user_name", "ts"]
    attempts = (
        events.where(is_remote_failure() | is_remote_login())
        .groupBy(keys)
        .agg(
            F.sum(when(is_failure(), row_weight).otherwise(0)).alias("failed"),
            bool_or(is_success()).alias("has_login"),
        )
    )
    lookback_window = Neighbourhood(("rhost",), before=BREACH_LOOKBACK)
    same_account_failures = lookback_window.trailing_sum(
        "failed", BREACH_LOOKBACK, "user_name"
    )
    failure_stats = {
        "failures": lookback_window.trailing_sum("failed", BREACH_LOOKBACK),
        "first_failure": lookback_window.earliest_after(
            col("failed") > 0, -BREACH_LOOKBACK
        ),
        "same_account": when(isnotnull("user_name"), same_account_failures).otherwise(
            0
        ),
    }
    suspicious_logins = (
        lookback_window.add(attempts, failure_stats)
        .where(col("has_login") & (col("failures") >= min_failures))
        .select(*keys, *failure_stats)
    )
    return null_safe_join(events.where(is_remote_login()), suspicious_logins, keys)


def build_breach_alerts(
    events: DataFrame, weight_column: str | None = None
) -> DataFrame:
    """Build one alert per brute-force login; ``source_id`` is its line id and ``event_count`` its failure count."""
    return detect_brute_force_logins(events, weight_column).select(
        alert_id(BREACH, "line_id", unix_micros("ts")).alias("alert_id"),
        col("line_id").alias("source_id"),
        "ts",
        "host",
        "rhost",
        "user_name",
        col("failures").alias("event_count"),
        lit(BREACH_MESSAGE).alias("message"),
    )


def session_segment_aggregates() -> list[Column]:
    """Return the aggregates for a *segment*: a group of failures from one address on one host in one session."""
    return [
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        count("*").alias("failures"),
    ]


def merge_session_segments(segments: DataFrame) -> DataFrame:
    """Merge segments into one per session and host, with the session's ``started`` and ``ended``.

    The result can be merged again with later segments.
    """
    bucket_keys = ["rhost", "cell"]
    segments = segments.withColumn("cell", floor_time("started", SESSION_GAP))
    buckets = segments.groupBy(bucket_keys).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended")
    )
    session_bounds = with_session_start(buckets, ["rhost"], SESSION_GAP).select(
        *bucket_keys,
        col("session_start").alias("started"),
        F.max("ended")
        .over(Window.partitionBy("rhost", "session_start"))
        .alias("ended"),
    )
    return (
        segments.drop("started", "ended")
        .join(session_bounds, bucket_keys)
        .groupBy("rhost", "host", "started", "ended")
        .agg(F.sum("failures").alias("failures"))
    )


def summarize_sessions(merged_segments: DataFrame) -> DataFrame:
    """Return one row per session, with its ``failures`` and ``host_count``."""
    return merged_segments.groupBy("rhost", "started", "ended").agg(
        F.sum("failures").alias("failures"), count("host").alias("host_count")
    )


def attack_sessions(events: DataFrame) -> DataFrame:
    """Sessionize each address's failures, starting a new session after a gap of more than ten minutes."""
    failures = events.where(is_remote_failure())
    segments = failures.groupBy("rhost", "host", floor_time("ts", SESSION_GAP)).agg(
        *session_segment_aggregates()
    )
    return summarize_sessions(merge_session_segments(segments))
