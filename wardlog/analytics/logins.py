"""Analyze SSH connections, logins and lateral movement between machines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from wardlog.cluster.scratch import stage
from wardlog.functions.text import is_non_empty
from wardlog.operators.frames import union_all
from wardlog.operators.graph import earliest_arrivals, page_rank
from wardlog.operators.joins import lookup_join
from wardlog.operators.ranking import first_per_key
from wardlog.operators.timeline import (
    instant_slice,
    with_running_totals,
    sessionize,
    time_slice,
    with_previous_row,
)
from wardlog.parsing.envelope import LENIENT_ENVELOPE, deduplicate_lines, parse_envelope
from wardlog.parsing.shapes import LogPattern
from wardlog.parsing.sshd import FAILURE, SUCCESS, is_failure, is_sshd, is_success
from wardlog.rules.intrusion import detect_brute_force_logins, is_remote_login

# Anchored because a client can inject the same text through the username of a failed attempt.
_LOGIN_PATTERN = LogPattern(
    "login",
    r"\A[^:]*: (?:message repeated (\d{1,9}) times: \[ ?)?Accepted (password|publickey) for ([^ \n]+) from ",
    ("repeats", "method", "user_name"),
)


def connections(
    events: DataFrame, gap: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Sessionize sshd lines by host and PID, treating inactivity longer than ``gap`` as PID reuse."""

    def timestamped_if_non_empty(col_name: str) -> Column:
        return when(
            is_non_empty(col_name),
            struct("ts", "line_id", col(col_name).alias("value")),
        )

    aggregations = {
        "line_count": (F.sum, lit(1)),
        "rhost": (F.min, timestamped_if_non_empty("rhost")),
        "user_name": (F.min, timestamped_if_non_empty("user_name")),
        "failed_passwords": (
            F.sum,
            when(is_failure() & is_non_empty("port"), 1).otherwise(0),
        ),
        "succeeded": (F.max, is_success()),
        "failed": (F.max, is_failure()),
    }
    lines = events.where(is_sshd() & isnotnull("pid"))
    outcome = (
        when(col("succeeded"), SUCCESS).when(col("failed"), FAILURE).otherwise("none")
    )
    return sessionize(lines, ["host", "pid"], gap, aggregations).select(
        "host",
        "pid",
        "started",
        "ended",
        "line_count",
        col("rhost.value").alias("rhost"),
        col("user_name.value").alias("user_name"),
        "failed_passwords",
        outcome.alias("outcome"),
    )


def count_logins_by_method(raw: DataFrame) -> DataFrame:
    """Count public key and password logins per account.

    The rules only see password logins, and password authentication can only be disabled for accounts with none.
    A 'message repeated N times' line counts as N logins.
    """
    lines = parse_envelope(deduplicate_lines(raw, "Accepted "), LENIENT_ENVELOPE).where(
        is_sshd()
    )
    is_password_login = col("method") == "password"
    login_count = coalesce(col("repeats").cast("bigint"), lit(1))
    return (
        _LOGIN_PATTERN.extract(lines, "rest")
        .groupBy("user_name")
        .agg(
            F.sum(when(is_password_login, 0).otherwise(login_count)).alias(
                "key_logins"
            ),
            F.sum(when(is_password_login, login_count).otherwise(0)).alias(
                "password_logins"
            ),
            count_distinct(when(is_password_login, col("host"))).alias(
                "password_hosts"
            ),
            F.max(when(is_password_login, col("ts"))).alias("last_password_login"),
        )
    )


def find_new_login_sources(events: DataFrame) -> DataFrame:
    """Return each previously seen account's first login from each new address, with the preceding login."""
    account_key = ["user_name"]
    order_cols = ["ts", "line_id"]
    logins = events.where(is_remote_login() & is_non_empty("user_name")).select(
        "line_id", "ts", "host", "user_name", "rhost"
    )
    slices = [instant_slice("line_id"), time_slice()]
    with_previous = with_previous_row(
        logins, account_key, order_cols, slices, ["rhost", "ts"]
    )
    first_logins = first_per_key(with_previous, ["user_name", "rhost"], order_cols)
    numbered = with_running_totals(
        first_logins, account_key, order_cols, time_slice(), addresses=lit(1)
    )
    return numbered.where(col("addresses") > 1).select(
        *logins.columns,
        (col("addresses") - 1).alias("known_addresses"),
        col("previous.rhost").alias("previous_rhost"),
        col("previous.ts").alias("previous_ts"),
    )


def trace_lateral_movement(events: DataFrame) -> DataFrame:
    """Find the machines reachable from brute-forced logins via login chains, with the earliest arrival time.

    Machines are identified by address. ``via_line_id`` is the lowest line ID among the logins that reach
    the machine at that time, and ``is_entry`` indicates whether that login was itself brute-forced.
    """
    edge_cols = [
        col("rhost").alias("src"),
        col("sender_ip").alias("dst"),
        "ts",
        "line_id",
    ]
    entry_logins = stage(detect_brute_force_logins(events).select(edge_cols)).rows
    logins = events.where(is_success()).select(edge_cols)
    machines = logins.select(col("dst").alias("src")).distinct()
    edges = stage(lookup_join(logins, machines, ["src"], "semi"))

    reached = earliest_arrivals(
        entry_logins.select(col("dst").alias("node"), "ts"), edges
    )
    reached_sources = reached.select(col("node").alias("src"), "reached_at")
    lateral_logins = lookup_join(edges, reached_sources, ["src"]).where(
        col("ts") > col("reached_at")
    )
    arrivals = union_all(
        entry_logins.withColumn("onward", lit(False)),
        lateral_logins.withColumn("onward", lit(True)),
    )
    return first_per_key(arrivals, ["dst"], ["ts", "line_id", "onward"]).select(
        col("dst").alias("sender_ip"),
        col("ts").alias("reached_at"),
        col("line_id").alias("via_line_id"),
        col("src").alias("via_rhost"),
        (~col("onward")).alias("is_entry"),
    )


def compute_machine_pagerank(events: DataFrame) -> DataFrame:
    """Compute the PageRank of each address in the source-to-destination login graph."""
    logins = events.where(is_remote_login() & (col("rhost") != col("sender_ip")))
    edges = logins.select(
        col("rhost").alias("src"), col("sender_ip").alias("dst")
    ).distinct()
    return page_rank(edges).withColumnRenamed("node", "address")
