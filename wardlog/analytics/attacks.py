"""Detect brute-force attacks that a per-host burst rule misses."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    size,
)

from wardlog.cluster.scratch import stage
from wardlog.functions.clock import HOUR, MINUTE, ceil_time, floor_time, utc_date
from wardlog.functions.text import is_non_empty
from wardlog.operators.graph import connected_components
from wardlog.operators.joins import lookup_join
from wardlog.operators.ranking import top_n_per_key
from wardlog.operators.similarity import find_similar_sets
from wardlog.parsing.envelope import LENIENT_ENVELOPE, deduplicate_lines, parse_envelope
from wardlog.parsing.shapes import INT, IP, LogPattern
from wardlog.rules import ssh
from wardlog.rules.intrusion import is_remote_failure
from wardlog.rules.schedule import Schedule

_LAST_HOUR_SCHEDULE = Schedule(period=5 * MINUTE, lookback=HOUR)

# The Linux packet filter logs a rule's prefix, then the packet's source and destination port.
_FIREWALL_PACKET_PATTERN = LogPattern(
    "packet",
    rf"\A(?>([^\n]*?) SRC=)((?>{IP}))(?: [^\n]*?)? DPT=({INT})",
    ("prefix", "rhost", "port"),
)
# Matches rule prefixes that indicate a denied packet.
_FIREWALL_DENY_PATTERN = r"(?i)\A[^=]*(?<![a-z])(?:drop|block|reject|deny|denied)"


def is_failed_login_attempt() -> Column:
    """Return whether an event is a failed login with both a remote address and a username."""
    return is_remote_failure() & is_non_empty("user_name")


def detect_password_sprays(events: DataFrame, min_accounts: int = 5) -> DataFrame:
    """Find addresses that try at least ``min_accounts`` accounts within a clock hour, across all hosts."""
    return (
        events.where(is_failed_login_attempt())
        .groupBy(floor_time("ts", HOUR).alias("hour_start"), "rhost")
        .agg(
            count_distinct("user_name").alias("user_count"),
            count_distinct("host").alias("host_count"),
            count("*").alias("failures"),
        )
        .where(col("user_count") >= min_accounts)
    )


def detect_distributed_attacks(events: DataFrame, min_addresses: int = 5) -> DataFrame:
    """Find one-hour sliding windows in which at least ``min_addresses`` addresses attacked an account.

    Failed logins are pre-aggregated into five-minute buckets before being expanded into their twelve windows.
    """
    bucket_counts = (
        events.where(is_failed_login_attempt())
        .groupBy(
            ceil_time("ts", _LAST_HOUR_SCHEDULE.period).alias("ts"),
            "user_name",
            "rhost",
            "host",
        )
        .count()
    )
    aggregations = [
        count_distinct("rhost").alias("remote_count"),
        count_distinct("host").alias("host_count"),
        F.sum("count").alias("failures"),
    ]
    window_counts = _LAST_HOUR_SCHEDULE.aggregate(
        bucket_counts, ["user_name"], aggregations
    )
    return window_counts.where(col("remote_count") >= min_addresses)


def detect_slow_brute_force(
    events: DataFrame, min_failures: int = 20, min_hours: int = 6
) -> DataFrame:
    """Find addresses with failed logins on one host over many hours that never reach the burst threshold."""
    keys = ["host", "rhost"]
    failures = events.where(is_remote_failure())
    persistent_sources = (
        failures.groupBy(keys)
        .agg(
            count("*").alias("failures"),
            count_distinct(floor_time("ts", HOUR)).alias("active_hours"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .where((col("failures") >= min_failures) & (col("active_hours") >= min_hours))
    )
    window_counts = ssh.SCHEDULE.aggregate(failures, keys, [count("*").alias("lines")])
    peaks = window_counts.groupBy(keys).agg(F.max("lines").alias("peak_count"))
    return persistent_sources.join(
        peaks.where(col("peak_count") < ssh.DEPLOYED_RULE.limit), keys
    ).select(*keys, "failures", "active_hours", "peak_count", "first_seen", "last_seen")


def detect_firewall_scans(
    raw: DataFrame, events: DataFrame, min_targets: int = 5
) -> DataFrame:
    """Find addresses denied by firewalls on at least ``min_targets`` (host, port) pairs on one date.

    ``host_count`` and ``port_count`` distinguish horizontal scans (one service) from vertical scans (one host).
    ``ssh_failures`` counts the address's failed logins on that date, a sign that the scan found an open port.
    """
    lines = parse_envelope(deduplicate_lines(raw, " DPT="), LENIENT_ENVELOPE)
    packets = _FIREWALL_PACKET_PATTERN.extract(
        lines.where(col("program") == "kernel"), "rest"
    )
    denied_packets = packets.where(col("prefix").rlike(_FIREWALL_DENY_PATTERN))
    group_keys = [utc_date("ts").alias("event_date"), "rhost"]
    scan_stats = denied_packets.groupBy(group_keys).agg(
        count("*").alias("packets"),
        count_distinct("host").alias("host_count"),
        count_distinct("port").alias("port_count"),
        count_distinct("host", "port").alias("targets"),
    )
    failures = (
        events.where(is_remote_failure())
        .groupBy(group_keys)
        .agg(count("*").alias("ssh_failures"))
    )
    scans = scan_stats.where(col("targets") >= min_targets)
    return scans.join(failures, ["event_date", "rhost"], "left").fillna(
        {"ssh_failures": 0}
    )


def get_attempted_usernames(events: DataFrame) -> DataFrame:
    """Return the distinct (address, username) pairs from failed login attempts."""
    return (
        events.where(is_failed_login_attempt()).select("rhost", "user_name").distinct()
    )


def cluster_attack_campaigns(
    events: DataFrame, max_addresses: int = 20, min_shared: int = 3
) -> DataFrame:
    """Cluster addresses into connected components, linking those that share at least ``min_shared`` rare usernames.

    A username is rare if at most ``max_addresses`` addresses tried it. One extra address is enough to rule
    that out, so at most ``max_addresses + 1`` are collected per username, and only rare usernames generate pairs.
    Each campaign is identified by its minimum address.
    """
    attempts = stage(get_attempted_usernames(events)).rows
    rare_usernames = (
        top_n_per_key(attempts, ["user_name"], ["rhost"], max_addresses + 1, "place")
        .groupBy("user_name")
        .agg(collect_list("rhost").alias("addresses"))
        .where(size("addresses") <= max_addresses)
    )
    edges = (
        rare_usernames.select("addresses", explode("addresses").alias("a"))
        .select("a", explode("addresses").alias("b"))
        .where(col("a") < col("b"))
        .groupBy("a", "b")
        .count()
        .where(col("count") >= min_shared)
    )
    components = connected_components(edges).rows.withColumnRenamed("node", "rhost")
    campaigns = components.groupBy("component").agg(
        F.min("rhost").alias("name"), count("*").alias("size")
    )
    members = lookup_join(components, campaigns, ["component"])
    return (
        attempts.select("rhost")
        .distinct()
        .join(members, "rhost", "left")
        .select(
            "rhost",
            coalesce("name", "rhost").alias("campaign"),
            coalesce("size", lit(1)).alias("campaign_size"),
        )
    )


def find_similar_wordlists(
    events: DataFrame, threshold: Fraction = Fraction(7, 10), min_usernames: int = 5
) -> DataFrame:
    """Find pairs of addresses that tried similar sets of usernames, which suggests they ran the same tool."""
    items = get_attempted_usernames(events).toDF("owner", "item")
    pairs = find_similar_sets(items, threshold, min_usernames)
    return pairs.toDF("rhost_a", "rhost_b", "shared_names", "similarity")
