"""SSH burst rule: detect hosts with many events from remote addresses within ten minutes.

The query plan has a single scan and no joins. Events are pre-aggregated into *buckets* before the
shuffle: one per tick, host and remote address, plus one with a null address for the host's total.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from wardlog.functions.clock import MINUTE, ceil_time
from wardlog.operators.ranking import top_n_per_key
from wardlog.parsing.sshd import is_failure
from wardlog.rules.alerts import SSH, build_tick_alert_id
from wardlog.rules.schedule import Schedule

SCHEDULE = Schedule(period=5 * MINUTE, lookback=10 * MINUTE)


@dataclass(frozen=True)
class BurstRule:
    """Configuration for the SSH burst rule.

    Attributes:
        limit: Minimum event count that triggers an alert.
        max_hosts: Only the top N hosts by line count in each window can alert; ``None`` means no limit.
        max_remotes: Number of top remote addresses per host to count and list in the alert.
        failures_only: Count failures only. By default, accepted logins and closed connections
            are also counted, even though the alert message refers to failures.
    """

    limit: int = 10
    max_hosts: int | None = 500
    max_remotes: int = 100
    failures_only: bool = False


DEPLOYED_RULE = BurstRule()


def explode_into_buckets(events: DataFrame) -> DataFrame:
    """Emit each event with a null ``rhost`` for the host total, and again with its own ``rhost`` if set."""
    buckets = array_distinct(array(lit(None), "rhost"))
    return events.withColumn("rhost", explode(buckets))


def bucket_aggregates() -> list[Column]:
    """Return the per-bucket aggregate expressions: ``lines`` and ``failures``."""
    return [count("*").alias("lines"), count_if(is_failure()).alias("failures")]


def count_buckets(events: DataFrame, tick: datetime | None = None) -> DataFrame:
    """Compute bucket counts for one tick, or for all ticks if ``tick`` is ``None``.

    A replay of all ticks pre-aggregates into five-minute intervals, so that counts rather than raw
    events are exploded into buckets and windows.
    """
    keys = ["host", "rhost"]
    if tick is not None:
        return SCHEDULE.aggregate(
            explode_into_buckets(events), keys, bucket_aggregates(), tick
        )
    interval_counts = events.groupBy(
        ceil_time("ts", SCHEDULE.period).alias("ts"), *keys
    ).agg(*bucket_aggregates())
    return SCHEDULE.aggregate(
        explode_into_buckets(interval_counts),
        keys,
        [F.sum(name).alias(name) for name in ("lines", "failures")],
    )


def get_top_remotes(
    buckets: DataFrame, group_keys: Sequence[str], n: int, metric: str = "lines"
) -> DataFrame:
    """Return one row per ``group_keys`` and host, with its top ``n`` remote addresses by ``metric``.

    ``connections`` lists those addresses in rank order, ``event_count`` is the sum of their counts,
    and ``host_lines`` is the host's total line count.
    """
    is_remote = isnotnull("rhost")
    order_by = [is_remote, desc(metric), "rhost"]
    candidates = buckets.where(~is_remote | (col(metric) > 0))
    connection = when(
        is_remote, struct("place", "rhost", col(metric).alias("event_count"))
    )
    connections = transform(
        sort_array(collect_list(connection)), lambda x: x.dropFields("place")
    )
    return (
        top_n_per_key(candidates, [*group_keys, "host"], order_by, n + 1, "place")
        .groupBy(*group_keys, "host")
        .agg(
            F.max(when(~is_remote, col("lines"))).alias("host_lines"),
            F.sum(connection["event_count"]).alias("event_count"),
            connections.alias("connections"),
        )
    )


def top_hosts(hosts: DataFrame, group_keys: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` hosts per group by line count across all programs, adding ``host_rank``."""
    return top_n_per_key(
        hosts, group_keys, [desc("host_lines"), "host"], n, "host_rank"
    )


def build_burst_message() -> Column:
    """Build the alert message. Consumers match it exactly, including the trailing space."""
    return concat(
        lit("Failed SSH connections in last 10 min: "), "event_count", lit(" ")
    )


def build_alerts_from_buckets(
    buckets: DataFrame, rule: BurstRule = DEPLOYED_RULE
) -> DataFrame:
    """Apply the rule to bucket counts, which must be complete for every tick they cover."""
    hosts = get_top_remotes(
        buckets, ["ts"], rule.max_remotes, "failures" if rule.failures_only else "lines"
    )
    if rule.max_hosts is not None:
        hosts = top_hosts(hosts, ["ts"], rule.max_hosts)
    return hosts.where(col("event_count") >= rule.limit).select(
        "ts",
        "host",
        "event_count",
        "connections",
        build_burst_message().alias("message"),
        build_tick_alert_id(SSH).alias("alert_id"),
    )


def build_burst_alerts(
    events: DataFrame, tick: datetime | None = None, rule: BurstRule = DEPLOYED_RULE
) -> DataFrame:
    """Build alerts from normalised syslog events for one tick, or for all ticks if ``tick`` is ``None``."""
    return build_alerts_from_buckets(count_buckets(events, tick), rule)
