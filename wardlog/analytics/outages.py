"""Availability reports from probes and from stored incidents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from wardlog.cluster.scratch import stage
from wardlog.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    ceil_time,
    floor_time,
    to_micros,
    shift_time,
    time_sequence,
    utc_date,
)
from wardlog.operators.frames import union_all
from wardlog.operators.quantiles import compute_exact_stats
from wardlog.operators.sliding import Neighbourhood
from wardlog.operators.timeline import (
    with_running_totals,
    time_slice,
    with_previous_row,
)
from wardlog.rules.alerts import OUTAGE
from wardlog.rules.availability import (
    ENDPOINT_KEYS,
    INCIDENT_ORDER,
    open_incidents,
    build_outage_history,
    compute_state_runs,
    filter_probes_with_result,
)


def get_incident_queue(alerts: DataFrame) -> DataFrame:
    """Return each endpoint's open incident count and oldest open incident, which the next up probe resolves."""
    oldest = F.min(struct(*INCIDENT_ORDER))
    return (
        open_incidents(alerts)
        .groupBy(ENDPOINT_KEYS)
        .agg(
            count("*").alias("open_count"),
            oldest["alert_id"].alias("alert_id"),
            oldest["ts"].alias("opened"),
        )
    )


def compute_recovery_stats(alerts: DataFrame) -> DataFrame:
    """Compute the incident count and exact recovery time statistics per endpoint."""
    elapsed = unix_micros("resolved_time") - unix_micros("ts")
    incidents = alerts.where((col("kind") == OUTAGE) & isnotnull("port")).select(
        *ENDPOINT_KEYS,
        when(col("resolved") & (elapsed >= 0), elapsed).alias("duration"),
    )
    counts = incidents.groupBy(ENDPOINT_KEYS).agg(
        count("*").alias("incidents"), count("duration").alias("recovered")
    )
    duration_stats = compute_exact_stats(
        incidents,
        ENDPOINT_KEYS,
        "duration",
        {"median": 0.5, "p95": 0.95},
        to_micros(MINUTE),
    )
    seconds_cols = (
        (col(name) / to_micros(SECOND)).alias(f"{name}_seconds")
        for name in ("mean", "median", "p95", "max")
    )
    return counts.join(duration_stats, ENDPOINT_KEYS, "left").select(
        *counts.columns, *seconds_cols
    )


def compute_daily_uptime(
    probes: DataFrame, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute daily uptime and downtime per endpoint, forward-filling each probe's state for up to ``max_age``."""
    states = (
        filter_probes_with_result(probes)
        .groupBy(*ENDPOINT_KEYS, "ts")
        .agg(max_by("is_up", "probe_id").alias("up"))
    )
    lookahead = Neighbourhood(tuple(ENDPOINT_KEYS), after=max_age)
    next_probe_ts = lookahead.earliest_after(lit(True), timedelta(0))
    intervals = lookahead.add(
        states, {"until": least(next_probe_ts, shift_time("ts", max_age))}
    )

    daily_intervals = intervals.withColumn(
        "day", explode(time_sequence(floor_time("ts", DAY), "until", DAY))
    )
    duration = unix_micros(least("until", shift_time("day", DAY))) - unix_micros(
        greatest("ts", "day")
    )
    uptime = F.sum(when(col("up"), duration).otherwise(0))
    observed_time = F.sum(duration)
    return (
        daily_intervals.where(duration > 0)
        .groupBy(*ENDPOINT_KEYS, utc_date("day").alias("event_date"))
        .agg(
            (uptime / to_micros(SECOND)).alias("up_seconds"),
            ((observed_time - uptime) / to_micros(SECOND)).alias("down_seconds"),
            (uptime / observed_time).alias("availability"),
        )
    )


def detect_flapping_endpoints(
    probes: DataFrame, lookback: timedelta = 30 * MINUTE, min_changes: int = 6
) -> DataFrame:
    """Find endpoints with at least ``min_changes`` state changes in any ``lookback`` window, with the peak count."""
    changes = (
        compute_state_runs(probes)
        .where(~col("is_first"))
        .groupBy(*ENDPOINT_KEYS, "ts")
        .count()
    )
    trailing_window = Neighbourhood(tuple(ENDPOINT_KEYS), before=lookback)
    return (
        trailing_window.add(
            changes, {"recent": trailing_window.trailing_sum("count", lookback)}
        )
        .groupBy(ENDPOINT_KEYS)
        .agg(
            F.sum("count").alias("total_changes"),
            F.max("recent").alias("peak_changes"),
            F.min(struct(-col("recent"), "ts"))["ts"].alias("peak_ts"),
        )
        .where(col("peak_changes") >= min_changes)
    )


def find_coverage_gaps(probes: DataFrame) -> DataFrame:
    """Find runs of minutes with no probe result, from an endpoint's first probe to the latest probe overall.

    Gaps are bounded by minutes with results, or by sentinel rows added at both ends of the monitored period.
    Missed minutes are never materialized, so the cost does not depend on the length of a gap.
    """
    result = when(isnotnull("is_up"), struct("ts", "probe_id", "is_up"))
    aggs = [
        F.min(result)["is_up"].alias("first"),
        F.max(result)["is_up"].alias("last"),
        count("*").alias("size"),
    ]
    minutes = stage(
        probes.distinct()
        .groupBy(*ENDPOINT_KEYS, floor_time("ts", MINUTE).alias("ts"))
        .agg(*aggs)
    ).rows
    end_ts = minutes.select(shift_time(F.max("ts"), MINUTE)).scalar()
    start_sentinels = minutes.groupBy(ENDPOINT_KEYS).agg(
        shift_time(F.min("ts"), -MINUTE).alias("ts")
    )
    timeline = union_all(
        minutes, start_sentinels, start_sentinels.withColumn("ts", end_ts)
    )

    is_missed = isnull("first") & isnotnull("size")
    empty_count = when(is_missed, col("size")).otherwise(0)
    bounds = with_running_totals(
        timeline, ENDPOINT_KEYS, ["ts"], time_slice(), empty=empty_count
    ).where(~is_missed)
    gap_start = shift_time("previous.ts", MINUTE)
    by_day = [floor_time("ts", DAY)]
    gaps = with_previous_row(
        bounds,
        ENDPOINT_KEYS,
        ["ts"],
        by_day,
        ["ts", "last", "empty"],
        keep=gap_start < col("ts"),
    )
    return gaps.select(
        *ENDPOINT_KEYS,
        gap_start.alias("gap_start"),
        col("ts").alias("gap_end"),
        ((unix_micros("ts") - unix_micros(gap_start)) / to_micros(MINUTE))
        .cast("bigint")
        .alias("missed_minutes"),
        (col("empty") - col("previous.empty")).alias("empty_probes"),
        col("previous.last").alias("up_before"),
        col("first").alias("up_after"),
        isnull("first").alias("ongoing"),
    )


def build_outage_timeline(probes: DataFrame) -> DataFrame:
    """Count the endpoints and hosts that were down in each minute of the probe history.

    Each incident contributes +1 when it opens and -1 when it is resolved, regardless of its duration.
    These deltas are pre-aggregated by minute, so each window partition has at most one row per minute.
    """

    def build_delta(ts_col: str, opened: int) -> Column:
        counts = (
            lit(opened).alias("opened_count"),
            lit(1 - opened).alias("resolved_count"),
        )
        return struct(ceil_time(ts_col, MINUTE).alias("ts"), *counts)

    def sum_columns(*names: str) -> list[Column]:
        return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]

    deltas = build_outage_history(probes).select(
        "host",
        inline(
            array(build_delta("ts", opened=1), build_delta("resolved_time", opened=0))
        ),
    )
    host_minutes = (
        deltas.dropna()
        .groupBy("host", "ts")
        .agg(*sum_columns("opened_count", "resolved_count"))
    )
    net_change = col("opened_count") - col("resolved_count")
    host_open_count = F.sum(net_change).over(Window.partitionBy("host").orderBy("ts"))
    host_change = (host_open_count > 0).cast("int") - (
        host_open_count - net_change > 0
    ).cast("int")
    minutes = (
        union_all(
            host_minutes.withColumn("host_change", host_change),
            _build_minute_spine(probes),
        )
        .groupBy("ts")
        .agg(*sum_columns("opened_count", "resolved_count", "host_change"))
    )
    totals = {"endpoints_down": net_change, "hosts_down": col("host_change")}
    timeline = with_running_totals(minutes, [], ["ts"], floor_time("ts", DAY), **totals)
    return timeline.select("ts", *totals, "opened_count", "resolved_count")


def _build_minute_spine(probes: DataFrame) -> DataFrame:
    """Generate one row per whole minute from the first probe to the last, in one-day chunks."""
    bounds = probes.select(
        ceil_time(F.min("ts"), MINUTE).alias("first"),
        ceil_time(F.max("ts"), MINUTE).alias("last"),
    )
    days = bounds.withColumn("start", explode(time_sequence("first", "last", DAY)))
    end = least("last", shift_time("start", DAY - MINUTE))
    return days.select(explode(time_sequence("start", end, MINUTE)).alias("ts"))
