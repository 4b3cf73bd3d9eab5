"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

from wardlog.functions.clock import seconds_between, utc_date
from wardlog.functions.text import is_non_empty
from wardlog.parsing.windows import is_event_log
from wardlog.rules.intrusion import is_remote_failure

# 2^14 registers: a standard error of 0.8%, in at most 16 KiB.
_HLL_PRECISION = 14

# The frequent-items sketch has a maximum error of 3.5 / 8,192 of the row count, which is below 0.05%.
_MAX_TRACKED_ADDRESSES = 6_000
_TASKS_PER_MERGE = 256

# Quantiles have a relative rank error of at most 1 / 10,000.
_QUANTILE_ACCURACY = 10_000


def remote_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of remote addresses per host and full ``day``.

    The line count serves as ``version``, so a day recomputed with late-arriving lines supersedes the earlier row.
    """
    return (
        events.where(is_non_empty("rhost"))
        .groupBy("host", utc_date("ts").alias("day"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("rhost", _HLL_PRECISION).alias("sketch"),
        )
        .withColumn("version", col("line_count"))
    )


def estimate_daily_distinct_remotes(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct remote addresses (``remote_estimate``) across all hosts per ``event_date``."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("remote_estimate")
    return sketches.groupBy(col("day").alias("event_date")).agg(estimate)


def distinct_remotes(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct remote addresses per (host, day), per host, per day and overall."""
    grain = get(lit(["host_day", "host", "day", "total"]), grouping_id().cast("int"))
    merged = sketches.cube("host", "day").agg(
        grain.alias("grain"),
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("remote_estimate"),
    )
    period = col("day").cast("string").alias("period")
    return merged.select(
        "grain", "host", period, "line_count", "remote_estimate"
    ).fillna("*")


def find_heavy_hitters(events: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find addresses whose estimated share of all failures is at least ``min_share``.

    The error is within 0.05% of total failures, so the default finds every address with at least 0.5% and
    none below 0.4%. Each task builds one sketch. Sketches are merged per group of tasks and the group
    estimates are then summed, so no single task has to merge every sketch.
    """
    failures = events.where(is_remote_failure())
    top_k = expr(
        f"approx_top_k(rhost, {_MAX_TRACKED_ADDRESSES}, {_MAX_TRACKED_ADDRESSES})"
    )
    return (
        failures.select(
            "rhost", floor(spark_partition_id() / _TASKS_PER_MERGE).alias("tasks")
        )
        .groupBy("tasks")
        .agg(top_k.alias("tracked"))
        .select(inline("tracked").alias("rhost", "estimate"))
        .groupBy("rhost")
        .agg(F.sum("estimate").alias("failure_estimate"))
        .withColumn("total_failures", failures.select(count("*")).scalar())
        .where(col("failure_estimate") >= min_share * col("total_failures"))
    )


def compute_delivery_lag(events: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 delivery lag of Windows events per channel, in seconds."""
    lag = seconds_between("ts", "collected_at")
    probabilities = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    quantiles = percentile_approx(lag, list(probabilities.values()), _QUANTILE_ACCURACY)
    return (
        events.where(is_event_log() & isnotnull("log_name"))
        .groupBy("log_name")
        .agg(
            count("*").alias("event_count"),
            count_if(lag > 60).alias("over_minute"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )
