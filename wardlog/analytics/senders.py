"""Health and identity reports for log senders, used to find gaps in rule coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    split,
    struct,
    unix_seconds,
    when,
)

from wardlog.cluster.scratch import stage
from wardlog.functions.clock import (
    HOUR,
    floor_time,
    seconds_between,
    shift_time,
    utc_date,
)
from wardlog.operators.frames import union_all
from wardlog.operators.graph import connected_components
from wardlog.operators.joins import lookup_join
from wardlog.operators.quantiles import compute_exact_stats
from wardlog.operators.timeline import (
    instant_slice,
    with_running_totals,
    find_state_runs,
    time_slice,
)
from wardlog.parsing.envelope import (
    YEAR_OFFSETS,
    parse_envelope,
    with_timestamp_candidates,
)
from wardlog.parsing.syslog import STRICT, Dialect, match_patterns

_SKEWS_PER_SLICE = 100_000


def get_first_and_last_lines(raw: DataFrame) -> DataFrame:
    """Return each sender's ``first_seen`` time and ``last`` line, using a streaming-compatible aggregation."""
    last_line = F.max(struct("ts", "line_id", "message"))
    return raw.groupBy("sender_ip").agg(
        F.min("ts").alias("first_seen"), last_line.alias("last")
    )


def build_sender_status(lines: DataFrame, version: int) -> DataFrame:
    """Build sender status table rows from the output of :func:`get_first_and_last_lines`."""
    fields = {
        "last_seen": "last.ts",
        "last_line_id": "last.line_id",
        "last_message": "last.message",
    }
    return lines.withColumns(
        {name: col(path) for name, path in fields.items()} | {"version": lit(version)}
    )


def find_inactivity_gaps(raw: DataFrame, threshold: timedelta = 12 * HOUR) -> DataFrame:
    """Find each sender's inactive periods longer than ``threshold``. ``ongoing`` gaps end at the latest line overall.

    Such a gap cannot fit in a time bucket of that width, so only each bucket's first and last timestamps are compared.
    """
    buckets = raw.groupBy("sender_ip", floor_time("ts", threshold)).agg(
        F.min("ts").alias("first"), F.max("ts").alias("silent_from")
    )
    resumed_ts = lead("first").over(Window.partitionBy("sender_ip").orderBy("first"))
    max_ts = raw.select(F.max("ts")).scalar()
    return (
        buckets.withColumn("resumed", resumed_ts)
        .withColumn("silent_until", coalesce("resumed", max_ts))
        .where(col("silent_until") > shift_time("silent_from", threshold))
        .select(
            "sender_ip",
            "silent_from",
            "silent_until",
            seconds_between("silent_from", "silent_until").alias("silent_seconds"),
            isnull("resumed").alias("ongoing"),
        )
    )


def compute_clock_skew(raw: DataFrame) -> DataFrame:
    """Compute each sender's min, median and max clock skew (log timestamp minus receive time) in seconds.

    Each log timestamp is assigned the year that puts it closest to its receive time.
    """
    with_candidates = with_timestamp_candidates(
        parse_envelope(raw), "log_date", utc_date("ts")
    )
    skews = [col(candidate) - unix_seconds("ts") for candidate in YEAR_OFFSETS]
    min_abs_skew = least(*map(F.abs, skews))
    closest_skew = coalesce(
        *(when(F.abs(skew) == min_abs_skew, skew) for skew in skews)
    )
    lines = with_candidates.select(
        "line_id", "sender_ip", closest_skew.alias("skew")
    ).distinct()
    return compute_exact_stats(
        lines, ["sender_ip"], "skew", {"median": 0.5}, _SKEWS_PER_SLICE
    ).select(
        "sender_ip",
        col("size").alias("line_count"),
        *(col(name).alias(f"{name}_skew") for name in ("min", "median", "max")),
    )


def count_parse_failures(raw: DataFrame, dialect: Dialect = STRICT) -> DataFrame:
    """Count parse attempts and failures per sender and log pattern (``stage``)."""
    failure_flags = {pattern.name: pattern.failed() for pattern in dialect.shapes()}
    lines = (
        match_patterns(raw, dialect)
        .withColumns(failure_flags)
        .select("line_id", "sender_ip", *failure_flags)
    )
    attempts = count("*")
    failures = count_if("is_failure")
    return (
        lines.distinct()
        .unpivot(["line_id", "sender_ip"], list(failure_flags), "stage", "is_failure")
        .where(isnotnull("is_failure"))
        .groupBy("sender_ip", "stage")
        .agg(
            attempts.alias("attempts"),
            failures.alias("failures"),
            (failures / attempts).alias("failure_rate"),
            F.min(when(col("is_failure"), col("line_id"))).alias("example_line_id"),
        )
    )


def build_hostname_history(events: DataFrame) -> DataFrame:
    """Build the hostname history of each sender address as consecutive validity periods (SCD Type 2).

    Hostnames rarely change, so each hour in which a sender used only one is pre-aggregated to a
    single row before any shuffle. Only the lines from the remaining hours are sorted individually.
    """
    sender_hour_keys = ["sender_ip", "hour"]
    lines = events.where(isnotnull("program")).select(
        "sender_ip", "host", "ts", "line_id", floor_time("ts", HOUR).alias("hour")
    )
    # Any line ID from the hour works as the tiebreaker, since no other row for the sender can share its timestamp.
    hourly_hostnames = stage(
        lines.groupBy(*sender_hour_keys, "host").agg(
            F.min("ts").alias("ts"),
            F.min("line_id").alias("line_id"),
            count("*").alias("lines"),
        )
    ).rows
    multi_hostname_hours = stage(
        hourly_hostnames.groupBy(sender_hour_keys).count().where(col("count") > 1)
    )
    observations = union_all(
        lookup_join(hourly_hostnames, multi_hostname_hours, sender_hour_keys, "anti"),
        lookup_join(lines, multi_hostname_hours, sender_hour_keys, "semi").withColumn(
            "lines", lit(1)
        ),
    )
    slices = [instant_slice("line_id"), time_slice()]
    periods = find_state_runs(
        observations, ["sender_ip"], "line_id", "host", slices, weight="lines"
    )
    numbered = with_running_totals(
        periods, ["sender_ip"], ["ts", "line_id"], time_slice(), run=lit(1)
    )
    return numbered.select(
        "sender_ip",
        col("run").cast("int").alias("run_no"),
        "host",
        col("ts").alias("valid_from"),
        col("until").alias("valid_to"),
        col("row_count").alias("line_count"),
    )


def resolve_host_identities(events: DataFrame) -> DataFrame:
    """Group hostnames and sender addresses that co-occur in log lines into connected components.

    Each group may represent a single machine and is identified by its minimum address.
    """
    pairs = (
        events.where(isnotnull("program"))
        .select("host", "sender_ip")
        .dropna()
        .distinct()
    )
    edges = pairs.select(
        concat(lit("name:"), "host").alias("a"),
        concat(lit("address:"), "sender_ip").alias("b"),
    )
    parts = split("node", ":", 2)
    nodes = connected_components(edges).rows.select(
        parts[0].alias("node_kind"), parts[1].alias("node"), "component"
    )
    is_address = col("node_kind") == "address"
    groups = nodes.groupBy("component").agg(
        F.min(when(is_address, col("node"))).alias("group_id"),
        count_if(~is_address).alias("name_count"),
        count_if(is_address).alias("address_count"),
    )
    return lookup_join(nodes, groups, ["component"]).drop("component")
