"""Log volume aggregates for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    posexplode_outer,
)

from wardlog.functions.clock import utc_date
from wardlog.functions.text import null_if_empty
from wardlog.operators.frames import union_all
from wardlog.parsing.sshd import is_failure, is_success
from wardlog.rules import ssh


def get_top_hosts(
    events: DataFrame, max_hosts: int = 500, max_remotes: int = 100
) -> DataFrame:
    """Return the top hosts per date and their top remote addresses, ranked by log volume.

    A host with no remote addresses gets a ``remote_rank`` of 0.
    """
    buckets = (
        ssh.explode_into_buckets(events)
        .groupBy(utc_date("ts").alias("event_date"), "host", "rhost")
        .agg(*ssh.bucket_aggregates())
    )
    hosts = ssh.top_hosts(
        ssh.get_top_remotes(buckets, ["event_date"], max_remotes),
        ["event_date"],
        max_hosts,
    )
    return hosts.select(
        "*", posexplode_outer("connections").alias("index", "remote")
    ).select(
        "event_date",
        "host",
        "host_rank",
        "host_lines",
        coalesce(col("index") + 1, lit(0)).alias("remote_rank"),
        "remote.rhost",
        coalesce("remote.event_count", lit(0)).alias("remote_lines"),
    )


def build_volume_rollup(events: DataFrame) -> DataFrame:
    """Count lines, login outcomes and distinct addresses at ``program``, ``host``, ``day`` and ``total`` grain.

    Events are pre-aggregated at the finest grain, so the rollup expands only the aggregated rows.
    """
    dimensions = ["event_date", "host", "program"]
    count_conditions = {
        "line_count": lit(True),
        "failures": is_failure(),
        "successes": is_success(),
        "unparsed": col("parse_failed"),
    }
    base_counts = (
        events.withColumn("event_date", utc_date("ts"))
        .groupBy(*dimensions, null_if_empty("rhost").alias("remote"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    grain = get(lit(["program", "host", "day", "total"]), bit_count(grouping_id()))
    rolled_up = base_counts.rollup(*dimensions).agg(
        grain.alias("grain"),
        *(F.sum(name).alias(name) for name in count_conditions),
        count_distinct("remote").alias("remote_count"),
    )
    # A rollup of empty input produces no grand total row, so add one for that case.
    empty_total = events.limit(1).groupBy().count().where(col("count") == 0)
    return (
        union_all(rolled_up, empty_total.select(lit("total").alias("grain")))
        .select("grain", *dimensions, *count_conditions, "remote_count")
        .fillna(0)
    )
