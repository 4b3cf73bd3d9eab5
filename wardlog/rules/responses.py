"""SSH and USB rules applied to pre-aggregated counts from search responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, lit

from wardlog.rules import ssh, usb
from wardlog.rules.alerts import SSH, USB, alert_id


def build_ssh_alerts(
    buckets: DataFrame, threshold: int = ssh.DEPLOYED_RULE.limit
) -> DataFrame:
    """Build one alert per host bucket whose per-address counts sum to at least ``threshold``."""
    total = aggregate(
        "connections",
        lit(0).cast("bigint"),
        lambda acc, connection: acc + coalesce(connection["event_count"], lit(0)),
    )
    return (
        _filter_by_kind(buckets, SSH)
        .withColumn("event_count", total)
        .where(col("event_count") >= threshold)
        .withColumn("message", ssh.build_burst_message())
    )


def usb_alerts(buckets: DataFrame) -> DataFrame:
    """Build one USB alert per host bucket."""
    return (
        _filter_by_kind(buckets, USB)
        .drop("connections")
        .withColumn("message", lit(usb.MESSAGE))
    )


def _filter_by_kind(buckets: DataFrame, kind: str) -> DataFrame:
    id_columns = {
        "alert_id": alert_id(kind, lit("response"), "response_id", "host_pos"),
        "source_id": col("response_id"),
        "source_pos": col("host_pos"),
    }
    return buckets.where(col("rule_name") == kind).withColumns(id_columns)
