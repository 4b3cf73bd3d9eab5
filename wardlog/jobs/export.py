"""Export data to downstream systems. Exports require a new output directory and never overwrite existing data."""

from pyspark.sql import DataFrame

from wardlog.parsing.routing import route_by_priority
from wardlog.rules.alerts import alerts_to_json


def export_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """Write current alerts as JSON Lines partitioned by kind, and return the documents."""
    documents = alerts_to_json(alerts)
    documents.select("kind", "document").write.partitionBy("kind").text(path)
    return documents


def export_routes(raw_syslog: DataFrame, path: str) -> DataFrame:
    """Write raw lines partitioned by matching destination, and return the output read back from ``path``."""
    routed = route_by_priority(raw_syslog)
    routed.write.partitionBy("destination").parquet(path)
    return raw_syslog.sparkSession.read.schema(routed.schema).parquet(path)
