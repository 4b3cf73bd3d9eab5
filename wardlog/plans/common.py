"""Input loaders, scratch directories and store views shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json

from wardlog.cluster import scratch
from wardlog.operators.frames import union_all
from wardlog.parsing.windows import flatten
from wardlog.rules.alerts import SSH, USB, format_connections_for_export
from wardlog.sources.feeds import ALERT_LOG, PROBES, SYSLOG_EVENTS, WINLOG
from wardlog.storage.change_log import get_current_alerts
from wardlog.storage.store import Store

MAIN_SYSLOG_FIELDS = (
    "ts",
    "host",
    "program",
    "authentication",
    "rhost",
    "user_name",
    "command",
    "parse_failed",
)
INCIDENT_FIELDS = ("host", "port", "ts", "message", "resolved", "resolved_time")


def new_output_path(spark: SparkSession) -> str:
    """Return a path in scratch space that does not exist yet."""
    return f"{scratch.create_scratch_dir(spark, 'query').path}/output"


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in scratch space."""
    return Store(spark, scratch.create_scratch_dir(spark, "store").path)


def create_store_with_alerts(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store with a compacted copy of the alerts in ``data_dir`` (a store or recorded tables)."""
    source_store = Store.existing(spark, data_dir)
    store = create_empty_store(spark)
    store.alerts.compact(
        imported=(
            source_store.alerts.log()
            if source_store
            else ALERT_LOG.table(spark, data_dir)
        )
    )
    return store


def load_syslog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load normalised syslog events from the store at ``data_dir``, falling back to the recorded table."""
    if store := Store.existing(spark, data_dir):
        return store.syslog.read()
    return SYSLOG_EVENTS.table(spark, data_dir)


def load_windows_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flat Windows events from the store at ``data_dir``, falling back to the recorded table."""
    if store := Store.existing(spark, data_dir):
        return store.beats.read().withColumnRenamed("beat_id", "entry_id")
    return flatten(WINLOG.table(spark, data_dir))


def load_probe_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load probe results from the store at ``data_dir``, falling back to the recorded table."""
    if store := Store.existing(spark, data_dir):
        return store.probes.read().drop("event_date")
    return PROBES.table(spark, data_dir)


def load_latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each alert from the store at ``data_dir``, falling back to the recorded table."""
    if store := Store.existing(spark, data_dir):
        return store.alerts.current()
    return get_current_alerts(ALERT_LOG.table(spark, data_dir))


def union_by_destination(**outputs: DataFrame) -> DataFrame:
    """Union a job's outputs, tagging each row with its output's name in ``destination``."""
    return union_all(
        *(df.withColumn("destination", lit(name)) for name, df in outputs.items())
    )


def union_by_kind(**outputs: DataFrame) -> DataFrame:
    """Union outputs like :func:`union_by_destination`, but put the output name in the ``kind`` column."""
    return (
        union_by_destination(**outputs)
        .withColumn("kind", col("destination"))
        .drop("destination")
    )


def read_stored_ssh_alerts(store: Store) -> DataFrame:
    """Read a store's SSH alerts, with their connections serialised as JSON."""
    connections = to_json(format_connections_for_export()).alias("connections")
    return store.alerts.log(SSH).select(
        "ts", "host", "event_count", connections, "message"
    )


def read_stored_usb_alerts(store: Store) -> DataFrame:
    """Read a store's USB alerts."""
    return store.alerts.log(USB).select("ts", "host", "message")


def read_stored_alerts(store: Store) -> DataFrame:
    """Read the latest version of each alert in a store, across all alert kinds."""
    common_cols = ("alert_id", "kind", "ts", "host", "message")
    kind_specific_cols = (
        "source_id",
        "event_count",
        "port",
        "resolved",
        "resolved_time",
    )
    return store.alerts.current().select(*common_cols, *kind_specific_cols)
