"""Merge-on-read Parquet tables: updates append a higher version, and readers select the latest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wardlog import schemas
from wardlog.operators.frames import conform_to_schema
from wardlog.operators.joins import lookup_join
from wardlog.operators.ranking import last_per_key
from wardlog.storage.snapshots import SnapshotStore
from wardlog.storage.table import TableLayout, PartitionPeriod, Table


class ChangeLog:
    """An unpartitioned table whose rows are identified by ``keys`` and ordered by a ``version`` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: tuple[str, ...]
    ):
        self._spark = spark
        self._snapshots = SnapshotStore(spark, path)
        self._keys = keys
        self._layout = TableLayout(schema, ("version", *keys), period=None)

    def current(self) -> DataFrame:
        """Return the latest version of each row."""
        return last_per_key(self._table().read(), self._keys, ["version"])

    def upsert(self, df: DataFrame) -> None:
        """Insert new rows and supersede those stored with a lower version."""
        self._table().append_new(df)

    def compact(self) -> None:
        """Publish a new snapshot without superseded versions."""
        current_df = self.current()
        with self._snapshots.writing() as snapshot_path:
            Table(self._spark, snapshot_path, self._layout).append(current_df)
        self._snapshots.prune()

    def _table(self) -> Table:
        return Table(self._spark, self._snapshots.in_force(), self._layout)


def get_latest_versions(alert_log: DataFrame) -> DataFrame:
    """Return the latest version of each alert in a change log, dropping duplicate rows."""
    return last_per_key(alert_log, ["alert_id"], ["version"])


def get_current_alerts(alert_log: DataFrame) -> DataFrame:
    """Return the result of :func:`get_latest_versions`, excluding withdrawn alerts."""
    latest_df = get_latest_versions(alert_log)
    return (
        latest_df.where(~col("withdrawn").eqNullSafe(True))
        if "withdrawn" in latest_df.columns
        else latest_df
    )


class AlertStore:
    """The change log of all alerts, partitioned by kind and month.

    Rules of different kinds may write concurrently. Compaction switches
    to a new snapshot, so it must not run concurrently with any rule.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._snapshots = SnapshotStore(spark, path)
        self._schema = StructType.fromDDL(schemas.STORED_ALERTS)

    def log(self, kind: str | None = None) -> DataFrame:
        """Return all stored alert versions, optionally filtered by ``kind``."""
        if kind is None:
            df = self._table(self._snapshots.in_force(), self._schema).read()
        else:
            df = self._kind_table(kind).read().withColumn("kind", lit(kind))
        return df.selectExpr(*self._schema.names)

    def current(
        self, kind: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest version of each non-withdrawn alert, optionally limited to the IDs in ``among``.

        A small set of ``alert_id`` values is matched during the scan, to avoid shuffling the rest of the log.
        """
        alert_log = self.log(kind)
        if among is not None:
            alert_log = lookup_join(
                alert_log, among.select("alert_id").distinct(), ["alert_id"], "semi"
            )
        return get_current_alerts(alert_log)

    def append(self, kind: str, alerts: DataFrame) -> None:
        """Append the alert versions that are not already stored. Unversioned alerts default to version 0."""
        self._kind_table(kind).append_new(_ensure_version_column(alerts))

    def load(self, kind: str, alerts: DataFrame) -> None:
        """Like :meth:`append`, but without caching, for alerts read directly from files."""
        self._kind_table(kind).load(_ensure_version_column(alerts))

    def generation(self) -> str:
        """Return the active snapshot's identifier, which changes with every compaction."""
        return self._snapshots.in_force().rpartition("=")[2]

    def compact(self, imported: DataFrame | None = None) -> None:
        """Publish a new snapshot without superseded versions. Readers see the old log until it commits.

        Pass another store's change log as ``imported`` to merge it into the snapshot atomically.
        """
        alert_log = (
            self.log()
            if imported is None
            else self.log().union(conform_to_schema(imported, self._schema))
        )
        partition_cols = ["kind", PartitionPeriod.MONTH.value]
        current_df = get_current_alerts(alert_log).withColumn(
            PartitionPeriod.MONTH.value, PartitionPeriod.MONTH.of("ts")
        )
        with self._snapshots.writing() as snapshot_path:
            writer = current_df.hint("rebalance", *partition_cols).write.mode("append")
            writer.partitionBy(*partition_cols).parquet(snapshot_path)

    def _kind_table(self, kind: str) -> Table:
        data_schema = StructType(
            [field for field in self._schema if field.name != "kind"]
        )
        return self._table(f"{self._snapshots.in_force()}/kind={kind}", data_schema)

    def _table(self, path: str, schema: StructType) -> Table:
        layout = TableLayout(
            schema.toDDL(), ("version", "alert_id"), PartitionPeriod.MONTH
        )
        return Table(self._spark, path, layout)


def _ensure_version_column(alerts: DataFrame) -> DataFrame:
    return (
        alerts if "version" in alerts.columns else alerts.withColumn("version", lit(0))
    )
