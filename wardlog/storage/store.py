"""Storage layout of a deployment, under a common root directory."""

from pyspark.sql import SparkSession

from wardlog import schemas
from wardlog.cluster import files
from wardlog.storage.change_log import AlertStore, ChangeLog
from wardlog.storage.snapshots import SnapshotStore
from wardlog.storage.table import EventTable, TableLayout, PartitionPeriod, Table

SYSLOG_FOLDER = "syslog"
_BEATS_FOLDER = "beats"
_PROBES_FOLDER = "probes"
_ALERTS_FOLDER = "alerts"

_SYSLOG_LAYOUT = TableLayout(schemas.STORED_SYSLOG, ("line_id", "origin"))
_NOISE_LAYOUT = TableLayout(schemas.STORED_NOISE, ("line_id",))
_BEATS_LAYOUT = TableLayout(schemas.STORED_BEATS, ("beat_id",))
_WINLOG_LAYOUT = TableLayout(f"{schemas.WINLOG}, event_key STRING", ("event_key",))
_PROBES_LAYOUT = TableLayout(schemas.PROBES, ("probe_id",))
_USB_ARRIVALS_LAYOUT = TableLayout(
    schemas.USB_ARRIVALS, ("host", "ts"), PartitionPeriod.MONTH
)
_APPLIED_UPDATES_LAYOUT = TableLayout("update_id BIGINT", ("update_id",), period=None)
_ATTACK_SESSIONS_LAYOUT = TableLayout(
    schemas.ATTACK_SESSIONS, ("rhost", "started"), PartitionPeriod.MONTH, "started"
)


class Store:
    """Catalog of all tables written by the jobs. Each table is created on its first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        self.syslog = self._events(SYSLOG_FOLDER, _SYSLOG_LAYOUT)
        self.noise = self._events("noise", _NOISE_LAYOUT)
        self.beats = self._events(_BEATS_FOLDER, _BEATS_LAYOUT)
        self.winlog = self._events("winlog", _WINLOG_LAYOUT)
        self.probes = self._events(_PROBES_FOLDER, _PROBES_LAYOUT)
        self.alerts = AlertStore(spark, f"{root}/{_ALERTS_FOLDER}")

        self.ssh_evidence = self._evidence("ssh", _SYSLOG_LAYOUT)
        self.usb_evidence = self._evidence("usb", _BEATS_LAYOUT)
        self.outage_evidence = self._evidence("outage", _PROBES_LAYOUT)

        self.usb_arrivals = self._table("usb_arrivals", _USB_ARRIVALS_LAYOUT)
        self.attack_sessions = self._table("attack_sessions", _ATTACK_SESSIONS_LAYOUT)
        self.sender_status = ChangeLog(
            spark, f"{root}/sender_status", schemas.SENDER_STATUS, ("sender_ip",)
        )
        self.remote_sketches = ChangeLog(
            spark, f"{root}/remote_sketches", schemas.REMOTE_SKETCHES, ("host", "day")
        )
        self.hourly_summaries = SnapshotStore(spark, f"{root}/hourly_summaries")
        self.availability_journal = SnapshotStore(
            spark, f"{root}/availability_journal", levels=3
        )
        self.applied_probes = self._events("applied_probes", _PROBES_LAYOUT)
        self.applied_updates = self._table("applied_updates", _APPLIED_UPDATES_LAYOUT)

        self.invalid_beats = self._quarantine("beats", schemas.RAW_BEATS, "beat_id")
        self.undatable_lines = self._quarantine(
            "archive", schemas.ARCHIVED_LINES, "line_id"
        )
        self.refused_probes = self._quarantine(
            "probes", f"{schemas.PROBES}, reason STRING", "probe_id"
        )
        self.unmatched_updates = self._quarantine(
            "updates", schemas.INCIDENT_UPDATES, "update_id"
        )
        self.unreadable_responses = self._quarantine(
            "responses", schemas.SEARCH_RESPONSES, "response_id"
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Store | None":
        """Return the store at ``root``, or ``None`` if no events or alerts have been written there."""
        table_dirs = (SYSLOG_FOLDER, _BEATS_FOLDER, _PROBES_FOLDER, _ALERTS_FOLDER)
        return (
            cls(spark, root)
            if any(files.exists(spark, f"{root}/{name}") for name in table_dirs)
            else None
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's progress and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _table(self, name: str, layout: TableLayout) -> Table:
        return Table(self.spark, f"{self.root}/{name}", layout)

    def _events(self, name: str, layout: TableLayout) -> EventTable:
        return EventTable(self.spark, f"{self.root}/{name}", layout)

    def _evidence(self, kind: str, source_layout: TableLayout) -> EventTable:
        schema = f"alert_id STRING, alert_ts TIMESTAMP, {source_layout.schema}"
        return self._events(
            f"evidence/{kind}", TableLayout(schema, (*source_layout.keys, "alert_id"))
        )

    def _quarantine(self, name: str, schema: str, key: str) -> Table:
        return self._table(
            f"quarantine/{name}", TableLayout(schema, (key,), period=None)
        )
