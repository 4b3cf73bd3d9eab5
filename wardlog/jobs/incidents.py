"""Jobs that modify stored outage incidents.

The effect of a probe or update depends on the store's state, so each must be applied exactly once.
A run therefore first writes a write-ahead journal entry containing its changes, the probes and updates
that caused them, and the next run's starting state. It then commits the entry to the stores; if it does
not, the next run does. A scheduled run reads only its probes and the latest entry, regardless of history size.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct
from pyspark.sql.types import StructType

from wardlog import schemas
from wardlog.cluster import files
from wardlog.cluster.concurrency import run_concurrently
from wardlog.cluster.scratch import Staged, stage
from wardlog.functions.clock import utc_date
from wardlog.operators.frames import conform_to_schema, empty_frame, union_all
from wardlog.operators.joins import lookup_join
from wardlog.rules import availability
from wardlog.rules.alerts import OUTAGE
from wardlog.rules.availability import ENDPOINT_KEYS, PROBE_ORDER
from wardlog.storage.change_log import get_current_alerts, get_latest_versions
from wardlog.storage.store import Store

UPDATE_CONFLICT_REASON = (
    "an update has changed the endpoint's incidents since this probe"
)

# Schemas of the tables in a journal entry. ``open`` holds the incidents that were open before the
# entry's ``changes``. In ``progress``, ``last`` is an endpoint's latest applied probe, and probes at
# or before ``fixed_until`` can no longer be applied.
_JOURNAL_SCHEMAS = {
    "changes": schemas.STORED_ALERTS,
    "open": schemas.STORED_ALERTS,
    "progress": "host STRING, port INT, last STRUCT<ts: TIMESTAMP, probe_id: BIGINT>, fixed_until TIMESTAMP",
    "probes": schemas.PROBES,
    "updates": schemas.INCIDENT_UPDATES,
}
_COMMIT_MARKER = "_COMMITTED"


def run_availability_rule(probes: DataFrame, store: Store, tick: datetime) -> DataFrame:
    """Run the availability rule for one scheduled tick and return the incident versions written."""
    return _apply_probes_once(
        availability.get_latest_probes_at_tick(probes, tick),
        store,
        availability.step_changes,
    )


def apply_pending_probes(probes: DataFrame, store: Store) -> DataFrame:
    """Apply all unapplied probes and return the incident versions written.

    A late-arriving probe (older than one already applied) triggers a replay of its endpoint's history
    from that point, giving the same incidents as in-order delivery. A replay is rejected only if it
    would undo an update, in which case the probes are quarantined with that reason.
    """
    return _apply_probes_once(
        availability.filter_probes_with_result(probes),
        store,
        availability.backlog_changes,
    )


def merge_updates(updates: DataFrame, store: Store) -> DataFrame:
    """Apply partial updates idempotently by id, and quarantine those that match no incident.

    Returns the ``update_count`` of each incident referenced by an update.
    """
    journal = _Journal(store)
    applied_ids = (
        store.applied_updates.read()
        .select("update_id")
        .distinct()
        .withColumn("applied", lit(True))
    )
    flagged_updates = stage(
        updates.distinct()
        .join(applied_ids, "update_id", "left")
        .fillna({"applied": False})
    )
    updated_incidents = stage(
        availability.apply_updates(
            store.alerts.current(OUTAGE, among=updates), flagged_updates.rows
        )
    )
    matched_ids = updated_incidents.select("alert_id")
    store.unmatched_updates.append_new(
        lookup_join(flagged_updates, matched_ids, ["alert_id"], "anti")
    )

    new_updates = lookup_join(
        flagged_updates.where(~col("applied")), matched_ids, ["alert_id"], "semi"
    )
    if not new_updates.isEmpty():
        changes = updated_incidents.rows.where("changed")
        locked_progress = (
            journal.progress()
            .join(changes, ENDPOINT_KEYS, "semi")
            .withColumn("fixed_until", col("last.ts"))
        )
        journal.record(
            changes=changes,
            open=journal.open_incidents(),
            progress=locked_progress,
            updates=new_updates,
        )
    return updated_incidents.rows.select("alert_id", "update_count")


def _apply_probes_once(
    probes: DataFrame,
    store: Store,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    journal = _Journal(store)
    order_key = struct(*PROBE_ORDER)
    columns = StructType.fromDDL(schemas.PROBES).names
    with_progress = stage(
        lookup_join(probes.select(columns), journal.progress(), ENDPOINT_KEYS, "left")
    ).rows
    is_newer = isnull("last") | (order_key > col("last"))
    n_newer, n_older = with_progress.select(
        count_if(is_newer), count_if(~is_newer)
    ).first()
    late_probes = (
        _find_late_probes(with_progress.where(~is_newer), store) if n_older else None
    )
    if not n_newer and not late_probes:
        return empty_frame(store.spark, schemas.STORED_ALERTS)

    new_probes = with_progress.where(is_newer).select(columns)
    open_incidents = journal.open_incidents()
    if late_probes:
        replay_starts = stage(
            late_probes.rows.groupBy(ENDPOINT_KEYS).agg(F.min("ts").alias("since"))
        )
        in_order_probes = lookup_join(new_probes, replay_starts, ENDPOINT_KEYS, "anti")
        new_probes = new_probes.union(late_probes.rows.select(columns))
        changes = union_all(
            compute_changes(in_order_probes, open_incidents),
            _replay_endpoints(new_probes, replay_starts, store),
        )
    else:
        changes = compute_changes(new_probes, open_incidents)
    progress = new_probes.select(*ENDPOINT_KEYS, order_key.alias("last"))
    return journal.record(
        changes=changes, open=open_incidents, progress=progress, probes=new_probes
    )


def _find_late_probes(older_probes: DataFrame, store: Store) -> Staged | None:
    """Return the unapplied ``older_probes`` that can be replayed, or None. Quarantine those that cannot."""
    unapplied = stage(
        older_probes.join(
            _read_applied_probes_since(older_probes, "ts", store), "probe_id", "anti"
        )
    )
    is_locked = coalesce(col("ts") <= col("fixed_until"), lit(False))
    store.refused_probes.append_new(
        unapplied.rows.where(is_locked).withColumn(
            "reason", lit(UPDATE_CONFLICT_REASON)
        )
    )
    late_probes = unapplied.where(~is_locked)
    return None if late_probes.rows.isEmpty() else late_probes


def _read_applied_probes_since(df: DataFrame, time_col: str, store: Store) -> DataFrame:
    (min_date,) = df.select(F.min(utc_date(time_col))).first()
    return store.applied_probes.read(
        day for day in store.applied_probes.periods() if day >= min_date
    )


def _replay_endpoints(
    new_probes: DataFrame, replay_starts: Staged, store: Store
) -> DataFrame:
    """Replay each endpoint in ``replay_starts`` from its ``since`` time and return the incident corrections."""
    all_probes = new_probes.union(
        _read_applied_probes_since(replay_starts.rows, "since", store).select(
            new_probes.columns
        )
    )
    timeline = (
        lookup_join(all_probes, replay_starts, ENDPOINT_KEYS)
        .where(col("ts") >= col("since"))
        .drop("since")
    )
    incidents = get_latest_versions(
        lookup_join(store.alerts.log(OUTAGE), replay_starts, ENDPOINT_KEYS, "semi")
    )
    return availability.reconcile_incidents(stage(timeline).rows, stage(incidents).rows)


class _Journal:
    """Reads and appends to a store's write-ahead journal. On creation, commits the latest entry if needed."""

    def __init__(self, store: Store):
        self._store = store
        self._entry = store.availability_journal.latest()
        if self._entry and not self._has(_COMMIT_MARKER):
            self._commit()

    def progress(self) -> DataFrame:
        return self._read("progress")

    def open_incidents(self) -> DataFrame:
        """Return the open incidents from the latest journal entry.

        Falls back to the alert store if it has since been compacted, which may have imported other incidents.
        """
        if self._has(self._basis()):
            return availability.open_incidents(
                get_current_alerts(self._read("open").union(self._read("changes")))
            )
        alerts = self._store.alerts
        candidates = availability.open_incidents(alerts.log(OUTAGE))
        return stage(
            availability.open_incidents(alerts.current(OUTAGE, among=candidates))
        ).rows

    def record(self, progress: DataFrame, **tables: DataFrame) -> DataFrame:
        """Write and commit an entry, merging ``progress`` with the existing progress. Return its changes."""
        max_aggs = (F.max(name).alias(name) for name in ("last", "fixed_until"))
        tables["progress"] = (
            union_all(self.progress(), progress).groupBy(ENDPOINT_KEYS).agg(*max_aggs)
        )

        def write_table(entry_dir: str, name: str) -> None:
            conform_to_schema(
                tables[name], StructType.fromDDL(_JOURNAL_SCHEMAS[name])
            ).write.parquet(f"{entry_dir}/{name}")

        with self._store.availability_journal.writing() as entry_dir:
            run_concurrently(
                self._store.spark,
                *(partial(write_table, entry_dir, name) for name in tables),
            )
            files.touch(self._store.spark, f"{entry_dir}/{self._basis()}")
        self._entry = entry_dir
        self._commit()
        return self._read("changes")

    def _commit(self) -> None:
        """Commit the current entry. Safe to retry, since applied probes and updates are read as sets."""
        store = self._store
        run_concurrently(
            store.spark,
            lambda: store.alerts.load(OUTAGE, self._read("changes")),
            lambda: store.applied_probes.append(self._read("probes")),
            lambda: store.applied_updates.append(self._read("updates")),
        )
        files.touch(store.spark, f"{self._entry}/{_COMMIT_MARKER}")

    def _basis(self) -> str:
        return f"_ALERTS-{self._store.alerts.generation()}"

    def _has(self, name: str) -> bool:
        return bool(self._entry) and files.exists(
            self._store.spark, f"{self._entry}/{name}"
        )

    def _read(self, table_name: str) -> DataFrame:
        spark = self._store.spark
        schema = _JOURNAL_SCHEMAS[table_name]
        if not self._has(table_name):
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(f"{self._entry}/{table_name}")
