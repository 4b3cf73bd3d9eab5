"""The availability rule: a down probe opens an incident, and an up probe resolves one.

An endpoint is a (host, port) pair. Its probes are applied in order of ``ts``, then ``probe_id``.
Functions that return *changes* produce new rows for the alert store's change log.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from wardlog.cluster.scratch import stage
from wardlog.functions.clock import MINUTE
from wardlog.operators.frames import union_all
from wardlog.operators.joins import lookup_join
from wardlog.operators.ranking import first_per_key, last_per_key
from wardlog.operators.timeline import with_running_totals, find_state_runs, time_slice
from wardlog.rules.alerts import OUTAGE, alert_id
from wardlog.rules.schedule import Schedule

SCHEDULE = Schedule(period=MINUTE, lookback=MINUTE)

MESSAGE = "Host is unreachable."

ENDPOINT_KEYS = ["host", "port"]
PROBE_ORDER = ["ts", "probe_id"]
INCIDENT_ORDER = ["ts", "alert_id"]


def filter_probes_with_result(probes: DataFrame) -> DataFrame:
    """Return the probes with a non-null ``is_up``."""
    return probes.where(isnotnull("is_up"))


def compute_state_runs(probes: DataFrame) -> DataFrame:
    """Deduplicate probes and return each endpoint's maximal runs of consecutive up or down results."""
    distinct_probes = (
        filter_probes_with_result(probes)
        .select(*ENDPOINT_KEYS, *PROBE_ORDER, "is_up")
        .distinct()
    )
    return find_state_runs(
        distinct_probes, ENDPOINT_KEYS, "probe_id", "is_up", [time_slice()]
    )


def build_outage_history(probes: DataFrame) -> DataFrame:
    """Build one incident per run of down probes, resolved by the next up probe if there is one."""
    return (
        compute_state_runs(probes)
        .where(~col("is_up"))
        .select(
            "probe_id",
            *ENDPOINT_KEYS,
            "ts",
            isnotnull("until").alias("resolved"),
            col("until").alias("resolved_time"),
        )
    )


def history_to_changes(incidents: DataFrame) -> DataFrame:
    """Convert an outage history to changes: version 0 when opened and version 1 when resolved."""
    is_resolution = col("version") == 1
    versions = explode(sequence(lit(0), col("resolved").cast("int")))
    return incidents.withColumn("version", versions).select(
        alert_id(OUTAGE, "probe_id").alias("alert_id"),
        "version",
        lit(OUTAGE).alias("kind"),
        col("probe_id").alias("source_id"),
        *ENDPOINT_KEYS,
        "ts",
        lit(MESSAGE).alias("message"),
        is_resolution.alias("resolved"),
        when(is_resolution, col("resolved_time")).alias("resolved_time"),
    )


def open_incidents(alerts: DataFrame) -> DataFrame:
    """Return the unresolved outages. ``alerts`` must hold the latest version of each alert."""
    return alerts.where((col("kind") == OUTAGE) & ~col("resolved") & isnotnull("port"))


def get_latest_probes_at_tick(probes: DataFrame, tick: datetime) -> DataFrame:
    """Return each endpoint's latest probe result in the one-minute window ending at ``tick``."""
    return last_per_key(
        filter_probes_with_result(SCHEDULE.rows_at(probes, tick)),
        ENDPOINT_KEYS,
        PROBE_ORDER,
    )


def get_oldest_open_incidents(alerts: DataFrame) -> DataFrame:
    """Return each endpoint's oldest open incident, which is the next to be resolved."""
    return first_per_key(open_incidents(alerts), ENDPOINT_KEYS, INCIDENT_ORDER)


def open_new_outages(probes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return changes that open an incident for each down probe whose endpoint is not in ``incidents``."""
    new_failures = probes.where(~col("is_up")).join(incidents, ENDPOINT_KEYS, "anti")
    unresolved_columns = {
        "resolved": lit(False),
        "resolved_time": lit(None).cast("timestamp"),
    }
    return history_to_changes(new_failures.withColumns(unresolved_columns))


def resolve_recovered_outages(probes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return changes that resolve the ``incidents`` whose endpoint has an up probe."""
    recovered = probes.where("is_up").select(
        *ENDPOINT_KEYS, struct(*PROBE_ORDER).alias("resolver")
    )
    return _build_resolution_changes(incidents.join(recovered, ENDPOINT_KEYS))


def step_changes(probes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the changes from applying one probe per endpoint.

    A down probe opens an incident if none is open. An up probe resolves the oldest open incident.
    """
    oldest_incidents = get_oldest_open_incidents(alerts)
    return union_all(
        open_new_outages(probes, oldest_incidents),
        resolve_recovered_outages(probes, oldest_incidents),
    )


def backlog_changes(probes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the changes from applying any number of probes in order, without iterating.

    While an endpoint has stored incidents open, down probes are ignored and the n-th up probe
    resolves the n-th oldest. Once all are resolved, the remaining probes form a regular outage history.
    """
    probes = filter_probes_with_result(probes)
    one = lit(1)
    ranked_incidents = stage(
        with_running_totals(
            open_incidents(alerts),
            ENDPOINT_KEYS,
            INCIDENT_ORDER,
            time_slice(),
            turn=one,
        )
    )
    open_endpoints = ranked_incidents.where(col("turn") == 1).select(*ENDPOINT_KEYS)
    up_probes = lookup_join(
        probes.where("is_up"), open_endpoints, ENDPOINT_KEYS, "semi"
    ).distinct()
    ranked_up_probes = with_running_totals(
        up_probes, ENDPOINT_KEYS, PROBE_ORDER, time_slice(), turn=one
    )
    resolvers = ranked_up_probes.select(
        *ENDPOINT_KEYS, "turn", struct(*PROBE_ORDER).alias("resolver")
    )
    with_resolvers = stage(
        ranked_incidents.rows.join(resolvers, [*ENDPOINT_KEYS, "turn"], "left")
    )

    last_incidents = with_resolvers.where(col("turn") == col("turn_total"))
    joined = lookup_join(
        probes,
        last_incidents.select(*ENDPOINT_KEYS, "turn", "resolver"),
        ENDPOINT_KEYS,
        "left",
    )
    remaining_probes = joined.where(
        isnull("turn") | (struct(*PROBE_ORDER) > col("resolver"))
    )
    resolved = with_resolvers.rows.where(isnotnull("resolver")).drop(
        "turn", "turn_total"
    )
    return union_all(
        history_to_changes(build_outage_history(remaining_probes)),
        _build_resolution_changes(resolved),
    )


def reconcile_incidents(probes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the changes that make ``incidents`` consistent with applying all ``probes`` in order.

    ``probes`` must hold every probe for a set of endpoints from some start time, applied or not, and
    ``incidents`` the latest versions of those endpoints' incidents. The probes' effects are rolled back
    and the probes are replayed. An incident is withdrawn if its outage started with an earlier probe.
    """
    is_withdrawn = col("withdrawn").eqNullSafe(True)
    probe_ids = probes.select(col("probe_id").alias("source_id"))
    recoveries = probes.where("is_up").select(
        *ENDPOINT_KEYS, col("ts").alias("resolved_time")
    )
    prior_incidents = incidents.where(~is_withdrawn).join(
        probe_ids, "source_id", "anti"
    )
    to_reopen = prior_incidents.where("resolved").join(
        recoveries, [*ENDPOINT_KEYS, "resolved_time"], "semi"
    )
    initial_state = union_all(
        prior_incidents.where(~col("resolved")),
        to_reopen.withColumn("resolved", lit(False)),
    )
    replayed = stage(backlog_changes(probes, initial_state)).rows

    outcome = struct("resolved", "resolved_time", is_withdrawn.alias("withdrawn"))
    stored = incidents.select(
        "alert_id", (col("version") + 1).alias("version"), outcome.alias("stored")
    )
    final_state = last_per_key(replayed, ["alert_id"], ["version"]).drop("version")
    revised = (
        final_state.join(stored, "alert_id")
        .where(outcome != col("stored"))
        .drop("stored")
    )
    obsolete = (
        incidents.where(~is_withdrawn)
        .join(probe_ids, "source_id", "semi")
        .join(replayed, "alert_id", "anti")
    )
    withdrawn = obsolete.withColumns(
        {"version": col("version") + 1, "withdrawn": lit(True)}
    )
    return union_all(replayed.join(incidents, "alert_id", "anti"), revised, withdrawn)


def _build_resolution_changes(incidents: DataFrame) -> DataFrame:
    resolution_columns = {
        "version": col("version") + 1,
        "resolved": lit(True),
        "resolved_time": col("resolver.ts"),
    }
    return incidents.withColumns(resolution_columns).drop("resolver")


def apply_updates(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply partial ``updates`` and return the matched incidents with ``update_count`` and ``changed``.

    Each field takes its latest non-null value, ordered by ``sent_at`` and ``update_id``, unless that
    update was already ``applied``. The version is incremented only if a value changes.
    """
    fields = ("resolved", "resolved_time")

    def get_latest_pending_value(name: str) -> Column:
        sort_key = when(isnotnull(name), struct("sent_at", "update_id"))
        return max_by(when(~col("applied"), col(name)), sort_key).alias(name)

    merged_updates = (
        updates.distinct()
        .groupBy("alert_id")
        .agg(
            count("*").alias("update_count"),
            struct(*map(get_latest_pending_value, fields)).alias("update"),
        )
    )
    new_values = {name: coalesce(f"update.{name}", name) for name in fields}
    changed = greatest(
        *(~value.eqNullSafe(col(name)) for name, value in new_values.items())
    )
    version_columns = {
        "changed": changed,
        "version": col("version") + changed.cast("int"),
    }
    return (
        incidents.join(merged_updates, "alert_id")
        .withColumns(new_values | version_columns)
        .drop("update")
    )
