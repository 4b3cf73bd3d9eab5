"""Run the detection rules and append their alerts to the alert store."""

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from wardlog.cluster.concurrency import run_concurrently
from wardlog.cluster.scratch import stage
from wardlog.jobs.ingest import ingest_beats, ingest_probes, ingest_syslog
from wardlog.operators.frames import bounded_tasks, cached
from wardlog.parsing.responses import explode_host_buckets, parse_responses
from wardlog.parsing.syslog import STRICT, Dialect
from wardlog.rules import availability, evidence, responses, ssh, usb
from wardlog.rules.alerts import OUTAGE, SSH, USB
from wardlog.storage.store import Store
from wardlog.storage.table import Table


def run_ssh_rule(
    events: DataFrame,
    store: Store,
    tick: datetime | None = None,
    rule: ssh.BurstRule = ssh.DEPLOYED_RULE,
) -> None:
    """Raise SSH burst alerts for one tick, or replay all ticks if ``tick`` is None."""
    with (
        bounded_tasks(events.select("host", "rhost")) if tick is None else nullcontext()
    ):
        store.alerts.append(SSH, ssh.build_burst_alerts(events, tick, rule))


def run_usb_rule(
    events: DataFrame,
    store: Store,
    tick: datetime | None = None,
    max_hosts: int | None = usb.MAX_HOSTS,
) -> None:
    """Raise USB alerts from flattened Windows events for one tick, or replay all ticks if ``tick`` is None."""
    store.alerts.append(USB, usb.usb_alerts(events, tick, max_hosts))


def record_outage_history(probes: DataFrame, store: Store) -> None:
    """Store every incident in a probe history. A later run over a longer history can resolve open incidents."""
    with bounded_tasks(probes):
        store.alerts.append(
            OUTAGE,
            availability.history_to_changes(availability.build_outage_history(probes)),
        )


def detect_all(
    raw_syslog: DataFrame,
    raw_beats: DataFrame,
    probes: DataFrame,
    store: Store,
    dialect: Dialect = STRICT,
    rule: ssh.BurstRule = ssh.DEPLOYED_RULE,
    max_usb_hosts: int | None = usb.MAX_HOSTS,
) -> None:
    """Ingest the three feeds and replay every rule over the stored data."""

    def process_syslog() -> None:
        ingest_syslog(raw_syslog, store, dialect)
        run_ssh_rule(store.syslog.read(), store, rule=rule)

    def process_beats() -> None:
        ingest_beats(raw_beats, store)
        run_usb_rule(store.beats.read(), store, max_hosts=max_usb_hosts)

    def process_probes() -> None:
        ingest_probes(probes, store)
        record_outage_history(store.probes.read(), store)

    with bounded_tasks(raw_syslog, raw_beats, probes):
        run_concurrently(store.spark, process_syslog, process_beats, process_probes)


def archive_alert_evidence(
    syslog_events: DataFrame,
    beats: DataFrame,
    probes: DataFrame,
    store: Store,
    rule: ssh.BurstRule = ssh.DEPLOYED_RULE,
    max_usb_hosts: int | None = usb.MAX_HOSTS,
) -> None:
    """Copy the source rows of every SSH, USB and outage alert to tables exempt from the retention policy."""

    def archive(table: Table, df: DataFrame) -> None:
        with stage(df) as staged_df:
            table.load(staged_df)

    run_concurrently(
        store.spark,
        lambda: archive(store.ssh_evidence, evidence.ssh_evidence(syslog_events, rule)),
        lambda: archive(
            store.usb_evidence, evidence.usb_evidence(beats, max_usb_hosts)
        ),
        lambda: archive(store.outage_evidence, evidence.outage_evidence(probes)),
    )


def quarantine_invalid_responses(parsed_responses: DataFrame, store: Store) -> None:
    """Quarantine saved search responses that are missing the host bucket list."""
    store.unreadable_responses.append_new(parsed_responses.where(isnull("buckets")))


def raise_alerts_from_responses(raw_responses: DataFrame, store: Store) -> None:
    """Raise SSH and USB alerts from saved search responses."""
    with cached(parse_responses(raw_responses)) as parsed_responses:
        quarantine_invalid_responses(parsed_responses, store)
        buckets = explode_host_buckets(parsed_responses)
        run_concurrently(
            store.spark,
            lambda: store.alerts.append(SSH, responses.build_ssh_alerts(buckets)),
            lambda: store.alerts.append(USB, responses.usb_alerts(buckets)),
        )
