"""Tests for the jobs that open, resolve and update incidents, including crash recovery and idempotency."""

import random
from pathlib import Path

import pytest

from tests.support import time_at, list_data_files, create_df, sort_nulls_first, rows
from wardlog import schemas
from wardlog.cluster import files
from wardlog.jobs.incidents import (
    UPDATE_CONFLICT_REASON,
    apply_pending_probes,
    merge_updates,
    run_availability_rule,
)
from wardlog.rules.alerts import OUTAGE
from wardlog.storage.change_log import AlertStore
from wardlog.storage.table import Table


def store_open_incidents(store, hosts):
    defaults = {
        "version": 0,
        "kind": OUTAGE,
        "port": 80,
        "resolved": False,
        "message": "down",
    }
    outages = [
        defaults | {"alert_id": f"i{n}", "host": host, "ts": time_at(n - 100)}
        for n, host in enumerate(hosts)
    ]
    usb_alert = {
        "alert_id": "other",
        "version": 0,
        "kind": "usb",
        "host": "web",
        "ts": time_at(-1),
        "message": "usb",
    }
    store.alerts.compact(
        imported=create_df(store.spark, schemas.ALERT_LOG, [*outages, usb_alert])
    )


def probes(spark, results):
    records = [
        (n, time_at(second), host, 80, is_up)
        for n, (second, host, is_up) in enumerate(results)
    ]
    return create_df(spark, schemas.PROBES, records * 2)


def collect_incidents(store):
    return rows(store.alerts.current(OUTAGE), "host", "ts", "resolved_time")


def reference_apply_probes(existing_incidents, results):
    incidents = [list(incident) for incident in existing_incidents]
    for second, host, is_up in results:
        open_incidents = [
            incident
            for incident in incidents
            if incident[0] == host and incident[2] is None
        ]
        if is_up and open_incidents:
            open_incidents[0][2] = time_at(second)
        elif is_up is False and not open_incidents:
            incidents.append([host, time_at(second), None])
    return sort_nulls_first(map(tuple, incidents))


def test_run_resolves_only_oldest_incident_and_is_idempotent(spark, store):
    store_open_incidents(store, ["web", "web", "web-1"])
    probes_df = probes(
        spark,
        [(10, "web", False), (20, "web", True), (30, "web", None), (60, "db", False)],
    )

    run_availability_rule(probes_df, store, time_at(60))
    files_before_rerun = list_data_files(store.root)
    rerun_df = run_availability_rule(probes_df, store, time_at(60))

    assert collect_incidents(store) == [
        ("db", time_at(60), None),
        ("web", time_at(-100), time_at(20)),
        ("web", time_at(-99), None),
        ("web-1", time_at(-98), None),
    ]
    assert rerun_df.isEmpty()
    assert list_data_files(store.root) == files_before_rerun
    assert rows(store.alerts.current("usb"), "alert_id", "version") == [("other", 0)]


def test_run_resolves_incident_opened_by_earlier_run(spark, store):
    probes_df = probes(
        spark, [(60, "web", False), (120, "web", False), (180, "web", True)]
    )

    for tick in (60, 120, 180):
        run_availability_rule(probes_df, store, time_at(tick))

    assert collect_incidents(store) == [("web", time_at(60), time_at(180))]


def test_overlapping_catch_up_batches_match_sequential_processing(spark, store):
    rng = random.Random(1)
    results = [
        (900 * (n // 2), rng.choice("abc"), rng.choice([True, False, None]))
        for n in range(90)
    ]
    store_open_incidents(store, "a" * 7 + "bd")
    expected = reference_apply_probes(collect_incidents(store), results)

    for probe_count in (20, 90, 90):
        apply_pending_probes(probes(spark, results[:probe_count]), store)

    assert collect_incidents(store) == expected


def test_catch_up_recovers_from_partial_write(spark, store, monkeypatch):
    results = [(1, "a", True), (2, "b", False), (3, "b", True), (4, "c", False)]
    store_open_incidents(store, "aa")
    expected = reference_apply_probes(collect_incidents(store), results)
    original_load = AlertStore.load

    def load_partially_then_fail(alert_store, kind, alerts):
        original_load(alert_store, kind, alerts.where("version = 1"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AlertStore, "load", load_partially_then_fail)
        apply_pending_probes(probes(spark, results), store)
    apply_pending_probes(probes(spark, results), store)

    assert collect_incidents(store) == expected
    assert store.alerts.log(OUTAGE).count() == 6


def test_updates_preserve_other_fields_and_are_idempotent(spark, store):
    store_open_incidents(store, ["web", "db"])
    records = [
        (1, "i0", time_at(1), True, time_at(5)),
        (2, "i0", time_at(1), False, None),
        (3, "i1", time_at(1), None, None),
        (4, "other", time_at(1), True, None),
        (5, "unknown", time_at(1), True, None),
    ]

    for _ in range(2):
        merge_updates(create_df(spark, schemas.INCIDENT_UPDATES, records * 2), store)

    assert rows(
        store.alerts.current(),
        "alert_id",
        "version",
        "message",
        "resolved",
        "resolved_time",
    ) == [
        ("i0", 1, "down", False, time_at(5)),
        ("i1", 0, "down", False, None),
        ("other", 0, "usb", None, None),
    ]
    assert rows(store.unmatched_updates.read(), "update_id") == [(4,), (5,)]


def test_backlog_is_applied_after_scheduled_run(spark, store):
    backlog_df = probes(
        spark, [(10, "web", False), (600, "web", True), (3600, "web", True)]
    )

    run_availability_rule(backlog_df, store, time_at(3600))
    apply_pending_probes(backlog_df, store)

    assert collect_incidents(store) == [("web", time_at(10), time_at(600))]
    assert apply_pending_probes(backlog_df, store).isEmpty()


def test_out_of_order_probes_match_in_order_processing(spark, store):
    rng = random.Random(2)
    results = [
        (900 * (n // 4), rng.choice("abcdefgh"), rng.choice([True, False, False]))
        for n in range(400)
    ]
    store_open_incidents(store, "a" * 9 + "bbz")
    expected = reference_apply_probes(collect_incidents(store), results)
    arrival_order = rng.sample(range(400), 400)

    for probe_count in (100, 250, 400):
        apply_pending_probes(
            probes(spark, results).where(
                f"probe_id IN {tuple(arrival_order[:probe_count])}"
            ),
            store,
        )

    assert collect_incidents(store) == expected


def test_update_is_applied_once_and_not_reverted_by_late_probe(spark, store):
    store_open_incidents(store, ["web"])
    results = [(10, "web", True), (60, "web", True), (5, "web", False)]
    reopen_update_df = create_df(
        spark, schemas.INCIDENT_UPDATES, [(1, "i0", time_at(20), False, None)]
    )

    apply_pending_probes(probes(spark, results[:1]), store)
    merge_updates(reopen_update_df, store)
    apply_pending_probes(probes(spark, results), store)
    merge_updates(reopen_update_df, store)

    assert rows(
        store.alerts.current(OUTAGE), "version", "resolved", "resolved_time"
    ) == [(3, True, time_at(60))]
    assert rows(store.refused_probes.read(), "probe_id", "reason") == [
        (2, UPDATE_CONFLICT_REASON)
    ]


def test_run_after_thousands_of_ticks_does_not_scan_history(spark, store, monkeypatch):
    journal_dir = Path(store.root) / "availability_journal" / ("0" * 12) / ("0" * 12)
    for number in range(3000):
        (
            journal_dir / f"{number // 100:012d}" / f"snapshot={number:012d}-abandoned"
        ).mkdir(parents=True)
    probes_df = probes(spark, [(60, "web", False), (120, "web", False)])
    run_availability_rule(probes_df, store, time_at(60))
    listed_names = []
    original_child_names = files.child_names

    def spy_child_names(session, path):
        listed_names.extend(names := original_child_names(session, path))
        return names

    with monkeypatch.context() as patch:
        patch.setattr(files, "child_names", spy_child_names)
        patch.delattr(Table, "read")
        run_availability_rule(probes_df, store, time_at(120))

    assert len(listed_names) < 100
    assert collect_incidents(store) == [("web", time_at(60), None)]
