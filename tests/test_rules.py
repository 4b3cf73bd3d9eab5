"""Tests for thresholds, window boundaries, limits and tie-breaking in the SSH and USB rules."""

import re
from datetime import datetime

import pytest

from tests.support import (
    time_at,
    make_event,
    create_events_df,
    create_df,
    get_physical_plan,
    rows,
)
from wardlog import schemas
from wardlog.rules import ssh
from wardlog.rules.ssh import BurstRule
from wardlog.sources.feeds import SYSLOG_EVENTS

TICK = time_at(600)


def collect_burst_alerts(spark, records, **rule_options):
    alerts = ssh.build_burst_alerts(
        create_events_df(spark, records), TICK, BurstRule(**rule_options)
    ).collect()
    return {
        alert.host: [tuple(entry) for entry in alert.connections] for alert in alerts
    }


def create_usb_events_df(spark, hosts, event_id=2003):
    defaults = {"ts": time_at(590), "type": "wineventlog", "event_id": event_id}
    return create_df(
        spark, schemas.STORED_BEATS, [defaults | {"host": host} for host in hosts]
    )


@pytest.mark.parametrize(
    ("tenth", "alerts"), [(0, False), (1e-6, True), (600, True), (600.000001, False)]
)
def test_window_excludes_start_and_includes_end(spark, tenth, alerts):
    records = [make_event(300)] * 9 + [make_event(tenth)]

    assert bool(collect_burst_alerts(spark, records)) == alerts
    assert (
        (TICK,) in rows(ssh.build_burst_alerts(create_events_df(spark, records)), "ts")
    ) == alerts


def test_addresses_are_sorted_by_count_then_name(spark):
    records = [
        make_event(1, rhost=rhost)
        for rhost in ["b"] * 3 + ["c"] * 4 + [""] * 3 + [None] * 9
    ]

    assert collect_burst_alerts(spark, records) == {
        "srv1": [("c", 4), ("", 3), ("b", 3)]
    }


def test_successful_logins_count_unless_failures_only_is_set(spark):
    records = [make_event(1, authentication="successful")] * 10

    assert collect_burst_alerts(spark, records) == {"srv1": [("192.0.2.1", 10)]}
    assert collect_burst_alerts(spark, records, failures_only=True) == {}


def test_counts_only_top_100_addresses(spark):
    alerts_df = ssh.build_burst_alerts(
        create_events_df(spark, [make_event(1, rhost=f"a{n}") for n in range(101)]),
        TICK,
    )

    assert rows(alerts_df, "event_count", "message") == [
        (100, "Failed SSH connections in last 10 min: 100 ")
    ]


def test_max_hosts_limit_can_hide_burst_when_other_hosts_are_busy(spark):
    unrelated_events = [
        make_event(1, host=f"busy{n}", program="CRON", rhost=None) for n in range(500)
    ] * 10
    records = unrelated_events + [make_event(1)] * 10

    assert collect_burst_alerts(spark, records) == {}
    assert list(collect_burst_alerts(spark, records, max_hosts=None)) == ["srv1"]


def test_replay_reports_burst_at_both_ticks_with_same_ids_as_single_runs(spark):
    burst_df = create_events_df(spark, [make_event(420)] * 10)

    single_run_alerts = [
        rows(ssh.build_burst_alerts(burst_df, tick), "ts", "alert_id")[0]
        for tick in (time_at(600), time_at(900))
    ]

    assert rows(ssh.build_burst_alerts(burst_df), "ts", "alert_id") == single_run_alerts


def test_run_scans_once_with_predicate_pushdown_and_column_pruning(spark, recorded):
    physical_plan = get_physical_plan(
        ssh.build_burst_alerts(SYSLOG_EVENTS.table(spark, recorded), TICK)
    )

    assert re.findall("ReadSchema: (.*)", physical_plan) == [
        "struct<ts:timestamp,host:string,rhost:string>"
    ]
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(ts.*GreaterThan\(ts", physical_plan
    )
    assert "WindowGroupLimit" in physical_plan


def test_rejects_tick_without_time_zone(spark):
    with pytest.raises(ValueError, match="time zone"):
        ssh.build_burst_alerts(create_events_df(spark, []), datetime(2025, 1, 2))


def test_schedule_computes_last_tick_and_window_dates():
    assert ssh.SCHEDULE.last_tick(time_at(599)) == time_at(300)
    assert ssh.SCHEDULE.dates_at(time_at(300)) == [
        time_at(-1).date(),
        time_at(0).date(),
    ]
