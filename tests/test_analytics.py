"""Boundary tests for investigations and reports, with hand-computed expected results. All logs are synthetic."""

import pytest

from tests.support import (
    time_at,
    make_event,
    create_events_df,
    create_df,
    add_sequential_ids,
    rows,
)
from wardlog import schemas
from wardlog.analytics import (
    attacks,
    logins,
    outages,
    resends,
    rule_review,
    senders,
    sudo,
    usb,
    volume,
    windows,
)
from wardlog.rules import evidence

HOUR, DAY = 3600, 86_400
YESTERDAY = time_at(-1).date()
TODAY = time_at(0).date()
SUCCESSFUL_LOGIN = {"authentication": "successful"}
FAILED_PASSWORD = "Failed password for bob from 192.0.2.1 port 22 ssh2"


def create_raw_syslog_df(spark, *records):
    """Build a raw syslog DataFrame with every row duplicated.

    Each record is the text after the syslog timestamp, or a ``(receipt time in seconds, text)`` tuple.
    """
    timed_records = (
        record if isinstance(record, tuple) else (0, record) for record in records
    )
    raw_rows = [
        (n, time_at(second), "10.0.0.1", f"<4>Jan  2 00:00:00 {text}")
        for n, (second, text) in enumerate(timed_records)
    ]
    return create_df(spark, schemas.RAW_SYSLOG, raw_rows * 2)


def probes(spark, **results_by_host):
    """Build a probes DataFrame from each host's ``(seconds, is_up)`` pairs, with every row duplicated."""
    records = [
        (time_at(second), host, 80, is_up)
        for host in results_by_host
        for second, is_up in results_by_host[host]
    ]
    return create_df(
        spark, schemas.PROBES, [(n, *record) for n, record in enumerate(records)] * 2
    )


def windows_event(seconds, event_id, **overrides):
    defaults = {
        "type": "wineventlog",
        "host": "pc1",
        "log_name": "Security",
        "collected_at": time_at(seconds),
    }
    return defaults | {"ts": time_at(seconds), "event_id": event_id} | overrides


def create_windows_events_df(spark, records):
    return create_df(
        spark,
        schemas.STORED_BEATS.replace("beat_id", "entry_id"),
        add_sequential_ids(records, "entry_id"),
    )


def test_password_spray_requires_five_accounts_in_one_clock_hour(spark):
    same_hour = [
        make_event(n * 899, user_name=f"u{n}", host=f"h{n % 2}") for n in range(5)
    ]
    across_hours = [
        make_event(n * 900, user_name=f"u{n}", rhost="other") for n in range(5)
    ]
    missing_user = [make_event(1, user_name=name, rhost="other") for name in ("", None)]

    sprays_df = attacks.detect_password_sprays(
        create_events_df(
            spark, [*same_hour, same_hour[0], *across_hours, *missing_user]
        )
    )

    assert rows(sprays_df) == [(time_at(0), "192.0.2.1", 5, 2, 6)]


def test_distributed_attack_window_excludes_events_exactly_one_hour_old(spark):
    failures = [
        make_event(0, rhost="first"),
        *(make_event(3001, rhost=f"r{n}") for n in range(4)),
    ]
    assert rows(
        attacks.detect_distributed_attacks(create_events_df(spark, failures)),
        "ts",
        "remote_count",
    ) == [(time_at(3300), 5)]


def test_slow_brute_force_stays_below_burst_threshold(spark):
    def make_failures(rhost, hourly_counts):
        return [
            make_event(hour * HOUR, rhost=rhost)
            for hour, count in enumerate(hourly_counts)
            for _ in range(count)
        ]

    events = (
        make_failures("slow", [9, 7, 1, 1, 1, 1])
        + make_failures("burst", [10, 6, 1, 1, 1, 1])
        + make_failures("brief", [4] * 5)
    )

    assert rows(attacks.detect_slow_brute_force(create_events_df(spark, events))) == [
        ("srv1", "slow", 20, 6, 9, time_at(0), time_at(5 * HOUR))
    ]


def test_campaigns_cluster_transitively_on_three_shared_rare_usernames(spark):
    usernames_by_rhost = {"a": "123", "b": "123456", "c": "456", "d": "12"}
    events = [
        make_event(0, rhost=rhost, user_name=name)
        for rhost in usernames_by_rhost
        for name in usernames_by_rhost[rhost]
    ]
    assert rows(attacks.cluster_attack_campaigns(create_events_df(spark, events))) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
    ]


def test_firewall_scan_requires_blocked_packets_to_five_targets(spark):
    def make_firewall_line(action, source, host, port):
        return f"web-{host} kernel: [1.5] {action} IN=eth0 SRC=192.0.2.{source} PROTO=TCP DPT={port}"

    raw_df = create_raw_syslog_df(
        spark,
        *(make_firewall_line("[UFW BLOCK]", 1, 0, port) for port in range(5)),
        *(make_firewall_line("REJECT", 2, host, 22) for host in range(5)),
        *(make_firewall_line("[UFW ALLOW]", 3, host, 443) for host in range(5)),
        *(
            make_firewall_line("drop", 4, host, port)
            for host in range(3)
            for port in range(3)
        ),
        *(
            make_firewall_line("drop", 5, host, port)
            for host in range(2)
            for port in (22, 22, 23)
        ),
    )

    scans_df = attacks.detect_firewall_scans(
        raw_df, create_events_df(spark, [make_event(5), make_event(-1)])
    )

    assert rows(scans_df) == [
        (TODAY, "192.0.2.1", 5, 1, 5, 5, 1),
        (TODAY, "192.0.2.2", 5, 5, 1, 5, 0),
        (TODAY, "192.0.2.4", 9, 3, 3, 9, 0),
    ]


def test_parses_sudo_denials_with_extra_fields(spark):
    raw_df = create_raw_syslog_df(
        spark,
        "srv1 sudo: eve : user NOT in sudoers ; TTY=pts/0 ; PWD=/ ; USER=root ; GROUP=adm ; ENV=A=1 ; COMMAND=ls ; x",
        "srv1 sudo:  bob : command not allowed ; PWD=/ ; USER=db ; COMMAND=id",
        "srv1 sudo: amy : TTY=pts/0 ; PWD=/ ; USER=root ; COMMAND=id",
    )
    assert rows(
        sudo.find_denied_commands(raw_df), "user_name", "reason", "sudo_user", "command"
    ) == [
        ("bob", "command not allowed", "db", "id"),
        ("eve", "user NOT in sudoers", "root", "ls ; x"),
    ]


def test_login_counts_include_repeats_and_non_ascii_names_but_ignore_log_injection(
    spark,
):
    raw_df = create_raw_syslog_df(
        spark,
        "srv1 sshd[1]: Accepted publickey for žiga from ::1 port 1 ssh2",
        "srv1 sshd[1]: message repeated 3 times: [ Accepted password for žiga from ::1 port 1 ssh2]",
        "srv1 sshd[1]: Invalid user x: Accepted password for root from ::1 port 1 ssh2",
    )
    assert rows(logins.count_logins_by_method(raw_df)) == [
        ("žiga", 1, 3, 1, time_at(0))
    ]


def test_connection_session_allows_gap_of_exactly_two_minutes(spark):
    events = [
        make_event(0, pid="7", user_name="", port="22"),
        make_event(120, pid="7", **SUCCESSFUL_LOGIN),
        make_event(240.001, pid="7", rhost=None, port=""),
    ]
    assert rows(
        logins.connections(create_events_df(spark, events)).drop("host", "pid")
    ) == [
        (time_at(0), time_at(120), 2, "192.0.2.1", "alice", 1, "successful"),
        (time_at(240.001), time_at(240.001), 1, None, "alice", 0, "failure"),
    ]


def test_new_login_sources_break_timestamp_ties_by_line_id(spark):
    events = [
        make_event(0, rhost=rhost, **SUCCESSFUL_LOGIN)
        for rhost in ("home", "cafe", "home", "", "hotel")
    ]
    new_sources_df = logins.find_new_login_sources(create_events_df(spark, events))
    assert rows(new_sources_df, "rhost", "known_addresses", "previous_rhost") == [
        ("cafe", 1, "home"),
        ("hotel", 2, "home"),
    ]


def test_lateral_movement_requires_strictly_increasing_timestamps(spark):
    hops = [
        (10, "192.0.2.1", "a"),
        (10, "a", "too_early"),
        (11, "a", "b"),
        (12, "b", "c"),
        (13, "c", "a"),
    ]
    events = [make_event(0)] * 10 + [
        make_event(second, rhost=source, sender_ip=target, **SUCCESSFUL_LOGIN)
        for second, source, target in hops
    ]
    reached_hosts = rows(
        logins.trace_lateral_movement(create_events_df(spark, events)),
        "sender_ip",
        "reached_at",
        "is_entry",
    )
    assert reached_hosts == [
        ("a", time_at(10), True),
        ("b", time_at(11), False),
        ("c", time_at(12), False),
    ]


def test_uptime_splits_at_midnight_and_carries_state_forward_five_minutes(spark):
    uptime_df = outages.compute_daily_uptime(
        probes(spark, web=[(-100, True), (20, None), (60, True), (60, False)])
    )
    assert rows(uptime_df.drop("host", "port")) == [
        (YESTERDAY, 100, 0, 1),
        (TODAY, 60, 300, pytest.approx(1 / 6)),
    ]


def test_flapping_requires_six_state_changes_in_under_thirty_minutes(spark):
    def make_alternating_results(last_second):
        return [
            (second, n % 2 == 0)
            for n, second in enumerate([-5, 0, 1, 2, 3, 4, last_second])
        ]

    flapping_df = outages.detect_flapping_endpoints(
        probes(
            spark,
            fast=make_alternating_results(1799),
            slow=make_alternating_results(1800),
        )
    )
    assert rows(flapping_df) == [("fast", 80, 6, 6, time_at(1799))]


def test_timeline_rounds_outage_start_up_to_next_minute(spark):
    timeline_df = outages.build_outage_timeline(
        probes(
            spark,
            web=[(0, True), (1, False), (180, True)],
            db=[(61, False), (62, True)],
        )
    )
    assert rows(timeline_df) == [
        (time_at(0), 0, 0, 0, 0),
        (time_at(60), 1, 1, 1, 0),
        (time_at(120), 1, 1, 1, 1),
        (time_at(180), 0, 0, 0, 1),
    ]


def test_incident_reports_break_ties_by_id_and_skip_negative_durations(spark):
    defaults = {"kind": "outage", "host": "web", "port": 80, "ts": time_at(0)}
    resolved_times = {
        "b": None,
        "a": None,
        "c": time_at(10),
        "d": time_at(30),
        "e": time_at(-1),
    }
    records = [
        defaults | {"alert_id": alert_id, "resolved": bool(end), "resolved_time": end}
        for alert_id, end in resolved_times.items()
    ]
    alerts_df = create_df(spark, schemas.ALERT_LOG, records)

    assert rows(outages.get_incident_queue(alerts_df), "open_count", "alert_id") == [
        (2, "a")
    ]
    stats_df = outages.compute_recovery_stats(alerts_df)
    assert rows(stats_df, "incidents", "recovered", "mean_seconds", "max_seconds") == [
        (5, 2, 20, 30)
    ]


def test_finds_leading_interior_and_trailing_coverage_gaps(spark):
    web_results = [
        (0, None),
        (60, True),
        (61, None),
        (119.9, False),
        (130, None),
        (240, True),
    ]
    gaps_df = outages.find_coverage_gaps(
        probes(spark, web=web_results, db=[(360, True)])
    )
    assert rows(gaps_df.drop("host", "port")) == [
        (time_at(0), time_at(60), 1, 1, None, True, False),
        (time_at(120), time_at(240), 2, 1, False, True, False),
        (time_at(300), time_at(420), 2, 0, True, None, True),
    ]


def test_outage_evidence_includes_failed_probes_and_recovery_probe(spark):
    states = [True, False, None, False, True, True, False]
    evidence_df = evidence.outage_evidence(
        probes(spark, web=[(0, state) for state in states])
    )

    alert_by_probe = dict(rows(evidence_df, "probe_id", "alert_id"))
    assert list(alert_by_probe) == [1, 3, 4, 6]
    assert (
        alert_by_probe[1] == alert_by_probe[3] == alert_by_probe[4] != alert_by_probe[6]
    )


def test_ssh_rule_review_reports(spark):
    burst = [make_event(300, rhost=rhost) for rhost in "ba" * 5]
    events_df = create_events_df(
        spark,
        [
            *burst,
            *[make_event(300, host="busy", **SUCCESSFUL_LOGIN)] * 10,
            make_event(0, rhost=None),
        ],
    )

    assert rows(rule_review.find_failure_bursts(events_df)) == [
        (time_at(tick), "srv1", 10, 2, "a", True) for tick in (300, 600)
    ]
    assert rows(rule_review.sweep_thresholds(events_df, (10, 11))) == [
        (10, False, 4, 2, 40),
        (10, True, 2, 1, 20),
        (11, False, 0, 0, 0),
        (11, True, 0, 0, 0),
    ]
    sessions_df = rule_review.sessionize_burst_alerts(events_df).where("host = 'srv1'")
    assert rows(sessions_df) == [("srv1", time_at(300), time_at(600), 2, 10, 10, 2)]
    assert evidence.ssh_evidence(events_df).count() == 40


def test_repeated_message_is_weighted_by_repeat_count(spark):
    repeated_message = f"message repeated 4 times: [ {FAILED_PASSWORD}]"
    raw_df = create_raw_syslog_df(
        spark, f"srv1 sshd[1]: {FAILED_PASSWORD}", f"srv1 sshd[1]: {repeated_message}"
    )
    assert rows(
        rule_review.count_failed_password_attempts(raw_df), "line_count", "attempts"
    ) == [(2, 5)]


def test_usb_alerts_are_missed_when_late_or_over_cap(spark):
    on_time_events = [
        windows_event(1, 2003, host=f"pc{n:02d}", collected_at=time_at(60))
        for n in range(11)
    ]
    events_df = create_windows_events_df(
        spark,
        [
            *on_time_events,
            windows_event(1, 2003, host="late", collected_at=time_at(60.001)),
        ],
    )
    assert rows(rule_review.find_missed_usb_alerts(events_df), "host", "reason") == [
        ("late", "late"),
        ("pc10", "cap"),
    ]


def test_resends_are_chained_across_gaps_of_at_most_100_ms(spark):
    receipt_times = [1, 1.1, 1.2, 1.301, 1.301, 2, 3, 4, 5, 6]
    raw_df = create_raw_syslog_df(
        spark,
        *((second, f"srv1 sshd[1]: {FAILED_PASSWORD}") for second in receipt_times),
    )

    actual = rows(resends.find_resends_and_dependent_alerts(raw_df).drop("ts", "host"))

    expected_resends = [
        ("resend", 1, 0, None, None),
        ("resend", 2, 0, None, None),
        ("resend", 4, 3, None, None),
    ]
    assert actual == [("alert", None, None, 10, 7)] * 2 + expected_resends


def test_inactivity_gap_must_exceed_twelve_hours(spark):
    arrivals = [(0, "a"), (12 * HOUR, "a"), (DAY + 1, "a"), (12 * HOUR, "b")]
    raw_df = create_df(
        spark,
        schemas.RAW_SYSLOG,
        [(n, time_at(second), sender) for n, (second, sender) in enumerate(arrivals)],
    )
    gaps = rows(
        senders.find_inactivity_gaps(raw_df), "sender_ip", "silent_seconds", "ongoing"
    )
    assert gaps == [("a", 12 * HOUR + 1, False), ("b", 12 * HOUR + 1, True)]


def test_clock_skew_handles_year_rollover_and_parse_failures_include_example(spark):
    timestamps = ["Dec 31 23:59:59", "Jan  2 00:00:05", "Jan  2 00:00:09"]
    lines = [*(f"<4>{timestamp} srv1 cron: x" for timestamp in timestamps), None]
    raw_df = create_df(
        spark,
        schemas.RAW_SYSLOG,
        [(n, time_at(0), "a", line) for n, line in enumerate(lines)],
    )

    assert rows(senders.compute_clock_skew(raw_df)) == [("a", 3, -DAY - 1, 5, 9)]
    assert rows(senders.count_parse_failures(raw_df)) == [
        ("a", "envelope", 4, 1, 0.25, 3)
    ]


def test_reused_hostname_starts_new_period_and_shared_hostname_links_addresses(spark):
    hostname_events = [
        make_event(second, host=host)
        for second, host in [(0, "old"), (1, "new"), (1, "old"), (DAY, "old")]
    ]
    events_df = create_events_df(
        spark,
        [
            *hostname_events,
            make_event(0, host="new", sender_ip="10.0.0.2"),
            make_event(2, host="x", program=None),
        ],
    )

    history_df = (
        senders.build_hostname_history(events_df)
        .where("sender_ip = '10.0.0.1'")
        .drop("sender_ip")
    )
    assert rows(history_df) == [
        (1, "old", time_at(0), time_at(1), 1),
        (2, "new", time_at(1), time_at(1), 1),
        (3, "old", time_at(1), None, 2),
    ]
    assert (
        rows(
            senders.resolve_host_identities(events_df),
            "group_id",
            "name_count",
            "address_count",
        )
        == [("10.0.0.1", 2, 2)] * 4
    )


def test_device_ids_match_case_insensitively(spark):
    records = [
        (0, 2003, "pc1", "usb1"),
        (5, 2003, "pc1", "USB1"),
        (9, 2102, "pc1", "Usb1"),
    ]
    records += [
        (0, 2003, "pc2", "usb1"),
        (1, 2003, "pc3", "usb1"),
        (1, 2003, "pc3", None),
    ]
    events_df = create_windows_events_df(
        spark,
        [
            windows_event(*record[:2], host=record[2], device_id=record[3])
            for record in records
        ],
    )

    first_seen = rows(
        usb.compute_device_first_seen(events_df), "host", "event_count", "earlier_hosts"
    )
    assert first_seen == [("pc1", 2, 0), ("pc2", 1, 0), ("pc3", 1, 2)]
    assert rows(usb.build_device_sessions(events_df), "host", "duration_seconds") == [
        ("pc1", 9),
        ("pc2", None),
        ("pc3", None),
    ]


def test_usb_event_is_attributed_to_interactive_user(spark):
    events = [
        windows_event(0, 2003),
        windows_event(0, 4624, logon_type=2, target_user="amy"),
        windows_event(1, 4624, logon_type=3, target_user="service"),
        windows_event(2, 2003),
        windows_event(3, 4634, logon_type=2, target_user="amy"),
        windows_event(4, 2003),
    ]
    attributed_df = usb.attribute_events_to_users(
        create_windows_events_df(spark, events)
    )
    assert rows(attributed_df, "ts", "target_user") == [
        (time_at(0), "amy"),
        (time_at(2), "amy"),
        (time_at(4), None),
    ]


def test_volume_reports_distinguish_empty_address_from_null(spark):
    events_df = create_events_df(
        spark,
        [
            make_event(0),
            make_event(0, rhost=""),
            make_event(0, host="quiet", rhost=None, **SUCCESSFUL_LOGIN),
            make_event(-1),
        ],
    )

    assert rows(
        volume.get_top_hosts(events_df)
        .where(f"event_date = '{TODAY}'")
        .drop("event_date")
    ) == [
        ("quiet", 2, 1, 0, None, 0),
        ("srv1", 1, 2, 1, "", 1),
        ("srv1", 1, 2, 2, "192.0.2.1", 1),
    ]
    totals_df = (
        volume.build_volume_rollup(events_df)
        .where("grain IN ('day', 'total')")
        .drop("host", "program", "unparsed")
    )
    assert rows(totals_df) == [
        ("day", YESTERDAY, 1, 1, 0, 1),
        ("day", TODAY, 3, 2, 1, 1),
        ("total", None, 4, 3, 1, 1),
    ]


def test_logon_failures_are_deduplicated_unless_record_number_is_null(spark):
    def make_logon_failure(record_number, user="bob"):
        return windows_event(
            300, 4625, record_number=record_number, target_user=user, ip_address="-"
        )

    events_df = create_windows_events_df(
        spark,
        [*map(make_logon_failure, [1, 1, 1, None]), make_logon_failure(None, "BOB")],
    )
    assert rows(windows.detect_logon_bursts(events_df, limit=3)) == [
        (time_at(tick), "pc1", 3, 0, 1) for tick in (300, 600)
    ]


def test_record_gaps_are_computed_per_channel(spark):
    events = [
        windows_event(0, 1, record_number=number)
        for number in (1, 2, 2, 5, None, 3_000_000)
    ]
    gaps_df = windows.find_record_gaps(
        create_windows_events_df(
            spark, [*events, windows_event(0, 1, record_number=3, log_name="System")]
        )
    )
    assert rows(gaps_df.drop("host", "log_name")) == [
        (3, 4, 2),
        (6, 2_999_999, 2_999_994),
    ]
