"""Tests for parsing each type of syslog line. All log lines are synthetic."""

import pytest

from tests.support import time_at, create_df, get_physical_plan, rows
from wardlog import schemas
from wardlog.parsing.envelope import DAEMON_ENVELOPE, parse_envelope
from wardlog.parsing.routing import route_by_priority
from wardlog.parsing.syslog import LENIENT, STRICT, drop_noise, normalize
from wardlog.sources.feeds import RAW_SYSLOG

PAM_FAILURE_MESSAGE = "pam_unix(sshd:auth): authentication failure; logname= uid=0 euid=0 tty=ssh ruser= rhost=192.0.2.1"
LOGIN_DETAILS = "alice from 192.0.2.1 port 4022 ssh2"
SUDO_PREFIX = "alice : TTY=pts/0 ; PWD=/home/alice ; USER=root ; COMMAND="

FAILED_LOGIN = {
    "authentication": "failure",
    "user_name": "alice",
    "rhost": "192.0.2.1",
    "port": "4022",
}
NULL_LOGIN_FIELDS = dict.fromkeys(FAILED_LOGIN)
PARSE_FAILED = {"parse_failed": True}

STRICT_PARSE_CASES = {
    f"srv1 sshd[101]: {PAM_FAILURE_MESSAGE}  user=alice": FAILED_LOGIN
    | {"port": None, "uid": "0", "logname": None},
    f"srv1 sshd[101]: {PAM_FAILURE_MESSAGE}": FAILED_LOGIN
    | {"user_name": "", "port": "", "tty": "ssh"},
    f"srv1 sshd[101]: Failed password for invalid user {LOGIN_DETAILS}": FAILED_LOGIN
    | {"uid": ""},
    f"srv1 sshd[101]: Failed password for {LOGIN_DETAILS}": FAILED_LOGIN
    | {"pid": "101", "host": "srv1"},
    f"srv1 sshd[]: Failed password for {LOGIN_DETAILS}": FAILED_LOGIN | {"pid": None},
    f"srv1 sshd[1]: message repeated 2 times: [ Failed password for {LOGIN_DETAILS}]": FAILED_LOGIN,
    f"srv1 sshd[1]: Accepted password for {LOGIN_DETAILS}": FAILED_LOGIN
    | {"authentication": "successful"},
    f"srv1 sshd[1]: Accepted publickey for {LOGIN_DETAILS}": NULL_LOGIN_FIELDS,
    f"srv1 sshd[1]: banner\nFailed password for {LOGIN_DETAILS}": NULL_LOGIN_FIELDS,
    f"srv1 sshd: Failed password for {LOGIN_DETAILS}": NULL_LOGIN_FIELDS | PARSE_FAILED,
    f"srv-1 sshd[1]: Failed password for {LOGIN_DETAILS}": PARSE_FAILED
    | {"host": "10.0.0.1", "program": None},
    "srv1 sshd[1]: input_userauth_request: invalid user alice": FAILED_LOGIN
    | {"rhost": "", "port": ""},
    "srv1 sshd[1]: Failed password for bob from 2001:db8::1 port 1 ssh2": {
        "rhost": "2001:db8::1"
    },
    "srv1 sshd[1]: Failed password for bob from a.test port 1 ssh2": PARSE_FAILED
    | {"authentication": "failure"},
    "srv1 sshd[1]: Connection closed by 192.0.2.1 port 4022 [preauth]": {
        "conn_state": "closed"
    },
    "srv1 sshd[1]: Connection closed by 192.0.2.1 port 4022": NULL_LOGIN_FIELDS
    | PARSE_FAILED,
    f"srv1 sshd[1]: Failed password for x Accepted password for {LOGIN_DETAILS}": FAILED_LOGIN
    | PARSE_FAILED,
    "srv1 sshd[1]: PAM 2 more authentication failures; x": {
        "noise_reason": "pam_summary"
    },
    "srv1 sshd[1]: pam_unix(sshd:auth): check pass: x": PARSE_FAILED
    | {"noise_reason": "check_pass"},
    "srv1 sshd[1]: pam_unix(sshd:auth): check pass; x": PARSE_FAILED
    | {"log_section": "auth-log"},
    f"srv1 sudo:   {SUDO_PREFIX}/bin/ls -l": {
        "user_name": "alice",
        "sudo_user": "root",
        "command": "/bin/ls -l",
    },
    f"srv1 sudo:   {SUDO_PREFIX}": {"user_name": "alice", "command": None},
    f"srv1 sudo:    {SUDO_PREFIX}/bin/ls": PARSE_FAILED | {"user_name": None},
    f"srv1 sudo:   {SUDO_PREFIX}tmux new-session": {
        "noise_reason": "sudo_session",
        "type": "throwaway",
    },
    "srv1 sudo": PARSE_FAILED | {"program": "sudo"},
    "srv1 sudoč: x": PARSE_FAILED | {"program": "sudo"},
    "srv1 systemd-logind[1]: New session 4 of user alice.": {
        "program": "systemd",
        "pid": None,
    },
}

LENIENT_PARSE_CASES = {
    f"srv-1.example sshd[1]: Failed password for {LOGIN_DETAILS}": FAILED_LOGIN
    | {"host": "srv-1.example"},
    f"srv1 sudo: {SUDO_PREFIX}tmux new-session": {"command": "tmux new-session"},
    "srv1 sudo: pam_unix(sudo:session): session closed": PARSE_FAILED
    | {"noise_reason": "sudo_session"},
    "srv1 sshd[1]: pam_unix(sshd:auth): check pass; x": PARSE_FAILED
    | {"noise_reason": "check_pass"},
}


def create_raw_syslog_df(spark, messages):
    return create_df(
        spark,
        schemas.RAW_SYSLOG,
        [(n, time_at(0), "10.0.0.1", text) for n, text in enumerate(messages)],
    )


@pytest.mark.parametrize(
    ("dialect", "readings"),
    [(STRICT, STRICT_PARSE_CASES), (LENIENT, LENIENT_PARSE_CASES)],
)
def test_parses_expected_fields_for_each_line_type(spark, dialect, readings):
    raw_df = create_raw_syslog_df(
        spark, [f"<38>Jul  9 10:00:01 {text}" for text in readings]
    )

    parsed_rows = normalize(raw_df, dialect).orderBy("line_id").collect()

    for row, fields in zip(parsed_rows, readings.values(), strict=True):
        expected = {"parse_failed": False, "noise_reason": None} | fields
        assert {name: row[name] for name in expected} == expected, row.message


def test_parses_long_line_without_truncation(spark):
    command = "x" * 300_000
    line = f"{'7' * 300_000} <38>Jul  9 10:00:01 srv1 sudo:   {SUDO_PREFIX}{command}"

    assert rows(normalize(create_raw_syslog_df(spark, [line])), "command") == [
        (command,)
    ]


def test_each_pattern_runs_once_per_line_without_a_shuffle(spark, recorded):
    physical_plan = get_physical_plan(
        drop_noise(normalize(RAW_SYSLOG.table(spark, recorded)))
    )

    assert physical_plan.count("regexp_replace(") == len(STRICT.shapes())
    assert "Exchange" not in physical_plan


@pytest.mark.parametrize(
    ("message", "destinations"),
    [
        ("<38>x", {"auth.log", "xconsole"}),
        ("<0>x", {"syslog", "kern.log", "emergency"}),
        ("<019>x", {"syslog", "mail.log", "mail.err", "xconsole"}),
        ("<59>x", {"syslog", "news.err", "news.notice", "xconsole"}),
        ("<192>x", set()),
        (" <38>x", set()),
        (None, set()),
    ],
)
def test_routes_messages_by_priority(spark, message, destinations):
    routed_df = route_by_priority(create_raw_syslog_df(spark, [message]))

    assert {row.destination for row in routed_df.collect()} == destinations | {
        "forward"
    }


def test_daemon_envelope_preserves_full_program_names(spark):
    messages = [
        "systemd-logind[7]: New session",
        "a[1]: b[]: ",
        "kernel: no process id",
    ]
    raw_rows = [
        (n, time_at(0), "10.0.0.1", f"<30>Jan  2 00:00:00 srv1 {text}")
        for n, text in enumerate(messages)
    ]

    parsed_df = parse_envelope(
        create_df(spark, schemas.RAW_SYSLOG, raw_rows), DAEMON_ENVELOPE
    )

    assert rows(
        parsed_df, "line_id", "host", "program", "pid", "msg", "parse_failed"
    ) == [
        (0, "srv1", "systemd-logind", "7", "New session", False),
        (1, "srv1", "a[1]: b", None, None, False),
        (2, "10.0.0.1", None, None, None, True),
    ]
