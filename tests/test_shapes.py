"""Tests that log patterns match their reference regexes and run in linear time. All log lines are synthetic."""

import random
import re
import time

import pytest
from pyspark.sql.functions import length

from tests.support import time_at, create_df, rows
from wardlog import schemas
from wardlog.analytics import attacks, sudo
from wardlog.parsing import sshd
from wardlog.parsing.envelope import DAEMON_ENVELOPE, parse_envelope
from wardlog.parsing.shapes import ANY, LogPattern
from wardlog.parsing.syslog import LENIENT, STRICT, normalize

OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
TOKEN_PATTERNS = {
    "int": r"([+-]?\d+)",
    "word": r"(\b\w+\b)",
    "name": r"([a-zA-Z0-9._-]+)",
    "any": r"([^\n]*)",
    "stamp": r"([A-Z][a-z]{2} +\d{1,2} \d{2}:\d{2}:\d{2})",
    "ip": rf"((?:{OCTET}\.){{3}}{OCTET}\b|[0-9A-Fa-f]*:[0-9A-Fa-f:]*:[0-9A-Fa-f.]*)",
}
SYSLOG_HEADER = "<38>Jan  2 00:00:01 srv1 "
SUDO_TEMPLATE = "{name} : TTY={any} ; PWD={any} ; USER={name} ; COMMAND={any}"
PAM_TEMPLATE = (
    "{word}; logname={any} uid={int} euid={int} tty={word} ruser={any} rhost={ip}"
)
SUDO_FRAGMENTS = [
    ":   a : TTY=",
    ": bb : TTY=",
    " ; PWD=",
    " ; USER=r ; COMMAND=",
    " ; USER=",
    " ; COMMAND=",
]
PAM_FRAGMENTS = [
    " a; logname=",
    " uid=0 euid=-1 tty=s ruser=",
    " rhost=1.2.3.4",
    " rhost=::1  user=u",
    "  user=",
    " uid=",
]


@pytest.mark.parametrize(
    ("shape", "plain", "pieces"),
    [
        (STRICT.sudo, ":   " + SUDO_TEMPLATE, SUDO_FRAGMENTS),
        (LENIENT.sudo, ": +" + SUDO_TEMPLATE, SUDO_FRAGMENTS),
        (sshd.PAM_UNKNOWN.shape, PAM_TEMPLATE, PAM_FRAGMENTS),
        (sshd.PAM_KNOWN.shape, PAM_TEMPLATE + "  user={name}", PAM_FRAGMENTS),
        (
            sshd.CLOSED.shape,
            "Connection {any} by {ip} port {int} ",
            ["Connection ", " by ::1 port 2 ", " by 1.2.3.4"],
        ),
        (
            DAEMON_ENVELOPE,
            r"{int}>{stamp} {word} {any}\[{int}?\]: {any}",
            [SYSLOG_HEADER, "[7]: ", "[]: ", "[", "]: "],
        ),
    ],
    ids=["sudo", "lenient sudo", "pam", "pam with user", "closed", "daemon"],
)
def test_capture_groups_match_reference_regex(spark, shape, plain, pieces):
    rng = random.Random(1)
    reference_regex = re.compile(plain.format(**TOKEN_PATTERNS), re.ASCII)
    texts = [
        "".join(
            rng.choices([*pieces * 3, "x", "5", " ", "é", "\n"], k=rng.randint(1, 18))
        )
        for _ in range(4000)
    ]
    matches = [
        (index, reference_regex.search(text)) for index, text in enumerate(texts)
    ]
    expected = [
        (index, *(capture or None for capture in match.groups()))
        for index, match in matches
        if match
    ]

    extracted_df = shape.extract(
        create_df(spark, "number INT, text STRING", list(enumerate(texts))), "text"
    )

    assert 400 < len(expected) < 3600
    assert rows(extracted_df, "number", *shape.fields) == expected


def test_megabyte_near_matches_do_not_cause_catastrophic_backtracking(spark):
    fragment_by_prefix = {
        "sudo": ":   a : TTY= ; PWD=",
        "sudo: a : no ; TTY=1 ; PWD= ; COMMAND=": " ; USER=a ; ",
        "sshd[1]: pam_unix(sshd:auth):": " a; logname= uid=0 euid=0 tty=s ruser=",
        "sshd[1]: pam_unix(sshd:auth): user=": " a; logname= uid=0 euid=0 tty=s ruser= rhost=::",
        "sshd[1]: ": "Connection closed by :::",
        "kernel: drop DPT=": " SRC=::1",
        "cron ": SYSLOG_HEADER,
    }
    messages = [
        SYSLOG_HEADER + prefix + fragment * (1_000_000 // len(fragment))
        for prefix, fragment in fragment_by_prefix.items()
    ]
    raw_df = create_df(
        spark,
        schemas.RAW_SYSLOG,
        [(n, time_at(0), "10.0.0.1", text) for n, text in enumerate(messages)],
    )
    start_time = time.monotonic()

    parsed_rows = rows(normalize(raw_df), "line_id", "parse_failed", length("message"))
    assert parsed_rows == [(n, n < 5, len(text)) for n, text in enumerate(messages)]
    assert rows(
        parse_envelope(raw_df, DAEMON_ENVELOPE).where("NOT parse_failed"), "line_id"
    ) == [(2,), (3,), (4,)]
    assert (
        rows(sudo.find_denied_commands(raw_df))
        == rows(attacks.detect_firewall_scans(raw_df, normalize(raw_df.limit(0)), 1))
        == []
    )
    assert time.monotonic() - start_time < 60


def test_rejects_pattern_that_cannot_run_in_linear_time():
    with pytest.raises(ValueError, match="linear"):
        LogPattern("shape", f"a({ANY})b({ANY})c({ANY})d", ("x", "y", "z")).attempt(
            "text"
        )
