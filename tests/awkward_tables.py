"""Small synthetic tables full of edge cases: ties, boundary values, duplicates, nulls and corrupted text.

All log lines, accounts and addresses here are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import create_arrow_table, time_at
from wardlog.sources import feeds

HOSTNAMES = [
    "gate0",
    "gate0",
    "gate0",
    "web1",
    "WEB1",
    "db_2",
    "žaba",
    "\U0001f600",
    "～",
]
HOST_IPS = [f"10.0.0.{number}" for number in range(1, 9)]
ATTACKER_IPS = (
    ["203.0.113.66"] * 6
    + [f"192.0.2.{number}" for number in range(8)]
    + ["2001:db8::1"]
)
ACCOUNTS = ["root", "root", "admin", "Admin", "alice", "bob", "carol", "dave", "", None]

MESSAGE_TEMPLATES = [
    "sshd[7]: pam_unix(sshd:auth): authentication failure; logname= uid=0 euid=0 tty=ssh ruser= rhost={ip}",
    "sshd[7]: pam_unix(sshd:auth): x failure; logname=a uid=1 euid=-2 tty=ssh ruser=b rhost={ip}  user=bob",
    "sshd[7]: Failed password for invalid user eve from {ip} port 22 ssh2",
    "sshd[]: Failed password for root from {ip} port 22 ssh2",
    "sshd[7]: message repeated 3 times: [ Failed password for root from {ip} port 22 ssh2]",
    "sshd[7]: input_userauth_request: invalid user eve [preauth]",
    "sshd[7]: Accepted password for bob from {ip} port 22 ssh2",
    "sshd[7]: Accepted publickey for bob from {ip} port 22 ssh2",
    "sshd[7]: Connection closed by {ip} port 22 [preauth]",
    "sshd[7]: PAM 2 more authentication failures; rhost={ip}",
    "sshd[7]: pam_unix(sshd:auth): check pass: user unknown",
    "sshd[7]: pam_unix(sshd:auth): check pass; user unknown",
    "sudo:   alice : TTY=pts/0 ; PWD=/ ; USER=root ; COMMAND=/bin/ls -l",
    "sudo: bob : TTY= ; PWD=/a ; PWD=/b ; USER=root ; COMMAND=tmux new-session",
    "sudo: bob : command not allowed ; TTY=pts/1 ; PWD=/ ; USER=root ; COMMAND=/bin/sh",
    "sudo: pam_unix(sudo:session): session opened for user root",
    "sudo",
    "sshd",
    "mail/relay[1]: queue[2]: {ip} and {ip}.",
]
VALID_TIMESTAMPS = [
    "Jan  2 00:00:01",
    "Dec 31 23:59:59",
    "Feb 29 12:00:00",
    "Jul 3 12:00:00",
    "Jan 11 23:00:00",
]
INVALID_TIMESTAMPS = [
    "Feb 30 00:00:00",
    "Okt 10 10:00:00",
    "Jan  1 24:00:00",
    "Jan 00 10:00:00",
]
FUZZ_FRAGMENTS = [
    "\n",
    "\r",
    " ",
    "č",
    " ",
    "\U0001f600",
    "-",
    "9",
    "]: ",
    "$1",
    "\\",
    "_",
]


class EdgeCaseDataGenerator:
    """Generates reproducible rows for every feed from a single random seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def write(self, output_dir, empty=False):
        for feed in (
            value for value in vars(feeds).values() if isinstance(value, feeds.Feed)
        ):
            records = [] if empty else getattr(self, feed.name)()
            self.random.shuffle(records)
            pq.write_table(
                create_arrow_table(feed.schema, records),
                output_dir / f"{feed.name}.parquet",
            )

    def pick(self, *choices):
        return self.random.choice(choices)

    def time(self):
        """Return a random timestamp, usually near the same midnight and within 1 microsecond of a whole minute."""
        max_offset_minutes = self.pick(6, 6, 6, 130, 130, 3000)
        minute = self.random.randint(-max_offset_minutes, max_offset_minutes)
        return time_at(60 * minute) + timedelta(
            microseconds=self.pick(0, 0, 0, 1, -1, 30_000_500)
        )

    def with_copies(self, records):
        return (
            records
            + self.random.choices(records, k=len(records) // 5)
            + records[:1] * 40
        )

    def corrupted(self, text):
        pos = self.random.randrange(len(text) + 1)
        mutations = (
            text[:pos],
            text[:pos] + self.pick(*FUZZ_FRAGMENTS) + text[pos:],
            text[:pos] + text[pos + 1 :],
        )
        return self.pick(*mutations) if self.random.random() < 0.4 else text

    def line(self):
        body = " ".join(self.random.choices(MESSAGE_TEMPLATES, k=self.pick(1, 1, 1, 2)))
        address = self.pick(*ATTACKER_IPS, "1.2.3.456", "host.example")
        host = self.pick("gate0", "gate0", "gate0", "web1", "web-2")
        return f"{self.pick(*VALID_TIMESTAMPS * 4, *INVALID_TIMESTAMPS)} {host} {body.format(ip=address)}"

    def raw_syslog(self):
        messages = [
            self.corrupted(f"<{self.random.randrange(200)}>{self.line()}")
            for _ in range(2500)
        ]
        drop_template = (
            "<4>Jan  2 00:00:01 web1 kernel: drop SRC=203.0.113.66 PROTO=TCP DPT={}"
        )
        messages += [None, "", *map(drop_template.format, range(20))]
        lines = [
            (n, self.time(), self.pick(*HOST_IPS), message)
            for n, message in enumerate(messages)
        ]
        lines += [
            (-n, time_at(second), "sparse", None)
            for n, second in enumerate([0, 43_200, 86_400.001], 1)
        ]
        failure = "<38>Jan  2 00:00:00 web3 sshd[7]: Failed password for root from 203.0.113.66 port 1 ssh2"
        arrival_seconds = [0, 0, 0.1, 0.2, 0.300001, *range(1, 7)]
        resent = [
            (n, time_at(second), "echo", failure)
            for n, second in enumerate(arrival_seconds, len(messages))
        ]
        return self.with_copies(lines) + resent

    def archived_lines(self):
        rotation_times = [
            datetime(2024, 1, 12, tzinfo=UTC),
            datetime(2026, 1, 1, tzinfo=UTC),
            time_at(1),
        ]
        texts = [None, "", *(self.corrupted(self.line()) for _ in range(300))]
        return [
            (
                n,
                "auth.log.1",
                n,
                self.pick(*rotation_times),
                self.pick(0, -60, 780),
                text,
            )
            for n, text in enumerate(texts)
        ]

    def syslog_store(self):
        def make_record(**overrides):
            return {
                "ts": self.time(),
                "sender_ip": self.pick(*HOST_IPS),
                "host": self.pick(*HOSTNAMES),
                "program": self.pick("sshd", "sshd", "sshd", "sudo", None),
                "pid": self.pick("1", "2", "", None),
                "authentication": self.pick(
                    "failure", "failure", "failure", "successful", None
                ),
                "rhost": self.pick(*ATTACKER_IPS, *HOST_IPS[:4], "", "-", None),
                "user_name": self.pick(*ACCOUNTS),
                "port": self.pick("22", "", None),
                "conn_state": self.pick("closed", None),
                "sudo_user": self.pick("root", "backup", None),
                "command": self.pick(
                    "ls -l", "ls", " id", "", f"tool{self.random.randrange(40)} x", None
                ),
                "parse_failed": self.pick(True, False),
            } | overrides

        def make_auth_failure(**overrides):
            return make_record(authentication="failure", **overrides)

        records = [make_record() for _ in range(2500)]
        records += [
            make_auth_failure(ts=time_at(1500 * step), host="quiet", rhost="slow")
            for step in range(25)
        ]
        records += [
            make_auth_failure(
                rhost=f"bot{bot}", user_name=f"name{bot // 2 + user_offset}"
            )
            for bot in range(24)
            for user_offset in range(7)
        ]
        records += [
            make_record(
                ts=time_at(300 + hop // 2),
                authentication="successful",
                rhost=source,
                sender_ip=f"inner{hop}",
            )
            for hop, source in enumerate(
                [HOST_IPS[0], HOST_IPS[1], "inner0", "inner2", "inner2"]
            )
        ]
        return [
            {"line_id": 70_000 * (n % 50) + n} | row for n, row in enumerate(records)
        ]

    def windows_event(self):
        event_data = {
            "target_user": self.pick("ana", "ANA", "Žan", "žan", "", None),
            "ip_address": self.pick(*ATTACKER_IPS, "-", "", None),
            "logon_type": self.pick(2, 3, 7, 10, 11, None),
            "device_id": self.pick("usb\\a", "USB\\A", "usb\\ß", "usb\\ss", None),
        }
        hostname = self.pick(
            *["DC"] * 12, *(f"PC{number}" for number in range(14)), "dc", None
        )
        return {
            "type": self.pick(*["wineventlog"] * 12, "WinEventLog", None),
            "log_name": self.pick(
                *["Security"] * 5, "Application", "System", "Security ", None
            ),
            "event_id": self.pick(
                2003, 2003, 2102, 2004, 2106, 2005, 4624, 4625, 4625, 4634, None
            ),
            "host": self.pick(*[{"name": hostname}] * 20, None),
            "record_number": self.pick(
                self.random.randrange(20), 2**20 + self.random.randint(-3, 3), None
            ),
            "event_data": self.pick(*[event_data] * 10, None),
            "message": self.pick('a "b"\r\n', "{not an object}", "", None),
        }

    def winlog(self):
        def make_record(entry_id):
            ts = self.time()
            lag = self.pick(0, 0, 0, -5, 30, 61, 72 * 3600, 72 * 3600 + 0.000001)
            metadata = {
                "entry_id": entry_id,
                "ts": ts,
                "collected_at": ts + timedelta(seconds=lag),
            }
            return metadata | self.windows_event()

        return [make_record(entry_id) for entry_id in range(3000)]

    def raw_beats(self):
        def make_payload():
            timestamp = self.pick(
                *[self.time().isoformat()] * 9,
                "2025-02-30T00:00:00Z",
                "2025-01-02",
                17,
                None,
            )
            invalid_fields = self.pick(
                {}, {}, {}, {"host": "DC"}, {"event_id": "2003"}, {"event_id": 2**40}
            )
            text = json.dumps(
                {"@timestamp": timestamp} | self.windows_event() | invalid_fields
            )
            return self.pick(
                *[text] * 15, text[:-1], f"[{text}]", f"{text} x", "", None
            )

        return self.with_copies(
            [(record_id, self.time(), make_payload()) for record_id in range(800)]
        )

    def probes(self):
        def make_record(probe_id):
            state = self.pick(True, True, False, False, None)
            return (
                probe_id,
                self.time(),
                self.pick(*HOSTNAMES),
                self.pick(22, 80),
                state,
            )

        return self.with_copies(
            [*map(make_record, range(1200)), (-1, time_at(270), "rare", 22, True)]
        )

    def alert_log(self):
        def make_record(alert_number, version):
            return {
                "alert_id": f"a{alert_number}",
                "version": version,
                "kind": self.pick(
                    "outage", "outage", "outage", "ssh", "usb", "odd/kind"
                ),
                "ts": self.time(),
                "host": self.pick(*HOSTNAMES[:5], "rare", "unprobed"),
                "message": "Host is unreachable.",
                "connections": self.pick([{"rhost": "", "event_count": 3}], [], None),
                "port": self.pick(22, 22, 80, None),
                "resolved": self.pick(True, False, False, None),
                "resolved_time": self.pick(self.time(), None),
            }

        alert_keys = (
            (n, version)
            for n in range(200)
            for version in self.pick([0], [0, 1], [1, 3])
        )
        return self.with_copies([make_record(*key) for key in alert_keys])

    def incident_updates(self):
        def make_record(update_id):
            change = (self.pick(True, False, None), self.pick(self.time(), None))
            return (
                update_id,
                f"a{self.random.randrange(100, 230)}",
                time_at(self.pick(1, 2)),
                *change,
            )

        return self.with_copies([make_record(update_id) for update_id in range(250)])

    def search_responses(self):
        def make_aggregation(depth):
            def make_bucket():
                nested = (
                    self.pick(
                        {"uniq_ips": make_aggregation(0)},
                        {"uniq_ips": make_aggregation(0)},
                        {},
                    )
                    if depth
                    else {}
                )
                key = self.pick(
                    {"key": self.pick(*HOSTNAMES)}, {"key": ""}, {"key": 7}, {}
                )
                return key | self.pick({"doc_count": 4}, {"doc_count": 6}, {}) | nested

            return {"buckets": [make_bucket() for _ in range(self.random.randrange(6))]}

        def make_body():
            names = ("ssh", "uniq_host")
            aggregations = {
                name: self.pick(
                    make_aggregation(1), make_aggregation(1), {"buckets": {}}
                )
                for name in names
            }
            text = json.dumps({"aggregations": aggregations}, indent=self.pick(None, 2))
            return self.pick(*[text] * 6, text[:-1], text + "}", "<html>", None)

        rules = ("ssh", "usb", "SSH")
        return self.with_copies(
            [(n, self.time(), self.pick(*rules), make_body()) for n in range(120)]
        )

    def address_verdicts(self):
        timestamps = [datetime(2025, 1, day, tzinfo=UTC) for day in (5, 11)]
        return [
            (
                verdict_id,
                self.pick(*ATTACKER_IPS),
                self.pick(*timestamps),
                self.pick(True, False, None),
            )
            for verdict_id in range(30)
        ]

    def networks(self):
        cidrs = [
            "192.0.2.0/30",
            "192.0.2.9/24",
            "2001:DB8::/32",
            "10.0.0.0/33",
            "",
            None,
        ]
        return [
            (network_id, cidr, f"net{network_id}", "access")
            for network_id, cidr in enumerate(cidrs)
        ]
