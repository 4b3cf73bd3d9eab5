"""End-to-end CLI tests, from synthetic JSON Lines feeds to exported alerts."""

import json

import pytest

from tests.support import time_at, list_data_files, add_sequential_ids, rows
from wardlog.cli import main
from wardlog.plans.catalog import named_queries

FAILURE_LINE = "<38>Jan  2 00:00:01 srv1 sshd[1]: Failed password for bob from 192.0.2.1 port 22 ssh2"
NOISE_LINE = (
    "<85>Jan  2 00:00:01 web-1 sshd[1]: pam_unix(sshd:auth): check pass; user unknown"
)
SUDO_LINE = "<85>Jan  2 00:00:01 web-1 sudo: bob : TTY=pts/0 ; PWD=/ ; USER=root ; COMMAND=/bin/ls"


@pytest.fixture
def landed(spark, tmp_path):
    timestamp = time_at(1).isoformat()
    document = {
        "@timestamp": timestamp,
        "type": "wineventlog",
        "event_id": 2003,
        "host": {"name": "pc1"},
    }
    messages = [FAILURE_LINE] * 3 + [SUDO_LINE]
    records_by_feed = {
        "syslog": add_sequential_ids(
            {"ts": timestamp, "sender_ip": "a", "message": text} for text in messages
        ),
        "beats": [
            {"beat_id": 1, "collected_at": timestamp, "payload": json.dumps(document)}
        ],
        "probes": [
            {"probe_id": 1, "ts": timestamp, "host": "web", "port": 80, "is_up": False}
        ],
    }
    for name, records in records_by_feed.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "first.json").write_text("\n".join(map(json.dumps, records)))
    return {name: str(tmp_path / name) for name in records_by_feed}


def test_scheduled_commands(landed, store, tmp_path, capsys):
    tick_args = ["--tick", "2025-01-02T00:01:30"]
    for command in (
        [
            "ingest-syslog",
            landed["syslog"],
            "--format",
            "json",
            "--lenient",
            "--keep-noise",
        ],
        [
            "stream-feed",
            "beats",
            landed["beats"],
            "--format",
            "json",
            "--until",
            "caught-up",
        ],
        ["ssh-rule", "--tick", "2025-01-02T01:06:00+01:00", "--limit", "3"],
        ["usb-rule", *tick_args],
        ["ingest-probes", landed["probes"], "--format", "json"],
        ["availability-rule", *tick_args],
        ["availability-rule", landed["probes"], "--format", "json"],
        ["keep-evidence", "--limit", "3"],
        ["summarize", landed["syslog"], "--format", "json"],
        ["show", "daily-activity", "--save", str(tmp_path / "report")],
        ["merge-files"],
        ["sketch-remotes", "--dates", "2025-01-02"],
        ["compact"],
        ["export-alerts", str(tmp_path / "export")],
        ["expire", "--before", "2025-01-03"],
    ):
        main([*command, "--store", store.root])

    alerts = rows(store.alerts.current(), "kind", "ts")
    assert alerts == [
        ("outage", time_at(1)),
        ("ssh", time_at(300)),
        ("sudo", time_at(1)),
        ("usb", time_at(60)),
    ]
    assert len(list_data_files(tmp_path / "export")) == 4
    assert rows(store.remote_sketches.current(), "host", "line_count") == [("srv1", 3)]
    assert store.ssh_evidence.read().count() == 6
    assert rows(store.spark.read.parquet(str(tmp_path / "report"))) == [
        (time_at(0).date(), "detail", 4, 3, 2, 1, 1, 1)
    ]
    assert capsys.readouterr().out == f"{store.root}/syslog/event_date=2025-01-02\n"


@pytest.mark.parametrize(
    "command", [["detect"], ["stream", "--until", "ended", "--batch-bytes", "100000"]]
)
def test_single_command_runs_full_pipeline(landed, store, command):
    input_args = [f"--{name}={folder}" for name, folder in landed.items()]

    main(
        [
            *command,
            *input_args,
            "--store",
            store.root,
            "--format",
            "json",
            "--lenient",
            "--limit",
            "3",
        ]
    )

    assert rows(store.alerts.current(), "kind") == [
        ("outage",),
        ("ssh",),
        ("ssh",),
        ("sudo",),
        ("usb",),
    ]


def test_migration_commands_write_to_store(data_root, store):
    for command, table in {
        "import-events": "syslog_store",
        "backfill": "archived_lines",
        "ingest-beats": "raw_beats",
        "import-alerts": "alert_log",
        "import-responses": "search_responses",
        "apply-updates": "incident_updates",
    }.items():
        files_before = list_data_files(store.root)

        main(
            [
                command,
                str(data_root / "sf0.001" / f"{table}.parquet"),
                "--store",
                store.root,
            ]
        )

        assert set(list_data_files(store.root)) > set(files_before), command


def test_text_files_are_collected_and_routed(spark, tmp_path):
    (tmp_path / "text" / "10.0.0.1").mkdir(parents=True)
    (tmp_path / "text" / "10.0.0.1" / "auth.log").write_text(FAILURE_LINE)

    main(
        [
            "collect",
            "syslog",
            str(tmp_path / "text"),
            str(tmp_path / "landed"),
            "--until",
            "caught-up",
        ]
    )
    main(["route", str(tmp_path / "landed"), str(tmp_path / "routed")])

    routed = rows(
        spark.read.parquet(str(tmp_path / "routed")),
        "destination",
        "sender_ip",
        "message",
    )
    assert routed == [
        (name, "10.0.0.1", FAILURE_LINE) for name in ("auth.log", "forward", "xconsole")
    ]


def test_streaming_rule_runs_standalone(store, tmp_path):
    timestamps = {
        "ts": time_at(7200).isoformat(),
        "collected_at": time_at(1).isoformat(),
    }
    usb_events = [
        {"type": "wineventlog", "event_id": 2003, "host": {"name": f"pc{n}"}}
        | timestamps
        for n in range(11)
    ]
    (tmp_path / "winlog").mkdir()
    (tmp_path / "winlog" / "first.json").write_text(
        "\n".join(map(json.dumps, usb_events))
    )
    options = [
        "--store",
        store.root,
        "--format",
        "json",
        "--until",
        "ended",
        "--delay",
        "5",
        "--all-hosts",
    ]

    main(["stream-rule", "usb", str(tmp_path / "winlog"), *options])

    assert rows(store.alerts.current(), "kind", "ts") == [("usb", time_at(7200))] * 11


def write_landing_lines(folder, messages):
    folder.mkdir()
    records = add_sequential_ids(
        {"ts": time_at(1).isoformat(), "sender_ip": "a", "message": text}
        for text in messages
    )
    (folder / "first.json").write_text("\n".join(map(json.dumps, records * 2)))
    return str(folder)


def test_standalone_streams_accept_batch_command_options(spark, store, tmp_path):
    landing_dir = write_landing_lines(tmp_path / "lines", [FAILURE_LINE, NOISE_LINE])
    options = ["--store", store.root, "--until", "ended"]

    main(
        [
            "stream-feed",
            "syslog",
            landing_dir,
            "--format",
            "json",
            "--lenient",
            "--keep-noise",
            *options,
        ]
    )
    main(["stream-rule", "ssh", store.syslog.path, "--limit", "1", *options])

    assert rows(store.noise.read(), "host") == [("web-1",)]
    assert rows(store.alerts.current(), "kind", "event_count") == [("ssh", 1)] * 2


def test_saved_model_scores_new_lines(spark, landed, recorded, tmp_path):
    model_dir = str(tmp_path / "model")
    scores_dir = str(tmp_path / "scores")
    score_command = [
        "score-addresses",
        model_dir,
        landed["syslog"],
        scores_dir,
        "--format",
        "json",
    ]
    with pytest.raises(FileNotFoundError, match="no fitted model"):
        main(score_command)

    main(
        ["query", "hostile_address_model", "--data", recorded, "--model-dir", model_dir]
    )
    main(score_command)

    assert rows(
        spark.read.parquet(scores_dir).where("score > 0.5"), "rhost", "failures"
    ) == [("192.0.2.1", 3)]


def test_named_query_result_can_be_saved(spark, recorded, tmp_path):
    main(
        [
            "query",
            "password_spray",
            "--data",
            recorded,
            "--save",
            str(tmp_path / "result"),
        ]
    )

    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert rows(saved_df) == rows(named_queries()["password_spray"](spark, recorded))


def test_named_queries_read_from_store_and_save_model(spark, landed, store, tmp_path):
    input_args = [f"--{name}={folder}" for name, folder in landed.items()]
    main(["detect", *input_args, "--store", store.root, "--format", "json"])
    model_args = [
        "--data",
        store.root,
        "--cutoff",
        "2025-01-03",
        "--model-dir",
        str(tmp_path / "model"),
    ]

    main(["query", "host_volume_anomalies", *model_args])

    baselines_df = spark.read.parquet(str(tmp_path / "model" / "baselines"))
    assert rows(baselines_df, "host", "baseline_mean") == [
        ("a", 1 / 96),
        ("srv1", 3 / 96),
    ]
    assert rows(named_queries()["usb_user_attribution"](spark, store.root), "host") == [
        ("pc1",)
    ]
    assert rows(named_queries()["open_incident_queue"](spark, store.root), "host") == [
        ("web",)
    ]
    assert rows(
        named_queries()["endpoint_daily_uptime"](spark, store.root), "down_seconds"
    ) == [(300,)]
    with pytest.raises(SystemExit, match="takes no cutoff"):
        main(["query", "password_spray", *model_args])


def test_list_queries_prints_every_query_with_description(capsys):
    main(["list-queries"])

    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries())
    assert all(description.endswith(".") for description in descriptions.values())
