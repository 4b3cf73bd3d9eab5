"""Streaming tests for out-of-order, late and duplicate rows, restarts and batch replays. All input is synthetic."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, time_at, rows
from wardlog.rules.alerts import USB
from wardlog.sources import feeds
from wardlog.streaming import arrivals
from wardlog.streaming.collect import collect_stream

DAY = 86_400


def delete_last_commit(stream):
    """Delete the latest checkpoint commit to simulate a crash right after the sink writes."""
    commits_dir = Path(stream.checkpoint) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


class StreamHarness:
    """Test harness that restarts a stream from its checkpoint for each input batch."""

    def __init__(self, store, feed, build_stream):
        self.store = store
        self.feed = feed
        self.build = build_stream
        self.landing = Path(store.root).with_name("landing")
        self.landing.mkdir()
        self.delivered = 0

    def stream(self):
        return self.build(
            self.feed.stream(self.store.spark, str(self.landing)), self.store
        )

    def deliver(self, records, then_crash=False):
        if self.feed is feeds.SYSLOG_EVENTS:
            records = [
                record | {"line_id": n}
                for n, record in enumerate(records, self.delivered)
            ]
        self.delivered += len(records)
        pq.write_table(
            create_arrow_table(self.feed.schema, records),
            self.landing / f"{self.delivered}.parquet",
        )
        stream = self.stream()
        stream.run_available()
        if then_crash:
            delete_last_commit(stream)

    def finish(self):
        stream = self.stream()
        stream.run_available()
        stream.drain()


def make_usb_attach_event(host, event_offset, arrival_offset):
    timestamps = {"ts": time_at(event_offset), "collected_at": time_at(arrival_offset)}
    return {
        "type": "wineventlog",
        "event_id": 2003,
        "host": {"name": host},
    } | timestamps


def test_arrival_stream_alerts_on_future_events_at_every_tick_but_never_on_late_events(
    store,
):
    harness = StreamHarness(store, feeds.WINLOG, arrivals.usb_arrival_stream)

    harness.deliver(
        [
            make_usb_attach_event("ahead", 365 * DAY, 60),
            make_usb_attach_event("late", 60, 61),
        ],
        then_crash=True,
    )
    harness.deliver([make_usb_attach_event("other", 170, 170) | {"event_id": 1}])
    harness.finish()

    assert rows(store.alerts.log(USB), "ts", "host") == [
        (time_at(tick), "ahead") for tick in (60, 120, 180)
    ]
    counts = rows(
        store.usb_arrivals.read(), "host", "event_count", "future_count", "late_count"
    )
    assert counts == [("ahead", 1, 1, 0)] * 3 + [("late", 0, 0, 1)]


def test_collect_stream_writes_each_line_exactly_once_with_unique_id(spark, tmp_path):
    source_dir = tmp_path / "text"
    landing_dir = str(tmp_path / "landing")

    def write_and_collect(sender_ip, file_name, content):
        (source_dir / sender_ip).mkdir(parents=True, exist_ok=True)
        (source_dir / sender_ip / file_name).write_text(content)
        os.utime(source_dir / sender_ip / file_name, (time_at(5).timestamp(),) * 2)
        stream = collect_stream(spark, str(source_dir), feeds.RAW_SYSLOG, landing_dir)
        stream.run_available()
        return stream

    delete_last_commit(write_and_collect("10.0.0.1", "first.log", "same\nsame\n"))
    write_and_collect("10.0.0.1", "empty.log", "")
    write_and_collect("10.0.0.2", "first.log", "same")

    landed_df = feeds.RAW_SYSLOG.read(spark, landing_dir)
    assert rows(landed_df.drop("line_id")) == [
        (time_at(5), f"10.0.0.{n}", "same") for n in (1, 1, 2)
    ]
    assert len(set(rows(landed_df, "line_id"))) == 3
