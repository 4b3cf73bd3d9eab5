"""Tests for JSON parsing and export. All documents, including the malformed ones, are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import coalesce, isnotnull, lit, when

from tests.support import time_at, list_data_files, create_df, rows, sql
from wardlog import schemas
from wardlog.jobs.export import export_alerts
from wardlog.parsing.responses import flatten_buckets, parse_responses
from wardlog.parsing.windows import drop_stale_events, parse_documents, select_channels

TIMESTAMP_FIELD = '"@timestamp":"2025-01-02T00:00:00Z"'
JSON_SUFFIXES = (
    "}",
    "]",
    "]}",
    " x",
    '],"x":[1',
    '],"complete":true} junk',
    '"}',
    "{}",
    ',"a":{}}',
)


def collect_parsed_column(spark, payloads, column):
    raw_df = create_df(
        spark,
        schemas.RAW_BEATS,
        [(n, time_at(0), payload) for n, payload in enumerate(payloads)],
    )
    return [value for _, value in rows(parse_documents(raw_df), "beat_id", column)]


def test_payload_must_be_single_complete_json_object(spark):
    document = f"{{{TIMESTAMP_FIELD}}}"
    bad_members = (
        "",
        '"a":NaN',
        "'a':1",
        '"a":01',
        '"a":1.',
        '"a":"\t"',
        '"a":"\\x"',
        '"a":1.5,2.5:1',
    )
    invalid = [
        None,
        "",
        "null",
        "7",
        document[:-1],
        f"[{document}]",
        *(f"{{{TIMESTAMP_FIELD},{member}}}" for member in bad_members),
    ]
    invalid += [
        document + suffix for suffix in (*JSON_SUFFIXES, document, f",{document}")
    ]
    valid = [
        document,
        f" {document}\n",
        f'{{{TIMESTAMP_FIELD},"a":1,"a":2}}',
        f'{{"host":[1],"event_data":3,{TIMESTAMP_FIELD}}}',
    ]
    valid += [
        f'{{{TIMESTAMP_FIELD},"{name}":{{"x":1,"x":2}}}}'
        for name in ("event_data", "host")
    ]
    valid += [f'{{"deep":{"[" * 5000}{"]" * 5000},"brace":"}}",{TIMESTAMP_FIELD}}}']

    assert collect_parsed_column(spark, invalid + valid, "ts") == [None] * len(
        invalid
    ) + [time_at(0)] * len(valid)


def test_parsing_fuzzed_payloads_matches_strict_parser(spark):
    def reference_parse_message(payload):
        try:
            document = json.loads(payload, parse_int=str, parse_float=str)
        except ValueError:
            return None
        if isinstance(document, dict) and "@timestamp" in document:
            return (
                document.get("message")
                if isinstance(document.get("message"), str)
                else ""
            )

    def mutate(text):
        for _ in range(rng.randint(0, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *'{}[]",:\\-0.e1 =\t'])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    rng = random.Random(1)
    prefix = '{"a":[1,-0.5e3,{"b":"}\\""}],'
    suffix = ',"host":{"name":null},"message":-10.50}'
    payloads = [mutate(prefix) + TIMESTAMP_FIELD + mutate(suffix) for _ in range(6000)]
    expected = list(map(reference_parse_message, payloads))

    assert 600 < expected.count(None) < 5400
    assert (
        collect_parsed_column(
            spark, payloads, when(isnotnull("ts"), coalesce("message", lit("")))
        )
        == expected
    )


def test_response_buckets_are_parsed_only_from_well_formed_bodies(spark):
    remotes_json = (
        '{"buckets":[{"key":"","doc_count":2},{"key":"\\u010d","x":1,"x":2}]}'
    )
    body = f'{{"aggregations":{{"ssh":{{"buckets":[{{"key":"a","doc_count":3,"uniq_ips":{remotes_json}}},7]}}}}}}'
    bodies = [
        body,
        None,
        body[:-1],
        '{"aggregations":{"ssh":{"buckets":"[{}]"}}}',
        *(body + suffix for suffix in JSON_SUFFIXES),
    ]
    responses = [(n, time_at(0), "ssh", text) for n, text in enumerate(bodies)]

    buckets_df = flatten_buckets(
        parse_responses(create_df(spark, schemas.SEARCH_RESPONSES, responses * 2))
    )

    assert rows(buckets_df.drop("rule_name", "ts")) == [
        (0, 1, 0, "a", None, 3),
        (0, 1, 1, "a", "", 2),
        (0, 1, 2, "a", "č", None),
        (0, 2, 0, None, None, None),
    ]


def test_application_events_older_than_72_hours_are_dropped(spark):
    max_age_seconds = 72 * 3600
    channel_ages = [
        ("Application", max_age_seconds),
        ("Application", max_age_seconds + 0.001),
        ("System", 9 * max_age_seconds),
        ("system", 0),
        (None, 0),
    ]
    records = [
        (n, time_at(age), time_at(0), None, None, channel)
        for n, (channel, age) in enumerate(channel_ages)
    ]
    assert rows(
        drop_stale_events(
            select_channels(create_df(spark, schemas.STORED_BEATS, records))
        ),
        "beat_id",
    ) == [(0,), (2,)]


def test_timestamp_must_be_valid_and_include_utc_offset(spark):
    expected_by_input = {
        "2025-01-02T01:30:00+01:30": time_at(0),
        "2025-01-01T19:00:00.25-0500": time_at(0.25),
        "2025-01-02T00:00:00.123456789Z": time_at(0.123456),
        "2025-01-02T00:00:00": None,
        "2025-01-02 00:00:00Z": None,
        "2025-02-29T00:00:00Z": None,
        "2025-01-02T25:00:00Z": None,
        "2025-01-02T00:00:00Z\n": None,
        "9999-12-31T23:00:00-10:00": None,
        1735776000000: None,
    }
    payloads = [
        json.dumps({"@timestamp": timestamp}) for timestamp in expected_by_input
    ]

    assert collect_parsed_column(spark, payloads, "ts") == list(
        expected_by_input.values()
    )


@pytest.mark.parametrize(
    ("column", "readings"),
    [
        (
            "event_id",
            {
                "7": 7,
                "-7": -7,
                '"007"': 7,
                '"-7"': None,
                '" 7"': None,
                "7.0": None,
                "true": None,
            },
        ),
        (
            "event_id",
            {"2147483647": 2**31 - 1, "2147483648": None, "[7]": None, '"٣"': None},
        ),
        (
            "message",
            {
                "-0": "-0",
                "1.50": "1.50",
                "1E3": "1E3",
                "9" * 50: "9" * 50,
                "false": "false",
                "null": None,
            },
        ),
        (
            "message",
            {'"{\\"a\\": 1.50}"': '{"a": 1.50}', '{"a":1}': None, "[]": None, '""': ""},
        ),
        (
            "host",
            {
                '{"name":5}': "5",
                '"DC"': None,
                '"{\\"name\\":\\"DC\\"}"': None,
                '[{"name":"DC"}]': None,
            },
        ),
    ],
)
def test_fields_with_wrong_type_are_null(spark, column, readings):
    payloads = [f'{{"{column}":{value},{TIMESTAMP_FIELD}}}' for value in readings]

    assert collect_parsed_column(spark, payloads, column) == list(readings.values())


def test_export_preserves_strings_and_omits_nulls(spark, tmp_path):
    text = 'a "b" \\ \n\r\t č \U0001f600 '
    alert = {
        "alert_id": "a",
        "kind": "ssh",
        "ts": time_at(1.2349),
        "host": "",
        "message": text,
        "connections": [
            {"rhost": "z", "event_count": 2},
            {"rhost": None, "event_count": 1},
        ],
        "resolved": False,
    }

    export_alerts(create_df(spark, schemas.ALERT_LOG, [alert]), str(tmp_path / "out"))

    (output_file,) = list_data_files(tmp_path / "out" / "kind=ssh")
    assert json.loads(output_file.read_text("utf-8")) == {
        "@timestamp": "2025-01-02T00:00:01.234Z",
        "host": "",
        "message": text,
        "connections": [{"rhost": "z", "count": 2}, {"count": 1}],
        "resolved": False,
    }
