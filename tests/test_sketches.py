"""Tests that compare sketch estimates with exact results."""

import math

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import make_event, create_events_df, rows, sql, to_sorted_tuples
from wardlog.analytics import sketches
from wardlog.plans import reports


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {
        rhost for rhost, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in actual}
    for rhost, estimate, reported_total in actual:
        assert exact_counts[rhost] >= 0.004 * total
        assert abs(estimate - exact_counts[rhost]) <= 0.001 * total
        assert reported_total == total


def test_approx_distinct_remotes_is_within_tolerance(spark, recorded):
    exact_query = """
        SELECT ['host_day', 'host', 'day', 'total'][grouping(host, day) + 1],
               coalesce(host, '*'), coalesce(day, '*'), count(*), count(DISTINCT rhost)
        FROM (SELECT *, ts::DATE::VARCHAR AS day FROM syslog_store WHERE rhost <> '')
        GROUP BY CUBE (host, day)
    """
    expected = [
        (*row[:4], pytest.approx(row[4], rel=0.05, abs=2))
        for row in to_sorted_tuples(sql(recorded, exact_query))
    ]

    assert rows(reports.approx_distinct_remotes(spark, recorded)) == expected


def test_upsert_replaces_existing_daily_sketch(spark, store):
    records = [
        make_event(86_400 * (n % 2), rhost=f"a{n % 20_001}") for n in range(40_002)
    ]

    for batch in (records[:100], records):
        store.remote_sketches.upsert(
            sketches.remote_sketches(create_events_df(spark, batch))
        )

    total_df = sketches.distinct_remotes(store.remote_sketches.current()).where(
        "grain = 'total'"
    )
    assert rows(total_df, "line_count", "remote_estimate") == [
        (40_002, pytest.approx(20_001, rel=0.05))
    ]


def test_approx_top_remotes_is_within_tolerance(spark, recorded):
    exact_query = """
        SELECT rhost, count(*) FROM syslog_store
        WHERE authentication = 'failure' AND rhost <> '' GROUP BY rhost
    """
    actual = rows(reports.approx_top_remotes(spark, recorded))

    assert_heavy_hitters(actual, dict(to_sorted_tuples(sql(recorded, exact_query))))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)
    rhost = expr("""
        CASE WHEN id < 1000 THEN 'early' WHEN id % 199 = 0 THEN 'spread' WHEN id > 199210 THEN 'light'
             WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END
    """)
    failures_df = spark.range(200_000, numPartitions=6).withColumns(
        {"rhost": rhost, "authentication": lit("failure")}
    )

    actual = rows(sketches.find_heavy_hitters(failures_df))

    assert [row[0] for row in actual] == ["early", "hot", "spread"]
    assert_heavy_hitters(actual, dict(rows(failures_df.groupBy("rhost").count())))


def test_approx_delivery_lag_quantiles_are_within_tolerance(spark, recorded):
    exact_query = """
        SELECT log_name, list_sort(list((epoch_us(collected_at) - epoch_us(ts)) / 1e6))
        FROM winlog WHERE type = 'wineventlog' AND log_name IS NOT NULL GROUP BY 1
    """
    actual = rows(reports.approx_delivery_lag(spark, recorded))

    for (channel, lags), row in zip(
        to_sorted_tuples(sql(recorded, exact_query)), actual, strict=True
    ):
        assert row[:3] == (channel, len(lags), sum(lag > 60 for lag in lags))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            assert (
                estimate
                in lags[min_rank - 1 : math.ceil((quantile + 0.005) * len(lags))]
            )
