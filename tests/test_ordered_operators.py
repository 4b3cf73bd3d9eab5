"""Tests for the sliced operators against reference implementations that loop over each key's full history."""

import random
from datetime import timedelta
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, time_at, create_df, sort_nulls_first, rows
from wardlog.operators.quantiles import compute_exact_stats
from wardlog.operators.timeline import (
    as_of_join,
    instant_slice,
    with_running_totals,
    find_state_runs,
    sessionize,
    time_slice,
    with_previous_row,
)

WINDOW_DURATION = timedelta(minutes=20)


@pytest.fixture(scope="module")
def histories():
    """Return histories for a dense, a sparse and a single-row key, with many ties and rows on slice boundaries."""
    rng = random.Random(1)
    ids = iter(rng.sample(range(-200_000, 200_000), 1000))

    def make_history(key, size):
        timestamps = (
            time_at(600 * rng.randrange(-30, 30) + rng.choice([0, 0, 1e-6]))
            for _ in range(size)
        )
        return sorted(
            Row(key=key, ts=ts, id=next(ids), value=rng.choice([0] * 6 + [1, 70]))
            for ts in timestamps
        )

    return [
        make_history("hot", 400),
        make_history("sparse", 15),
        make_history("single", 1),
    ]


@pytest.fixture(scope="module")
def table(spark, histories):
    records = [tuple(row) for history in histories for row in history]
    return create_df(
        spark, "key STRING, ts TIMESTAMP, id BIGINT, value BIGINT", records
    )


def test_with_previous_row(table, histories):
    result_df = with_previous_row(
        table, ["key"], ["ts", "id"], [instant_slice("id"), time_slice()], ["id"]
    )

    expected = [
        (row.id, previous and previous.id)
        for h in histories
        for previous, row in pairwise([None, *h])
    ]
    assert rows(result_df, "id", "previous.id") == sort_nulls_first(expected)


def test_early_filter_preserves_previous_row(table, histories):
    is_increase = col("value") > col("previous.value")
    filtered_df = with_previous_row(
        table, ["key"], ["ts", "id"], [time_slice()], ["value"], keep=is_increase
    )

    expected = [
        (row.id,)
        for h in histories
        for previous, row in pairwise(h)
        if row.value > previous.value
    ]
    assert rows(filtered_df, "id") == sort_nulls_first(expected)


def test_find_state_runs(table, histories):
    expected = []
    for history in histories:
        runs = [list(group) for _, group in groupby(history, lambda row: row.value)]
        for run, next_run in pairwise([*runs, None]):
            expected.append(
                (
                    run[0].id,
                    run[0].ts,
                    len(run),
                    next_run and next_run[0].ts,
                    run is runs[0],
                )
            )

    result_df = find_state_runs(
        table, ["key"], "id", "value", [instant_slice("id"), time_slice()]
    )

    assert rows(
        result_df, "id", "ts", "row_count", "until", "is_first"
    ) == sort_nulls_first(expected)


def test_sessionize(table, histories):
    sessions = []
    for history in histories:
        for previous, row in pairwise([None, *history]):
            if previous is None or row.ts - previous.ts > WINDOW_DURATION:
                sessions.append([])
            sessions[-1].append(row)

    result_df = sessionize(table, ["key"], WINDOW_DURATION, {"size": (F.sum, lit(1))})

    assert rows(result_df) == sort_nulls_first(
        (s[0].key, s[0].ts, s[-1].ts, len(s)) for s in sessions
    )


def test_running_totals(table, histories):
    result_df = with_running_totals(
        table, ["key"], ["ts", "id"], time_slice(), amount=col("value")
    )

    expected = [
        (row.id, running_total, sum(r.value for r in history))
        for history in histories
        for row, running_total in zip(history, accumulate(r.value for r in history))
    ]
    assert rows(result_df, "id", "amount", "amount_total") == sort_nulls_first(expected)


def test_as_of_join(table, histories, no_broadcast):
    def find_latest_match_id(history, ts):
        return next(
            (row.id for row in reversed(history) if row.value == 70 and row.ts <= ts),
            None,
        )

    joined_df = as_of_join(table, table.where("value = 70"), ["key"], ["id"], "match")

    expected = [
        (row.id, find_latest_match_id(history, row.ts))
        for history in histories
        for row in history
    ]
    assert rows(joined_df, "id", "match.id") == sort_nulls_first(expected)


@pytest.mark.parametrize("column", ["id", "value"])
def test_exact_quantiles(table, histories, column):
    quantiles = {"bottom": 0.0, "median": 0.5, "p95": 0.95, "top": 1.0}

    result_df = compute_exact_stats(table, ["key"], column, quantiles, slice_width=50)

    expected = [
        (
            h[0].key,
            len(h),
            *np.quantile([row[column] for row in h], list(quantiles.values())).tolist(),
        )
        for h in histories
    ]
    assert_same_rows(
        rows(result_df, "key", "size", *quantiles), sort_nulls_first(expected)
    )
