"""Parsing of the syslog envelope, ``<priority>timestamp host program``, and its timestamp."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    date_add,
    lit,
    make_date,
    unix_date,
    when,
    xxhash64,
    year,
)

from wardlog.functions.clock import DAY, SECOND
from wardlog.operators.frames import with_columns_evaluated_once, task_count
from wardlog.parsing.shapes import ANY, INT, NAME, TIMESTAMP, WORD, LogPattern

_HEADER_FIELDS = ("syslog5424_pri", "log_date", "host", "program")

ENVELOPE = LogPattern(
    "envelope",
    rf"({INT})>({TIMESTAMP}) ({WORD}) ({WORD})({ANY})",
    (*_HEADER_FIELDS, "rest"),
)

# Also accepts host names with '-' and '.'.
LENIENT_ENVELOPE = LogPattern(
    "envelope",
    rf"({INT})>({TIMESTAMP}) ({NAME}) ({WORD})({ANY})",
    (*_HEADER_FIELDS, "rest"),
)

# Matches any daemon that logs a process ID, without truncating program names such as 'systemd-logind'.
DAEMON_ENVELOPE = LogPattern(
    "envelope",
    rf"({INT})>({TIMESTAMP}) ({WORD}) ({ANY})\[({INT})?\]: ({ANY})",
    (*_HEADER_FIELDS, "pid", "msg"),
)

# Month abbreviations used in RFC 3164 timestamps.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

YEAR_OFFSETS = {"in_year_before": -1, "in_same_year": 0, "in_year_after": 1}

_TIMESTAMP_PATTERN = LogPattern(
    "clock",
    rf"\A({'|'.join(MONTHS)}) +(\d{{1,2}}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)",
    ("month", "day", "hour", "minute", "second"),
)

_FREQUENT_COPIES = 100_000
_SAMPLED_SHARE = 0.001


def deduplicate_lines(raw_df: DataFrame, *markers: str) -> DataFrame:
    """Deduplicate lines. If ``markers`` are given, keep only lines whose message contains one of them.

    Rows that share a ``line_id`` are exact duplicates, and very frequent lines are deduplicated before the
    shuffle to avoid skew. The markers are a cheap pre-filter that keeps irrelevant lines out of the shuffle.
    The input is sized first, so that more data results in more tasks instead of larger ones.
    """
    if markers:
        raw_df = raw_df.where(
            reduce(operator.or_, map(col("message").contains, markers))
        )
    if raw_df.isStreaming or (num_tasks := task_count(raw_df)) == 1:
        return raw_df.distinct()
    return (
        _deduplicate_hot_lines(raw_df)
        .repartition(num_tasks, "line_id", "message")
        .distinct()
    )


def _deduplicate_hot_lines(df: DataFrame) -> DataFrame:
    """Deduplicate the lines that sampling identifies as hot keys, leaving all other rows unchanged."""
    line_hash = xxhash64("line_id")
    counts_df = (
        df.select(line_hash.alias("line"))
        .sample(_SAMPLED_SHARE, seed=0)
        .groupBy("line")
        .count()
    )
    hot_keys = [
        row["line"]
        for row in counts_df.where(
            col("count") > _FREQUENT_COPIES * _SAMPLED_SHARE
        ).collect()
    ]
    return (
        df.where(~line_hash.isin(hot_keys)).union(
            df.where(line_hash.isin(hot_keys)).distinct()
        )
        if hot_keys
        else df
    )


def parse_envelope(lines: DataFrame, pattern: LogPattern = ENVELOPE) -> DataFrame:
    """Add the envelope fields and ``parse_failed``. If parsing fails, ``host`` falls back to ``sender_ip``."""
    fields = pattern.captures()
    fields["host"] = coalesce(fields["host"], "sender_ip")
    fields["parse_failed"] = pattern.failed()
    return with_columns_evaluated_once(
        lines, **{pattern.name: pattern.attempt("message")}
    ).withColumns(fields)


def with_timestamp_candidates(
    df: DataFrame, text: str, reference_date: Column
) -> DataFrame:
    """Add candidate epoch seconds for the timestamp at the start of ``text``, one column per :data:`YEAR_OFFSETS` key.

    Syslog timestamps have no year or time zone, so each is parsed as UTC in the year of ``reference_date`` and in
    the years before and after. A candidate is null if there is no valid timestamp or no such date in that year.
    """
    day, hour, minute, second = (
        _TIMESTAMP_PATTERN.field(name).cast("int")
        for name in _TIMESTAMP_PATTERN.fields[1:]
    )
    parts_df = with_columns_evaluated_once(
        with_columns_evaluated_once(
            df, **{_TIMESTAMP_PATTERN.name: _TIMESTAMP_PATTERN.attempt(text)}
        ),
        _year=year(reference_date),
        _month=array_position(
            lit(list(MONTHS)), _TIMESTAMP_PATTERN.field("month")
        ).cast("int"),
        _day=day,
        _second=(hour * 60 + minute) * 60 + second,
    )

    def to_epoch_seconds(year_offset: int) -> Column:
        first_of_month = make_date(col("_year") + year_offset, "_month", lit(1))
        date = date_add(first_of_month, col("_day") - 1)
        midnight = unix_date(date).cast("bigint") * (DAY // SECOND)
        return when(F.day(date) == col("_day"), midnight + col("_second"))

    candidates = {
        name: to_epoch_seconds(year_offset)
        for name, year_offset in YEAR_OFFSETS.items()
    }
    return with_columns_evaluated_once(parts_df, **candidates).select(
        *df.columns, *YEAR_OFFSETS
    )
