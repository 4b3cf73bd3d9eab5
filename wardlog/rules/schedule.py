"""Rule schedules and lookback windows.

A *tick* is a scheduled run time. Its window excludes the start and includes the tick.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, window

from wardlog.functions.clock import (
    DAY,
    MICROSECOND,
    ceil_time,
    timestamp_lit,
    to_micros,
    shift_time,
)


@dataclass(frozen=True)
class Schedule:
    """A schedule with a tick at every multiple of ``period`` (UTC), each with a ``lookback`` window."""

    period: timedelta
    lookback: timedelta

    def last_tick(self, timestamp: datetime) -> datetime:
        """Return the latest tick at or before ``timestamp``."""
        return timestamp - (timestamp - datetime.fromtimestamp(0, UTC)) % self.period

    def rows_at(self, df: DataFrame, tick: datetime) -> DataFrame:
        """Filter to the rows in one tick's window. The predicate is pushed down to the scan."""
        ts = col("ts")
        return df.where(
            (ts <= timestamp_lit(tick))
            & (ts > shift_time(timestamp_lit(tick), -self.lookback))
        )

    def dates_at(self, tick: datetime) -> list[date]:
        """Return the UTC dates that one tick's window overlaps."""
        end = tick.astimezone(UTC)
        start_date = (end - self.lookback).date()
        return [
            start_date + offset * DAY
            for offset in range((end.date() - start_date).days + 1)
        ]

    def ticks(self) -> Column:
        """Return an array of ticks whose window contains ``ts``. Assumes ``lookback`` is a multiple of ``period``."""
        first_tick = ceil_time("ts", self.period)
        return array(
            *(
                shift_time(first_tick, offset * self.period)
                for offset in range(self.lookback // self.period)
            )
        )

    def windows(self) -> Column:
        """Return a ``window`` grouping column that assigns each row to every window containing its ``ts``.

        Spark windows are start-inclusive and end-exclusive. Offsetting them by one microsecond
        makes them start-exclusive and end-inclusive, in both batch and streaming queries.
        """
        duration, slide = (
            f"{to_micros(interval)} microseconds"
            for interval in (self.lookback, self.period)
        )
        return window("ts", duration, slide, "1 microsecond")

    def aggregate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        measures: Sequence[Column],
        tick: datetime | None = None,
    ) -> DataFrame:
        """Aggregate ``measures`` by tick (``ts``) and ``keys``, for the given tick or all ticks if omitted."""
        if tick is None:
            return with_tick(df.groupBy(self.windows(), *keys).agg(*measures))
        return (
            self.rows_at(df, tick)
            .groupBy(*keys)
            .agg(*measures)
            .withColumn("ts", timestamp_lit(tick))
        )


def with_tick(windowed_df: DataFrame) -> DataFrame:
    """Replace the ``window`` column from :meth:`Schedule.windows` with its tick, ``ts``."""
    return windowed_df.select(
        shift_time("window.end", -MICROSECOND).alias("ts"), "*"
    ).drop("window")
