"""The USB rule by arrival time: like a scheduled job, each tick counts only the events received so far."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, isnotnull, least, when

from wardlog.cluster.concurrency import run_concurrently
from wardlog.cluster.scratch import stage
from wardlog.functions.clock import ceil_time, shift_time, time_sequence
from wardlog.parsing.windows import flatten
from wardlog.rules import usb
from wardlog.rules.alerts import USB
from wardlog.rules.schedule import with_tick
from wardlog.storage.store import Store
from wardlog.streaming.stream import AggregateStream, Batch, Carry, Stream, watch

# Pending events, counted at every tick from ts through last_tick.
_PENDING_SCHEMA = "ts TIMESTAMP, host STRING, last_tick TIMESTAMP, events BIGINT"


def usb_arrival_stream(
    winlog: DataFrame,
    store: Store,
    delay: timedelta = timedelta(0),
    max_hosts: int | None = usb.MAX_HOSTS,
) -> Stream:
    """Build a stream that appends each tick's alerts and future/late event counts once the watermark passes it.

    Only arrival time advances the watermark. An event is counted at every tick from its arrival until
    its event-time minute ends, so future-dated events are kept in state across micro-batches. An event
    that arrives after that minute has ended is late.
    """
    checkpoint = store.checkpoint("usb_arrivals")
    pending_state = Carry(store.spark, checkpoint, _PENDING_SCHEMA)
    # Non-USB events keep only their arrival time, which the sink uses to track how far time has advanced.
    arrivals = flatten(winlog).select(
        col("collected_at").alias("ts"),
        when(usb.is_usb_event(), col("host")).alias("host"),
        when(usb.is_usb_event(), ceil_time("ts", usb.SCHEDULE.period)).alias(
            "last_tick"
        ),
    )
    windowed_arrivals = watch(arrivals, delay).groupBy(
        usb.SCHEDULE.windows(), "host", "last_tick"
    )

    def write_batch(batch: Batch) -> None:
        closed_windows = with_tick(batch.rows)
        latest_tick = closed_windows.select(F.max("ts")).scalar()
        pending_df = (
            pending_state.left_for(batch)
            .unionByName(closed_windows)
            .where(isnotnull("host"))
        )
        next_state_df = pending_df.where(col("last_tick") > latest_tick).withColumn(
            "ts", shift_time(latest_tick, usb.SCHEDULE.period)
        )
        with stage(_count_events_per_tick(pending_df, latest_tick)) as counts:
            alerts = usb.alerts_from_counts(
                counts.where(col("event_count") > 0), max_hosts
            )
            run_concurrently(
                store.spark,
                lambda: store.alerts.append(USB, alerts),
                lambda: store.usb_arrivals.load(counts),
                lambda: pending_state.leave(batch, next_state_df),
            )

    return AggregateStream(
        windowed_arrivals.agg(count("*").alias("events")), write_batch, checkpoint
    )


def _count_events_per_tick(pending_df: DataFrame, latest_tick: Column) -> DataFrame:
    last_tick, tick = col("last_tick"), col("ts")
    bounded_df = pending_df.withColumn(
        "until", greatest(tick, least(last_tick, latest_tick))
    )
    conditions = {
        "event_count": last_tick >= tick,
        "future_count": last_tick > tick,
        "late_count": last_tick < tick,
    }
    return (
        bounded_df.withColumn(
            "ts", explode(time_sequence(tick, "until", usb.SCHEDULE.period))
        )
        .groupBy("ts", "host")
        .agg(
            *(
                F.sum(when(condition, col("events")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
