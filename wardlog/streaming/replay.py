"""Replay recorded tables through streams, to test a deployment or backfill its output."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    percentile_approx,
    size,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardlog.cluster import files, scratch
from wardlog.cluster.concurrency import run_concurrently
from wardlog.sources.feeds import Feed, get_default_batch_bytes
from wardlog.streaming.stream import Stream

# Estimated size of a row, excluding its string columns.
_BYTES_PER_ROW = 100
_ROWS_PER_TASK = 100_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class Replay:
    """Splits a feed's rows, unmodified, by ``time_col`` into batches that are delivered one at a time.

    Batches are roughly equal in size. There are ``min_batches`` of them, or more if needed to keep
    each within the cluster's default micro-batch size in bytes.
    """

    def __init__(
        self,
        feed: Feed,
        df: DataFrame,
        time_col: Column | str = "ts",
        min_batches: int = 3,
    ):
        self._spark = df.sparkSession
        self._feed = feed
        self._folder = scratch.create_scratch_dir(self._spark, f"replay-{feed.name}")
        files.make_directory(self._spark, f"{self._folder.path}/landed")

        timestamped_df = df.select(
            *StructType.fromDDL(feed.schema).names, unix_micros(time_col).alias("_at")
        )
        string_sizes = (
            zeroifnull(octet_length(name))
            for name, dtype in timestamped_df.dtypes
            if dtype == "string"
        )
        row_count, total_bytes = timestamped_df.select(
            count("*"), zeroifnull(F.sum(sum(string_sizes, lit(_BYTES_PER_ROW))))
        ).first()
        num_batches = max(
            min_batches, math.ceil(total_bytes / get_default_batch_bytes(self._spark))
        )
        self.rows_per_delivery = row_count // num_batches

        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        upper_bounds = timestamped_df.select(
            percentile_approx("_at", quantiles)
        ).first()[0] or [0]
        batch_index = size(
            F.filter(lit(upper_bounds), lambda bound: bound < col("_at"))
        )
        writer = timestamped_df.withColumn("delivery", batch_index).drop("_at").write
        writer.partitionBy("delivery").parquet(f"{self._folder.path}/waiting")
        batch_dirs = files.child_names(self._spark, f"{self._folder.path}/waiting")
        self._waiting = sorted(batch_dirs, key=lambda name: int(name.partition("=")[2]))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the landing directory."""
        return self._feed.stream(self._spark, f"{self._folder.path}/landed")

    def has_more(self) -> bool:
        """Return whether any batches are still pending."""
        return bool(self._waiting)

    def deliver(self) -> None:
        """Move the next pending batch into the landing directory."""
        name = self._waiting.pop(0)
        self._folder.move(f"waiting/{name}", f"landed/{name}")


def run_replays(replays: Sequence[Replay], streams: Sequence[Stream]) -> None:
    """Deliver all replay batches to ``streams``, then drain the streams.

    The streams are stopped during each delivery, so they never read a partial batch, and resume
    from their checkpoints afterwards.
    """
    spark = streams[0].rows.sparkSession
    replay_conf = _get_replay_conf(spark, replays)
    while pending_replays := [replay for replay in replays if replay.has_more()]:
        for replay in pending_replays:
            replay.deliver()
        run_concurrently(
            spark, *(partial(stream.run_available, replay_conf) for stream in streams)
        )
    run_concurrently(spark, *(stream.drain for stream in streams))


def _get_replay_conf(spark: SparkSession, replays: Sequence[Replay]) -> dict[str, str]:
    estimated_tasks = (
        max(replay.rows_per_delivery for replay in replays) // _ROWS_PER_TASK
    )
    target_partitions = max(estimated_tasks, spark.sparkContext.defaultParallelism)
    return {
        # AQE cannot coalesce state store partitions, and each one writes files in every micro-batch.
        _SHUFFLE_PARTITIONS_KEY: str(
            min(target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
        ),
        # No-data micro-batches aren't needed to close windows early, as the next batch follows immediately.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
