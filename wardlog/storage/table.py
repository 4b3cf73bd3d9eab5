"""Append-only Parquet tables with idempotent writes."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from enum import Enum
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    str_to_map,
    timestamp_micros,
    trunc,
    try_element_at,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardlog.cluster import files
from wardlog.cluster.files import ManagedDirectory
from wardlog.cluster.scratch import stage
from wardlog.functions.clock import utc_date
from wardlog.operators.frames import cached, conform_to_schema, empty_frame, task_count
from wardlog.operators.joins import broadcast_threshold, fits_broadcast, null_safe_join

# Have each task commit its own files. Otherwise, output from a killed job's completed tasks is
# invisible to the next run's existing-key check, and is then committed along with that run's output.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_HASH_BYTES = 8
_GENERATION_COLUMN = "generation"
_INITIAL_GENERATION = "initial"


class PartitionPeriod(Enum):
    """Time granularity of a partition. The value is the partition column name."""

    DAY = "event_date"
    MONTH = "event_month"

    def of(self, ts: str) -> Column:
        """Return the UTC start date of the period containing ``ts``."""
        return (
            utc_date(ts)
            if self is PartitionPeriod.DAY
            else trunc(utc_date(ts), "month")
        )


@dataclass(frozen=True)
class TableLayout:
    """The schema, keys and partitioning of a table.

    Attributes:
        schema: Column DDL, excluding the partition column.
        keys: Columns that uniquely identify a row. The first must be non-null; its range prunes
            the scan for existing rows, which works best if it increases over time.
        period: Partition granularity, or ``None`` for an unpartitioned table.
        time: Timestamp column the partition is derived from; must be equal across duplicates of a row.
    """

    schema: str
    keys: tuple[str, ...]
    period: PartitionPeriod | None = PartitionPeriod.DAY
    time: str = "ts"


class Table:
    """A directory of Parquet files with one writer at a time. A missing directory reads as an empty table."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._partition_columns = [layout.period.value] if layout.period else []
        self._order = (
            [layout.time, layout.keys[0]] if layout.period else [layout.keys[0]]
        )
        self._schema = ", ".join(
            [layout.schema, *(f"{c} DATE" for c in self._partition_columns)]
        )

    def periods(self) -> list[date]:
        """Return the dates of the existing partitions, oldest first."""
        names = files.child_names(self.spark, self.path)
        return [date.fromisoformat(name.partition("=")[2]) for name in names]

    def partition_name(self, period: date) -> str:
        """Return the directory name of a partition."""
        return f"{self.layout.period.value}={period.isoformat()}"

    def read(self, periods: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        existing_paths = [
            path for path in self._folders(periods) if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return empty_frame(self.spark, self._schema)
        return (
            self.spark.read.schema(self._schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
            .drop(_GENERATION_COLUMN)
        )

    def load(
        self,
        source_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows whose key is not already stored. Exact duplicates are dropped; empty input is a no-op.

        Args:
            source_df: Rows with the key and time columns. Evaluated more than once, so it should be a plain scan.
            transform: Converts new rows to their stored form, or filters them out. Applied only once per row.
        """
        if not files.exists(self.spark, self.path):
            self.append(source_df, transform)
        elif partition_stats := self._extents(source_df):
            staged_keys = stage(self._stored_keys(source_df, partition_stats))
            with staged_keys as existing_keys:
                if not existing_keys.isEmpty():
                    lookup_df = (
                        broadcast(existing_keys)
                        if fits_broadcast(staged_keys)
                        else existing_keys
                    )
                    source_df = null_safe_join(
                        source_df, lookup_df, self.layout.keys, "anti"
                    )
                self.append(source_df, transform)

    def append_new(self, df: DataFrame) -> None:
        """Like :meth:`load`, for input that is expensive to compute and small enough to cache."""
        with cached(self._conform(df)) as cached_df:
            self.load(cached_df)

    def append(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Like :meth:`load`, but without checking for existing keys."""
        if not df.isEmpty():
            self._write(
                self._conform(transform(self._distinct_by_file(df))),
                self._partition_columns,
            )

    def _folders(self, periods: Iterable[date] | None) -> list[str]:
        names = (
            [""] if periods is None else sorted(map(self.partition_name, set(periods)))
        )
        return [f"{self.path}/{name}" for name in names]

    def _conform(self, df: DataFrame) -> DataFrame:
        if period := self.layout.period:
            df = df.withColumn(period.value, period.of(self.layout.time))
        return conform_to_schema(df, StructType.fromDDL(self._schema))

    def _extents(self, source_df: DataFrame) -> list[Row]:
        """Collect the row count and the min/max of the first key and timestamp for each affected partition."""
        period = self.layout.period
        key = self.layout.keys[0]
        epoch_micros = unix_micros(self.layout.time) if period else lit(0)
        stats_df = source_df.groupBy(
            (period.of(self.layout.time) if period else lit(None)).alias("period")
        ).agg(
            array(F.min(key), F.max(key)).alias("keys"),
            array(F.min(epoch_micros), F.max(epoch_micros)).alias("epochs"),
            count("*").alias("size"),
        )
        return stats_df.collect()

    def _stored_keys(
        self, source_df: DataFrame, partition_stats: list[Row]
    ) -> DataFrame:
        """Return the stored keys that may also appear in ``source_df``.

        Reads only the key columns, within the min/max bounds of each affected partition. If the source's
        key hashes are small enough to broadcast, a semi join drops all other keys during that scan.
        """

        def build_range_predicate(stats: Row) -> Column:
            in_key_range = col(self.layout.keys[0]).between(*stats["keys"])
            min_ts, max_ts = (
                timestamp_micros(lit(epoch_micros)) for epoch_micros in stats["epochs"]
            )
            return (
                in_key_range & col(self.layout.time).between(min_ts, max_ts)
                if self.layout.period
                else in_key_range
            )

        target_df = self.read(
            [stats["period"] for stats in partition_stats]
            if self.layout.period
            else None
        )
        existing_keys = target_df.where(
            _any_of([build_range_predicate(stats) for stats in partition_stats])
        ).select(*self.layout.keys)
        if _HASH_BYTES * sum(
            stats["size"] for stats in partition_stats
        ) > broadcast_threshold(self.spark):
            return existing_keys
        key_hash = xxhash64(*self.layout.keys)
        source_hashes = conform_to_schema(source_df, existing_keys.schema).select(
            key_hash.alias("_offered")
        )
        return existing_keys.join(
            broadcast(source_hashes), key_hash == col("_offered"), "semi"
        )

    def _distinct_by_file(self, df: DataFrame) -> DataFrame:
        return df.distinct().hint("rebalance")

    def _write(self, df: DataFrame, partition_cols: list[str]) -> None:
        writer = df.sortWithinPartitions(*partition_cols, *self._order).write.mode(
            "append"
        )
        writer.options(**_COMMITTER_V2_OPTIONS).partitionBy(*partition_cols).parquet(
            self.path
        )


class EventTable(Table):
    """A large date-partitioned table whose files are clustered by time, so time filters can skip most of them.

    Each date partition has one directory per *generation*. Compaction writes a new generation, then
    commits it with an empty marker file. No files are moved or deleted.
    """

    def merge(self, day: date, rows_per_file: int) -> None:
        """Compact a partition into files of about ``rows_per_file`` rows, unless it is already compacted."""
        generation, compacted_file_count = self._generations().get(
            day, (_INITIAL_GENERATION, 0)
        )
        if len(files.child_names(self.spark, self._folder(day, generation))) <= max(
            compacted_file_count, 1
        ):
            return
        df = self.read([day]).drop(*self._partition_columns)
        repartitioned_df = df.repartitionByRange(
            ceil(df.count() / rows_per_file), *self._order
        )
        next_generation = (
            1
            if generation == _INITIAL_GENERATION
            else int(generation.partition("-")[0]) + 1
        )
        output_dir = ManagedDirectory(
            self.spark,
            f"{self.path}/{self.partition_name(day)}",
            f"{_GENERATION_COLUMN}={next_generation:06d}",
        )
        repartitioned_df.sortWithinPartitions(*self._order).write.mode(
            "append"
        ).parquet(output_dir.path)
        marker = f"{day}_{output_dir.path.rpartition('=')[2]}_{len(files.child_names(self.spark, output_dir.path))}"
        files.touch(self.spark, f"{self.path}/_merged/{marker}")

    def superseded(self) -> list[str]:
        """Return the generation directories that readers no longer use."""
        active_paths = set(self._folders(None))
        partition_paths = (
            f"{self.path}/{self.partition_name(day)}" for day in self._generations()
        )
        generation_paths = (
            f"{parent}/{name}"
            for parent in partition_paths
            for name in files.child_names(self.spark, parent)
        )
        return [path for path in generation_paths if path not in active_paths]

    def _generations(self) -> dict[date, tuple[str, int]]:
        """Map each compacted date to its active generation and the number of files the compaction wrote."""
        markers = (
            name.split("_")
            for name in files.child_names(self.spark, f"{self.path}/_merged")
        )
        return {
            date.fromisoformat(day): (generation, int(file_count))
            for day, generation, file_count in markers
        }

    def _folder(self, day: date, generation: str) -> str:
        return (
            f"{self.path}/{self.partition_name(day)}/{_GENERATION_COLUMN}={generation}"
        )

    def _folders(self, periods: Iterable[date] | None) -> list[str]:
        generations = self._generations()
        days = self.periods() if periods is None else sorted(set(periods))
        return [
            self._folder(
                day, generations[day][0] if day in generations else _INITIAL_GENERATION
            )
            for day in days
        ]

    def _distinct_by_file(self, df: DataFrame) -> DataFrame:
        """Range-partition and deduplicate the rows, using the load's only shuffle.

        Duplicates share a timestamp and key, so the shuffle co-locates them. Each task holds its whole
        partition while deduplicating and sorting, so larger loads use more partitions.
        """
        num_partitions = task_count(df)
        repartitioned_df = (
            df.repartitionByRange(num_partitions, *self._order)
            if num_partitions > 1
            else df.repartitionByRange(*self._order)
        )
        return repartitioned_df.distinct()

    def _write(self, df: DataFrame, partition_cols: list[str]) -> None:
        generation_map_str = ",".join(
            f"{day}:{generation}"
            for day, (generation, _) in self._generations().items()
        )
        active_generation = try_element_at(
            str_to_map(lit(generation_map_str)),
            col(PartitionPeriod.DAY.value).cast("string"),
        )
        output_df = df.withColumn(
            _GENERATION_COLUMN, coalesce(active_generation, lit(_INITIAL_GENERATION))
        )
        super()._write(output_df, [*partition_cols, _GENERATION_COLUMN])


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, which must not already exist, and return the data read back from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _any_of(predicates: list[Column]) -> Column:
    """Combine ``predicates`` with OR as a balanced tree, so the expression stays shallow for long lists."""
    middle = len(predicates) // 2
    return (
        _any_of(predicates[:middle]) | _any_of(predicates[middle:])
        if middle
        else predicates[0]
    )
