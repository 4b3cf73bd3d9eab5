"""Skew-resistant ordered operators that never sort a key's full history in one task.

A plain window per key would send every row of a hot key, such as the jump host, to a single task.
These operators split each key's rows into *slices*: contiguous ranges of the sort order, such as
ten-minute buckets. Slices run in parallel, and only a row or two per slice reach the merge step.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    every,
    greatest,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from wardlog.cluster.scratch import stage
from wardlog.functions.clock import MINUTE, floor_time, shift_time
from wardlog.operators.frames import union_all

Aggregate = Callable[[Column | str], Column]

# Spreads one key's week of data over about 1,000 tasks, and leaves about 50,000 slices per year to merge.
TIME_SLICE = 10 * MINUTE

_ID_BLOCK_BITS = 16


def time_slice(ts_col: str = "ts") -> Column:
    """Return a slice key that buckets rows into fixed time intervals."""
    return floor_time(ts_col, TIME_SLICE)


def instant_slice(id_col: str) -> Column:
    """Return a slice key of timestamp and ID block, for inputs that can repeat one event under many IDs."""
    return struct("ts", shiftright(id_col, _ID_BLOCK_BITS))


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Sequence[Column],
    columns: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row with the same key, or null.

    Args:
        order: Columns that sort each key's rows without ties.
        slices: Slice keys over that sort order, from finest to coarsest.
        keep: A filter that may reference ``previous``. It is applied as early as possible.
    """
    keep = lit(True) if keep is None else keep
    is_resolved = col("previous").isNotNull() & col("_has_next")
    df = df.withColumns({"previous": lit(None), "_has_next": lit(False)})
    for slice_key in (*slices, lit(0)):
        salt = when(is_resolved, struct(*order))
        window = Window.partitionBy(*keys, slice_key, salt).orderBy(*order)
        neighbor_cols = {
            "previous": coalesce("previous", lag(struct(*columns)).over(window)),
            "_has_next": col("_has_next") | lead(lit(True), 1, False).over(window),
        }
        df = df.withColumns(neighbor_cols).where(~is_resolved | keep)
    return df.where(keep).drop("_has_next")


def find_state_runs(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    state_col: str,
    slices: Sequence[Column],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same key and state (gaps and islands).

    Rows are ordered by ``ts`` and ``id_col``. The result has the keys, the state, the ``ts`` and
    ``id_col`` of the run's first row, ``row_count``, ``until`` (the start of the next run, or null)
    and ``is_first``. ``state_col`` must not be null. ``slices`` go from finest to coarsest.
    ``weight`` names a column with the number of consecutive rows that each input row represents.
    """
    runs_df = df.select(
        *keys,
        state_col,
        "ts",
        id_col,
        (col(weight) if weight else lit(1)).alias("row_count"),
        lit(None).cast("timestamp").alias("until"),
        lit(True).alias("is_first"),
    )
    for slice_key in (*slices, lit(0)):
        runs_df = _merge_adjacent_runs(runs_df, keys, id_col, state_col, slice_key)
    return runs_df


def _merge_adjacent_runs(
    runs_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    state_col: str,
    slice_key: Column,
) -> DataFrame:
    """Merge adjacent partial runs within each slice. A run with both boundaries known gets its own group."""
    is_complete = ~col("is_first") & col("until").isNotNull()
    group_key = struct(slice_key, when(is_complete, col(id_col)))
    window = Window.partitionBy(*keys, "_group").orderBy("ts", id_col)
    previous_state = lag(state_col).over(window)
    flagged_df = runs_df.withColumn("_group", group_key).withColumns(
        {
            "_starts": ~(col("is_first") & previous_state.eqNullSafe(col(state_col))),
            "is_first": col("is_first") & previous_state.isNull(),
            "until": coalesce("until", lead("ts").over(window)),
        }
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged_df.withColumn("_run", count_if("_starts").over(running_window))
        .groupBy(*keys, "_group", "_run", state_col)
        .agg(
            F.min("ts").alias("ts"),
            F.max(when(col("_starts"), col(id_col))).alias(id_col),
            F.sum("row_count").alias("row_count"),
            when(every(col("until").isNotNull()), F.max("until")).alias("until"),
            bool_or("is_first").alias("is_first"),
        )
        .drop("_group", "_run")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Mapping[str, tuple[Aggregate, Column]],
) -> DataFrame:
    """Return one row per session: a key's consecutive rows whose ``ts`` are at most ``gap`` apart.

    The result has the keys, ``started``, ``ended`` and the ``measures``, each given as an aggregate
    (sum, min or max) and its input. Rows in the same ``gap``-wide time bucket always share
    a session, so they are pre-aggregated and only the buckets are sorted.
    """
    buckets_df = df.groupBy(*keys, floor_time("ts", gap)).agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        *(
            aggregate(value).alias(name)
            for name, (aggregate, value) in measures.items()
        ),
    )
    return (
        with_session_start(buckets_df, keys, gap)
        .groupBy(*keys, col("session_start").alias("started"))
        .agg(
            F.max("ended").alias("ended"),
            *(aggregate(name).alias(name) for name, (aggregate, _) in measures.items()),
        )
    )


def with_session_start(
    buckets_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``session_start`` to non-overlapping intervals (``started``, ``ended``), one per time bucket."""
    window = Window.partitionBy(*keys).orderBy("started")
    within_gap = col("started") <= shift_time(lag("ended").over(window), gap)
    marked_df = buckets_df.withColumn(
        "session_start", when(within_gap, None).otherwise(col("started"))
    )
    return marked_df.withColumn("session_start", F.max("session_start").over(window))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_key: Column,
    **values: Column,
) -> DataFrame:
    """Add each named value's running sum, including the current row, and its per-key ``<name>_total``.

    Keys must not be null. With no keys, a single task sums the slice totals, one row per slice.
    """

    def add_offset(offset: Column, slice_sum: Column) -> Column:
        return coalesce(offset, lit(0)) + slice_sum

    return _prefix_aggregate(df, keys, order, slice_key, values, F.sum, add_offset)


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_key: Column,
    **values: Column,
) -> DataFrame:
    """Add each named value's running maximum, including the current row. Keys must not be null."""
    running_max_df = _prefix_aggregate(
        df, keys, order, slice_key, values, F.max, greatest
    )
    return running_max_df.drop(*(f"{name}_total" for name in values))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its ``ts``.

    ``output_col`` is a struct of that row's ``ts`` and ``columns``, or null. Ties on ``ts`` go to
    the right row with the greatest ``columns``. Keys must not be null. To avoid a range join,
    both sides are unioned into one timeline and the latest right row is forward-filled.
    """
    candidates_df = right.select(*keys, "ts", struct("ts", *columns).alias(output_col))
    timeline_df = (
        union_all(candidates_df, left.select(*keys, "ts", lit(True).alias("_asked")))
        .groupBy(*keys, "ts")
        .agg(F.max(output_col).alias(output_col), bool_or("_asked").alias("_asked"))
    )
    latest_df = with_running_max(
        timeline_df, keys, ["ts"], time_slice(), **{output_col: col(output_col)}
    )
    return left.join(
        latest_df.where("_asked").select(*keys, "ts", output_col), [*keys, "ts"], "left"
    )


def _prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_key: Column,
    values: Mapping[str, Column],
    aggregate: Aggregate,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a two-level prefix aggregate: over a key's preceding slices, then within the row's slice.

    Both levels read the input, so it is staged to avoid computing it twice.
    """
    sliced_df = stage(df.withColumn("_slice", slice_key)).rows
    per_slice_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefixes_df = per_slice_df.select(
        *keys,
        "_slice",
        struct(
            *(aggregate(name).over(preceding_window).alias(name) for name in values)
        ).alias("_before"),
        *(aggregate(name).over(full_window).alias(f"{name}_total") for name in values),
    )
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        name: combine(col("_before")[name], aggregate(value).over(slice_window))
        for name, value in values.items()
    }
    return (
        sliced_df.join(prefixes_df, [*keys, "_slice"])
        .withColumns(running_cols)
        .drop("_slice", "_before")
    )
