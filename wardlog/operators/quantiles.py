"""Exact quantiles that, unlike Spark's ``percentile``, never hold a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from wardlog.operators.timeline import with_running_totals


def compute_exact_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    slice_width: int,
) -> DataFrame:
    """Return ``size``, ``min``, ``mean``, ``max`` and the named quantiles of ``value_col`` per key.

    Values must be integers; nulls are ignored. Quantile q of n values lies at position
    q(n - 1), interpolated linearly. Positions are looked up in a cumulative histogram, bucketed
    so that each window partition sorts at most ``slice_width`` consecutive values of a key.
    """
    value = col(value_col)
    frequency = col("count")
    histogram_df = df.where(value.isNotNull()).groupBy(*keys, value_col).count()
    cumulative_df = with_running_totals(
        histogram_df, keys, [value_col], floor(value / slice_width), seen=frequency
    )

    def interpolate_quantile(q: float) -> Column:
        position = q * (col("seen_total") - 1)
        lower = F.min(when(col("seen") > floor(position), value))
        upper = F.min(when(col("seen") > ceil(position), value))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_df.groupBy(*keys).agg(
        F.sum(frequency).alias("size"),
        F.min(value).alias("min"),
        (F.sum(value.cast("double") * frequency) / F.sum(frequency)).alias("mean"),
        F.max(value).alias("max"),
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )
