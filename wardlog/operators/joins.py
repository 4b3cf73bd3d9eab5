"""Joins that tolerate key skew."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wardlog.cluster.scratch import Staged, stage

ROWS_PER_SHARD = 100_000
ROWS_PER_TILE = 1_000

# Bucket size grows with the table to stay within this count, which bounds the number of hot keys.
_MAX_SALT_BUCKETS = 100_000


def lookup_join(
    df: DataFrame | Staged,
    lookup: DataFrame | Staged,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key. ``how`` must be an inner or left join type.

    The lookup is staged first to measure its size. If it fits Spark's broadcast threshold, it is
    broadcast to avoid shuffling ``df``; otherwise this falls back to :func:`salted_join`.
    """
    lookup = _ensure_staged(lookup)
    if not fits_broadcast(lookup):
        return salted_join(df, lookup.rows, keys, how)
    left_df = df.rows if isinstance(df, Staged) else df
    return left_df.join(broadcast(lookup.rows), list(keys), how)


def salted_join(
    df: DataFrame | Staged,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df`` and replicates its lookup row per salt.

    ``df`` is materialised to files once. Each row's salt comes from its file name and row index, which
    spreads duplicate rows regardless of input partitioning and is deterministic across task retries.
    """
    keys, staged_df = list(keys), _ensure_staged(df).rows
    row_count = staged_df.count()
    if row_count <= rows_per_shard:
        return staged_df.join(lookup, keys, how)
    bucket_size = max(rows_per_shard, row_count / _MAX_SALT_BUCKETS)
    bucket_counts_df = staged_df.groupBy(*keys).agg(
        ceil(count("*") / bucket_size).alias("_shards")
    )
    hot_keys_df = broadcast(stage(bucket_counts_df.where(col("_shards") > 1)).rows)
    shards = coalesce("_shards", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side_df, hot_keys_df, keys, "left")
            .withColumn("_salt", salt)
            .drop("_shards")
        )

    hashed_df = staged_df.withColumn(
        "_salt", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    left = add_salt(hashed_df, pmod("_salt", shards))
    right = add_salt(lookup, explode_salts(shards))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(table: Staged) -> bool:
    """Return whether the measured size of ``table`` is within Spark's broadcast threshold."""
    return table.size_in_bytes() <= broadcast_threshold(table.rows.sparkSession)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or -1 if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if threshold.startswith("-"):
        return -1
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        threshold
    )


def hash_salt(shards: Column | str, *hash_cols: Column | str) -> Column:
    """Return a salt in [0, ``shards``) by hashing ``hash_cols``, so it is deterministic across task retries."""
    return pmod(xxhash64(*hash_cols), shards)


def explode_salts(shards: Column) -> Column:
    """Return a generator expression that replicates a row once per salt in [0, ``shards``)."""
    return explode(sequence(lit(0), shards - 1))


def tile_count(group_size_col: str) -> Column:
    """Return the number of tiles to split a group into for a many-to-many join."""
    return ceil(col(group_size_col) / ROWS_PER_TILE)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe key comparison. ``how`` must be an inner or left join type."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def _ensure_staged(df: DataFrame | Staged) -> Staged:
    return df if isinstance(df, Staged) else stage(df)
