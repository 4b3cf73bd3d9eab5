"""Tests for lookup joins and the set-similarity join, covering the small- and large-input code paths."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import create_df, sort_nulls_first, get_physical_plan, rows
from wardlog.operators import joins
from wardlog.operators.joins import lookup_join, salted_join
from wardlog.operators.similarity import find_similar_sets


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows are duplicates with key 0 and some keys are null."""
    key = expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id END")
    return spark.range(4000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 4000, 3).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(skewed, lookup, no_broadcast, how):
    assert rows(salted_join(skewed, lookup, ["key"], how, 100)) == rows(
        skewed.join(lookup, "key", how)
    )


def get_max_partition_rows(df):
    return max(
        size for (size,) in rows(df.groupBy(spark_partition_id()).count(), "count")
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_splits_hot_key_from_single_partition(
    skewed, lookup, no_broadcast, configure, hot_key
):
    configure(
        {
            "spark.sql.shuffle.partitions": 200,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    partitioned_df = skewed.replace(0, hot_key).repartition(4, "key")

    assert get_max_partition_rows(partitioned_df.join(lookup, "key", "left")) >= 2000
    assert (
        get_max_partition_rows(
            salted_join(partitioned_df, lookup, ["key"], "left", rows_per_shard=100)
        )
        < 500
    )


def test_chained_lookups_compute_large_side_once(spark, skewed, lookup, no_broadcast):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    joined_df = skewed.mapInArrow(count_rows, skewed.schema)
    for name in ("first", "second"):
        joined_df = salted_join(
            joined_df, lookup.withColumnRenamed("value", name), ["key"], "left", 100
        )

    assert len(rows(joined_df)) == row_counter.value == 4000


def test_lookup_is_broadcast_only_within_threshold(skewed, lookup, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(skewed, lookup, ["key"], "left")
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(skewed, lookup, ["key"], "left")
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 3)
    rng = random.Random(1)
    sets = {
        f"owner{n:02d}": set(rng.sample(range(13), rng.randint(3, 11)))
        for n in range(70)
    }
    sets |= {f"copy{n}": set(range(7 + 3 * (n % 2))) for n in range(15)}
    items_df = create_df(
        spark,
        "owner STRING, item INT",
        [(owner, item) for owner in sets for item in sets[owner]],
    )

    eligible_sets = sorted(
        (owner, members) for owner, members in sets.items() if len(members) >= 5
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_sets, 2)
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert rows(find_similar_sets(items_df, threshold, min_size=5)) == sort_nulls_first(
        expected
    )
