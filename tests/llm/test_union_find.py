"""Tests for the union-find and Bloom filter utilities shared by several operators."""

import random

from pyspark.sql.functions import col, lit

from tests.support import create_df, rows
from wardlog.llm.bloom import BlockedBloomFilter
from wardlog.llm.union_find import union_find


def test_long_shuffled_chain_has_smallest_node_as_root(spark):
    chain = random.Random(1).sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), (70, 71), (71, 70), (80, 80), (None, 81)]

    forest = union_find(create_df(spark, "a BIGINT, b BIGINT", edges))

    assert rows(forest.rows, "node", "root") == [
        *((node, -50) for node in range(-49, 50)),
        (71, 70),
    ]


def test_resolves_star_graph_without_broadcast_joins(spark, no_broadcast):
    forest = union_find(
        spark.range(300).select(lit(1000).cast("long").alias("a"), col("id").alias("b"))
    )
    assert rows(forest.rows, "node", "root") == [
        (node, 0) for node in (*range(1, 300), 1000)
    ]


def test_empty_edge_list_returns_empty_forest(spark):
    assert (
        rows(
            union_find(create_df(spark, "a BIGINT, b BIGINT", [])).rows, "node", "root"
        )
        == []
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = BlockedBloomFilter.of(spark.range(20_000), "id").probe(
        spark.range(120_000), "id"
    )
    possible_hits = [key for (key,) in rows(probed_df.where("possible_hit"), "id")]

    assert possible_hits[:20_000] == list(range(20_000))
    assert len(possible_hits) < 20_300


def test_bloom_filter_respects_max_bytes(spark):
    assert (
        BlockedBloomFilter.of(spark.range(20_000), "id", max_bytes=640).blocks.count()
        == 10
    )
