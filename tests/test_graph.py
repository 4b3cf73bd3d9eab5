"""Tests for graph operators against exact reference solutions."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.support import (
    time_at,
    create_df,
    get_physical_plan,
    rows,
    sql,
    to_sorted_tuples,
)
from wardlog.cluster.scratch import stage
from wardlog.operators import graph
from wardlog.plans.investigations import login_graph_rank


def assert_page_rank(rank_rows, edges):
    nodes = sorted({node for edge in edges for node in edge})
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    transition_matrix = np.array(
        [[0 if out_degree[node] else 1 / len(nodes) for node in nodes] for _ in nodes],
        float,
    )
    for source, target in edges:
        transition_matrix[nodes.index(target), nodes.index(source)] = (
            1 / out_degree[source]
        )
    expected_ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    assert [row[:3] for row in rank_rows] == [
        (node, in_degree[node], out_degree[node]) for node in nodes
    ]
    assert [row[3] for row in rank_rows] == pytest.approx(expected_ranks, rel=1e-3)


def test_connected_components_with_long_chain_hub_and_self_loop(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2000),
        (1001, 1000),
    ]

    node_components = rows(
        graph.connected_components(create_df(spark, "a INT, b INT", edges)).rows,
        "node",
        "component",
    )

    assert [node for node, _ in node_components] == [
        *range(300),
        *range(1000, 1100),
        2000,
    ]
    assert len({component for _, component in node_components}) == 3
    assert all(node // 1000 == component // 1000 for node, component in node_components)


def test_page_rank_with_cycles_dangling_nodes_and_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr(graph, "ROWS_PER_SHARD", 4)
    edges = [(0, node) for node in range(1, 20)] + [
        (1, 2),
        (2, 1),
        (3, 4),
        (4, 5),
        (5, 3),
        (6, 0),
        (30, 1),
    ]

    assert_page_rank(
        rows(graph.page_rank(create_df(spark, "src INT, dst INT", edges))), edges
    )


def test_page_rank_iterations_do_not_broadcast(spark, monkeypatch):
    staged_dfs = []
    edges = [(0, 1), (1, 2), (2, 0), (3, 0)]
    monkeypatch.setattr(graph, "stage", lambda df: staged_dfs.append(df) or stage(df))

    ranks_df = graph.page_rank(create_df(spark, "src INT, dst INT", edges))

    iteration_dfs = [df for df in staged_dfs if "pending" in df.columns]
    assert iteration_dfs and not any(
        "Broadcast" in get_physical_plan(df) for df in [*iteration_dfs, ranks_df]
    )
    assert_page_rank(rows(ranks_df), edges)


def test_page_rank_on_recorded_logins(spark, recorded):
    edges_query = """
        SELECT DISTINCT rhost, sender_ip FROM syslog_store
        WHERE authentication = 'successful' AND rhost NOT IN ('', sender_ip)
    """
    assert_page_rank(
        rows(login_graph_rank(spark, recorded)),
        to_sorted_tuples(sql(recorded, edges_query)),
    )


def test_longer_path_with_earlier_arrival_reaches_more_nodes(spark, no_broadcast):
    edges = [
        ("a", "d", 50),
        ("a", "b", 1),
        ("b", "c", 2),
        ("c", "d", 3),
        ("d", "e", 4),
        ("e", "a", 5),
    ]
    edges += [("b", "same_instant", 1), ("a", "too_early", -1), ("unreached", "a", -9)]

    arrivals = graph.earliest_arrivals(
        create_df(
            spark, "node STRING, ts TIMESTAMP", [("a", time_at(0)), ("a", time_at(9))]
        ),
        create_df(
            spark,
            "src STRING, dst STRING, ts TIMESTAMP",
            [(*endpoints, time_at(second)) for *endpoints, second in edges],
        ),
    )

    assert rows(arrivals.rows) == [
        (node, time_at(second)) for second, node in enumerate("abcde")
    ]
