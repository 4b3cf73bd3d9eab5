"""Iterative graph operators that run until convergence.

Each pass is checkpointed to shared scratch space, which truncates lineage and limits recomputation
after an executor failure to one pass.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from wardlog.cluster.scratch import Staged, stage
from wardlog.operators.frames import union_all
from wardlog.operators.joins import (
    ROWS_PER_SHARD,
    explode_salts,
    lookup_join,
    hash_salt,
)

# Residual rank in a closed cycle of 1, 2, 3 or 6 nodes returns to its starting node after this many steps.
_STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> Staged:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    The label is one of the component's nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): every node merges into the neighbour with the smallest hash, so the graph
    shrinks by a constant factor per pass, regardless of its diameter.
    """
    mappings = []
    remaining_edges = stage(edges.select("a", "b"))
    for seed in count():
        with remaining_edges as edges_df:
            mappings.append(stage(_merge_targets(edges_df, seed)))
            contracted_df = _relabel(
                _relabel(remaining_edges, "a", mappings[-1]), "b", mappings[-1]
            )
            canonical_df = contracted_df.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            )
            remaining_edges = stage(canonical_df.where(col("a") != col("b")).distinct())
        if remaining_edges.rows.isEmpty():
            break
    components = mappings.pop()
    while mappings:
        components = stage(_relabel(mappings.pop(), "component", components))
    return components


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("hash"), col(node_col).alias("node")
        )

    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_node("a"), hash_node("b")).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame | Staged, column: str, mapping: Staged) -> DataFrame:
    labels = mapping.select(col("node").alias(column), col("component").alias("_label"))
    labelled_df = lookup_join(df, labels, [column], "left")
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``in_degree``, ``out_degree`` and ``score`` per ``node`` of distinct ``src``-``dst`` edges.

    Each score is within the relative ``tolerance`` of PageRank, with dangling nodes linking to all nodes.

    The scores are proportional to the solution of rank = 1 + damping * inflow. Starting from
    ``pending`` = 1, each pass propagates this residual along the edges and adds it to the rank of
    each node it visits. The largest remaining residual bounds every node's relative error.
    """
    edges = stage(edges.select("src", "dst")).rows
    nodes = stage(_compute_degrees(edges))
    weighted_edges = stage(_build_weighted_edges(edges, nodes, damping)).rows
    ranks_df = nodes.rows.select(
        "node", "shards", lit(0.0).alias("rank"), lit(1.0).alias("pending")
    )
    error = 1.0
    while error > tolerance / (2 + tolerance):
        ranks_df, error, total_rank = _update_ranks(
            stage(_propagate_residuals(ranks_df, weighted_edges)).rows, damping
        )
    scores_df = ranks_df.select("node", (col("rank") / total_rank).alias("score"))
    return nodes.rows.drop("shards").join(scores_df.hint("merge"), "node")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints_df = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    degrees_df = endpoints_df.groupBy("node").agg(
        count_if(col("end") == 1).alias("in_degree"),
        count_if(col("end") == 0).alias("out_degree"),
    )
    return degrees_df.withColumn(
        "shards", floor(col("out_degree") / ROWS_PER_SHARD) + 1
    )


def _build_weighted_edges(edges: DataFrame, nodes: Staged, damping: float) -> DataFrame:
    """Weight each edge by its ``share`` of the source's rank, salting the edges of high-degree sources.

    Each node also gets a self-loop with a null share, which carries its totals to the next step.
    """
    src_nodes = nodes.select(col("node").alias("src"), "out_degree", "shards")
    dst_nodes = nodes.select(col("node").alias("dst"), "shards")
    weighted_df = lookup_join(edges, src_nodes, ["src"]).select(
        "src",
        "dst",
        hash_salt("shards", "dst").alias("shard"),
        (damping / col("out_degree")).alias("share"),
    )
    self_loops_df = dst_nodes.rows.withColumns({"src": col("dst"), "shard": lit(0)})
    return union_all(lookup_join(weighted_df, dst_nodes, ["dst"]), self_loops_df)


def _propagate_residuals(ranks_df: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    """Run one pass, adding the residual that flowed through each node (``passed``) and that remains (``left``).

    Both sides of each step's join grow with the graph. Without the merge hint, Spark would collect
    and broadcast one of them at every step.
    """

    def carry_forward(value: Column) -> Column:
        return F.sum(when(isnull("share"), value))

    aggregations = [
        carry_forward(col("rank")).alias("rank"),
        carry_forward(col("pending")).alias("pending"),
        carry_forward(col("passed") + col("left")).alias("passed"),
        coalesce(F.sum(col("left") * col("share")), lit(0.0)).alias("left"),
    ]
    join_cols = [col("node").alias("src"), explode_salts(col("shards")).alias("shard")]
    state_df = ranks_df.withColumns({"passed": lit(0.0), "left": col("pending")})
    for _ in range(_STEPS_PER_PASS):
        messages_df = state_df.select(
            *join_cols, "rank", "pending", "passed", "left"
        ).join(weighted_edges.hint("merge"), ["src", "shard"])
        state_df = messages_df.groupBy(col("dst").alias("node"), "shards").agg(
            *aggregations
        )
    return state_df


def _update_ranks(
    propagated_df: DataFrame, damping: float
) -> tuple[DataFrame, float, float]:
    """Apply one pass and return the new ranks, their error bound and their sum.

    Once the residual only circulates in cycles, the remaining passes form a geometric series and can
    be extrapolated (Haveliwala et al., 2003). Extrapolation is used whenever it leaves a smaller residual.
    """

    def build_update(factor: float) -> dict[str, Column]:
        return {
            "rank": col("rank") + factor * col("passed"),
            "pending": col("pending") + factor * (col("left") - col("pending")),
        }

    def compute_metrics(update: dict[str, Column]) -> Column:
        residual = F.abs(update["pending"])
        metrics = (F.sum(residual), F.max(residual), F.sum(update["rank"]))
        return array(*(coalesce(metric, lit(0.0)) for metric in metrics))

    candidates = [build_update(1.0), build_update(1 / (1 - damping**_STEPS_PER_PASS))]
    candidate_metrics = propagated_df.agg(*map(compute_metrics, candidates)).first()
    (_, error, total_rank), best_update = min(
        zip(candidate_metrics, candidates), key=lambda pair: pair[0]
    )
    return (
        propagated_df.withColumns(best_update).drop("passed", "left"),
        error,
        total_rank,
    )


def earliest_arrivals(sources: DataFrame, edges: DataFrame | Staged) -> Staged:
    """Return the earliest arrival time, ``reached_at``, for each reachable ``node`` of a temporal graph.

    ``sources`` (``node``, ``ts``) gives the start nodes and times. An edge (``src``, ``dst``, ``ts``)
    can be traversed if its source was reached strictly earlier. Each pass expands only the frontier:
    the nodes whose arrival time improved in the previous pass.
    """
    initial_df = sources.groupBy("node").agg(F.min("ts").alias("reached_at"))
    arrivals = stage(initial_df.withColumn("improved", lit(True)))
    frontier_cols = [col("node").alias("src"), "reached_at"]
    while not (
        frontier := stage(arrivals.rows.where("improved").select(frontier_cols))
    ).rows.isEmpty():
        traversed_df = lookup_join(edges, frontier, ["src"]).where(
            col("ts") > col("reached_at")
        )
        earliest_ts = least(F.min("ts"), F.min("reached_at"))
        with frontier, arrivals as previous_df:
            arrivals = stage(
                union_all(
                    previous_df, traversed_df.select(col("dst").alias("node"), "ts")
                )
                .groupBy("node")
                .agg(
                    earliest_ts.alias("reached_at"),
                    (~earliest_ts.eqNullSafe(F.min("reached_at"))).alias("improved"),
                )
            )
    return arrivals.select("node", "reached_at")
