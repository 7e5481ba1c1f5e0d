"""Connected components, topological levels and cycle detection, in few iterations even on long chains.

Every iteration is materialized to scratch storage, so query plans stay short and a lost executor costs
only one iteration. Intermediate tables are released as soon as no later iteration needs them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerota.operators.combine import all_not_null, skew_safe_join, union_all
from carerota.sources.scratch import materialize, materialize_and_count, release

# Distances along a cycle are meaningless and double in every iteration; this cap prevents overflow.
_MAX_LEVEL = 2**61
# Nodes with at most this many pending dependencies inline each other's bounds, giving at most its square per node.
_MAX_INLINED_BOUNDS = 8


def build_edges_by_shared_key(
    df: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes with equal, non-null ``key_cols``.

    Each node is linked only to its group's minimum node, so a group of n yields n edges rather than all pairs.
    """
    members_df = df.filter(all_not_null(node_col, *key_cols))
    hubs_df = members_df.groupBy(*key_cols).agg(
        F.min(node_col).alias("a"), F.count("*").alias("members")
    )
    return skew_safe_join(
        members_df, hubs_df.filter("members > 1"), key_cols, "inner"
    ).select("a", F.col(node_col).alias("b"))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute the connected components of the undirected graph with edges ``(a, b)``.

    Returns ``node``, ``component`` (its minimum node) and ``size`` for each node that is linked to
    another. Each iteration contracts nodes into the one with the lowest hash in a neighbourhood, which
    shrinks any graph by a constant factor on average (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges_df, edge_count = _normalize_edges(edges_df)
    leader_dfs = []
    while edge_count or not leader_dfs:
        leader_dfs.append(_pick_leaders(edges_df, salt=len(leader_dfs)))
        previous_df = edges_df
        for endpoint in ("a", "b"):
            edges_df = (
                skew_safe_join(edges_df, leader_dfs[-1], {endpoint: "node"})
                .withColumn(endpoint, F.col("leader"))
                .drop("leader")
            )
        edges_df, edge_count = _normalize_edges(edges_df)
        release(previous_df)
    release(edges_df)

    labels_df = leader_dfs[-1]
    for previous_df in reversed(leader_dfs[:-1]):
        joined_df = skew_safe_join(
            previous_df,
            labels_df.withColumnRenamed("leader", "later"),
            {"leader": "node"},
        )
        labels_df = joined_df.select(
            "node", F.coalesce("later", "leader").alias("leader")
        )
    if len(leader_dfs) > 1:
        labels_df = materialize(labels_df)
        release(*leader_dfs)
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_safe_join(labels_df, components_df, "leader").drop("leader")


def _normalize_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize_and_count(
        edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _pick_leaders(edges_df: DataFrame, salt: int) -> DataFrame:
    """Assign each node a leader: the lowest-hash node among its lowest-hash neighbour and that node's neighbours.

    Going through the neighbour lets a hub and all of its leaves contract in a single iteration.
    """
    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    candidates_df = (
        adjacency_df.filter(all_not_null("node"))
        .groupBy("node")
        .agg(F.min(_hash_rank("other", salt)).alias("lowest"))
        .withColumns(
            {
                "via": F.col("lowest.node"),
                "leader": F.least(_hash_rank("node", salt), "lowest")["node"],
            }
        )
    )
    leaders_df = skew_safe_join(
        candidates_df.select("node", "via"),
        candidates_df.select("node", "leader"),
        {"via": "node"},
    )
    return materialize(leaders_df.drop("via"))


def _hash_rank(node_col: str, salt: int) -> Column:
    """Return a ``(hash, node)`` sort key. Random ranks keep the iteration count low for any ordering of IDs."""
    return F.struct(
        F.xxhash64(F.lit(salt), node_col).alias("hash"), F.col(node_col).alias("node")
    )


def compute_topological_levels(edges_df: DataFrame) -> DataFrame:
    """Compute the topological level of each ``node`` in the dependency edges ``(node, needs)``.

    ``level`` is the length of the node's longest dependency chain, or null if the node is on a cycle
    or depends on one. Nodes without dependencies have level 0 and are not returned.

    The state is a set of lower bounds, "``node`` is at least ``distance`` above ``needs``", where a null
    ``needs`` means level 0. A node whose bounds all have a null ``needs`` is resolved and leaves the state.
    Chains and trees halve in every iteration, and nodes with few dependencies advance several levels at a time.
    """
    bounds_df = (
        edges_df.filter(all_not_null("node", "needs"))
        .select("node", "needs")
        .distinct()
    )
    bounds_df = materialize(bounds_df.withColumn("distance", F.lit(1).cast("long")))
    summary_dfs, previous_count = [], None
    while True:
        per_node_df = bounds_df.groupBy("node").agg(
            F.count("needs").alias("waits"), F.max("distance").alias("level")
        )
        nodes_df, pending_count = materialize_and_count(per_node_df, "waits > 0")
        summary_dfs.append(nodes_df)
        # If an iteration resolves no node, every pending node depends on another, so all are blocked by cycles.
        if pending_count in (0, previous_count):
            break
        previous_df = bounds_df
        bounds_df = materialize(_compress_paths(bounds_df, nodes_df))
        previous_count = pending_count
        release(previous_df)
    resolved_dfs = [
        summary_df.filter("waits = 0").drop("waits") for summary_df in summary_dfs
    ]
    levels_df = materialize(
        union_all(
            [*resolved_dfs, nodes_df.filter("waits > 0").select("node")],
            allow_missing=True,
        )
    )
    release(bounds_df, *summary_dfs)
    return levels_df


def _compress_paths(bounds_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Make bounds on resolved nodes absolute, and inline the bounds of nodes with few pending dependencies."""
    pending_df = skew_safe_join(
        bounds_df,
        nodes_df.filter("waits > 0").selectExpr("node", "waits AS own"),
        "node",
        "inner",
    )
    updated_df = skew_safe_join(
        pending_df.filter(all_not_null("needs")), nodes_df, {"needs": "node"}
    ).withColumns(
        {
            "needs": F.expr("IF(waits > 0, needs, NULL)"),
            "distance": F.expr("distance + IF(waits = 0, level, 0)"),
        }
    )
    bounds_df = updated_df.unionByName(
        pending_df.filter("needs IS NULL"), allowMissingColumns=True
    )
    can_inline = F.expr(
        f"(waits = 1 OR waits > 1 AND greatest(own, waits) <= {_MAX_INLINED_BOUNDS}) IS TRUE"
    )
    next_hops_df = bounds_df.filter(F.col("own") <= _MAX_INLINED_BOUNDS).selectExpr(
        "node", "needs AS next", "distance AS step"
    )
    inlined_df = skew_safe_join(
        bounds_df.filter(can_inline), next_hops_df, {"needs": "node"}, "inner"
    )
    return (
        inlined_df.selectExpr("node", "next AS needs", "distance + step AS distance")
        .unionByName(bounds_df.filter(~can_inline).select("node", "needs", "distance"))
        .groupBy("node", "needs")
        .agg(F.least(F.max("distance"), F.lit(_MAX_LEVEL)).alias("distance"))
    )


def find_cycles(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle of the edges ``(node, needs)`` with its strongly connected component.

    ``cycle`` is the component's minimum node. Each node is labelled with the lowest-ranked nodes reachable
    forward and backward from it. If the two are the same, it belongs to that node's component. No cycle uses
    an edge between different labels, so the remaining graph splits into smaller subgraphs for the next iteration.
    """
    iteration_dfs, unresolved = [], True
    while unresolved:
        reachable_df = _find_min_reachable(edges_df, salt=len(iteration_dfs))
        label_aggs = F.max_by("low", "forward").alias("ahead"), F.min_by(
            "low", "forward"
        ).alias("behind")
        labels_df = reachable_df.groupBy("node").agg(
            F.struct(*label_aggs).alias("mark")
        )
        labelled_df = skew_safe_join(
            skew_safe_join(edges_df, labels_df, "node"),
            labels_df.withColumnRenamed("mark", "other"),
            {"needs": "node"},
        )
        internal_edges_df = labelled_df.filter("mark = other").select(
            "node", "needs", "mark.*"
        )
        internal_edges_df, unresolved = materialize_and_count(
            internal_edges_df, "ahead != behind"
        )
        release(reachable_df)
        iteration_dfs.append(internal_edges_df)
        edges_df = internal_edges_df.filter("ahead != behind").select("node", "needs")
    members_df = (
        union_all(iteration_dfs)
        .filter("ahead = behind")
        .select("node", "ahead")
        .distinct()
    )
    components_df = skew_safe_join(
        members_df,
        members_df.groupBy("ahead").agg(F.min("node").alias("cycle")),
        "ahead",
    )
    cycles_df = materialize(components_df.drop("ahead"))
    release(*iteration_dfs)
    return cycles_df


def _find_min_reachable(edges_df: DataFrame, salt: int) -> DataFrame:
    """Return ``low``, the lowest-ranked node reachable from each ``node`` (itself included), in both directions.

    ``forward`` gives the direction. Labels propagate from a node's neighbours and from its current ``low``
    node (pointer jumping), so they travel further in each iteration.
    """
    adjacency_df = edges_df.selectExpr(
        "stack(2, true, node, needs, false, needs, node) AS (forward, node, other)"
    )
    self_loops_df = adjacency_df.selectExpr("forward", "other AS node", "other")
    min_node = F.least(_hash_rank("node", salt), F.min(_hash_rank("other", salt)))[
        "node"
    ].alias("low")
    reachable_df, changed_count = materialize_and_count(
        adjacency_df.union(self_loops_df).groupBy("forward", "node").agg(min_node)
    )
    while changed_count:
        shortcuts_df = reachable_df.selectExpr(
            "forward", "node", "low AS other", "low AS before"
        )
        hops_df = adjacency_df.unionByName(shortcuts_df, allowMissingColumns=True)
        messages_df = skew_safe_join(
            hops_df,
            reachable_df.drop("before"),
            {"forward": "forward", "other": "node"},
            "inner",
        )
        update_aggs = F.min(_hash_rank("low", salt))["node"].alias("low"), F.max(
            "before"
        ).alias("before")
        previous_df = reachable_df
        reachable_df, changed_count = materialize_and_count(
            messages_df.groupBy("forward", "node").agg(*update_aggs), "low != before"
        )
        release(previous_df)
    return reachable_df
