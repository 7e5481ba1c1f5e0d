"""Balanced sharding that co-locates linked documents, using label propagation on DataFrames.

Each linked document has a label made of its shard and its cluster (``party``), initially a singleton.
In each pass it requests the label that wins a vote among itself and its neighbours. Votes are weighted
by node degree, so hubs stay in place and attract their neighbours instead of swapping shards with them.
A shard accepts nodes up to its capacity, an equal share of the total size, and the overflow goes to the
shards with the most free capacity. Cluster members are sorted next to each other, so they are accepted
or reassigned together. Unlinked documents fill the remaining capacity.

Only one aggregate value per shard is ever collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerota.functions.draws import SeededRandom
from carerota.operators.combine import skew_safe_join
from carerota.operators.ordering import binary_search, with_row_number, with_prefix_sum
from carerota.sources.scratch import materialize, materialized, release, scratch_tables


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int,
    max_passes: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (zero-based position in the shard, by id) to rows with ``doc_id`` and ``size``.

    ``links`` holds id pairs ``(a, b)``. Shard sizes differ by at most a few of the largest rows, so a
    group larger than a shard is split. Iteration stops when the edge cut no longer decreases. All columns
    of ``nodes`` are shuffled, so drop the texts first. Existing ``shard`` or ``slot`` columns are replaced.

    Every row gets its own slot, even with a null or duplicate id, and a null or non-positive size
    counts as 1. Links to null or unknown ids, self-loops and duplicate links move no rows. Ties are broken
    by hashing ``seed`` and the id, so the result is deterministic. Empty input returns no rows.
    """
    if min(num_shards, max_passes) < 1:
        raise ValueError("there must be at least one shard and one pass")
    size = F.greatest(F.col("size").cast("long"), F.lit(1)).alias("size")
    rows = nodes.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.col("doc_id").alias("node"), size
    )
    total_size, row_count = rows.agg(
        F.coalesce(F.sum("size"), F.lit(0)), F.count("*")
    ).first()
    capacity = total_size / num_shards
    with scratch_tables() as persist:
        symmetric_edges = links.filter("a != b").selectExpr(
            "stack(2, a, b, b, a) AS (node, voter)"
        )
        edges = persist(symmetric_edges.distinct())
        linked_nodes = _propagate_labels(
            _assign_random_shards(rows, edges, num_shards, seed),
            edges,
            num_shards,
            capacity,
            max_passes,
        )
        partially_assigned = persist(
            skew_safe_join(rows, linked_nodes.select("node", "shard"), "node")
        )
        release(linked_nodes)
        assigned = _place_unassigned_rows(
            partially_assigned,
            num_shards,
            capacity,
            total_size / max(row_count, 1),
            seed,
        )
        numbered = with_row_number(
            assigned,
            ["shard", F.asc_nulls_last("node"), F.col("row").cast("string")],
            "slot",
            0,
        )
    shard_offsets = _start_offsets(
        _aggregate_per_shard(numbered, num_shards, F.count("*"))
    )
    return numbered.select(
        "row.*",
        "shard",
        (F.col("slot") - _lookup_by_shard(shard_offsets)).alias("slot"),
    )


def _assign_random_shards(
    rows: DataFrame, edges: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Assign each linked node a random shard. ``pull`` is its vote weight: its degree plus a tie-breaking fraction."""
    rng = SeededRandom(seed, F.col("node"))
    vote_weight = F.col("links") + rng.integer("pull", 0, 2**24 - 1) / 2**24
    return (
        rows.select("node", "size")
        .unionByName(edges, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("size").alias("size"), F.count("voter").alias("links"))
        .filter("size > 0 AND links > 0")
        .select(
            "node",
            "size",
            vote_weight.alias("pull"),
            rng.integer("shard", 0, num_shards - 1).cast("int").alias("shard"),
        )
        .withColumn("party", F.col("pull"))
    )


def _propagate_labels(
    initial_assignments: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    max_passes: int,
) -> DataFrame:
    """Run label propagation and return the capacity-constrained assignment with the smallest edge cut found."""
    best = materialize(_vote_on_shards(initial_assignments, edges))
    min_edge_cut = float("inf")
    for _ in range(max_passes):
        with materialized(
            _apply_moves_within_capacity(best, num_shards, capacity)
        ) as rebalanced:
            candidate = materialize(_vote_on_shards(rebalanced, edges))
        edge_cut = candidate.agg(F.sum("cut")).first()[0] or 0
        if edge_cut >= min_edge_cut:
            release(candidate)
            break
        release(best)
        best, min_edge_cut = candidate, edge_cut
        if not edge_cut:
            break
    return best


def _vote_on_shards(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's preferred shard (``wish``), cluster (``party``) and cross-shard edge count (``cut``)."""
    neighbour_votes = skew_safe_join(
        edges,
        assignments.select("node", "shard", "party", "pull"),
        {"voter": "node"},
        "inner",
    )
    votes = assignments.select("node", "shard", "party", "pull", "size").unionByName(
        neighbour_votes, allowMissingColumns=True
    )
    has_self_vote = F.isnotnull("size")
    passthrough_aggs = [F.max(name).alias(name) for name in ("size", "pull")]
    per_label = votes.groupBy("node", "shard", "party").agg(
        F.max("size").alias("size"),
        F.max(F.when(has_self_vote, F.col("pull"))).alias("pull"),
        F.count("*").alias("voters"),
        F.struct(
            F.sum(F.floor("pull")), F.max("pull"), "party", F.col("shard").alias("wish")
        ).alias("best"),
    )
    best_label = F.max("best").alias("best")
    per_shard = per_label.groupBy("node", "shard").agg(
        *passthrough_aggs, F.sum("voters").alias("voters"), best_label
    )
    current_shard = F.max(F.when(has_self_vote, F.col("shard")))
    edge_cut = F.sum(F.when(has_self_vote, 0).otherwise(F.col("voters")))
    per_node = per_shard.groupBy("node").agg(
        *passthrough_aggs,
        current_shard.alias("shard"),
        edge_cut.alias("cut"),
        best_label
    )
    return per_node.filter(has_self_vote).select(
        "node", "size", "pull", "shard", "cut", "best.wish", "best.party"
    )


def _apply_moves_within_capacity(
    vote_results: DataFrame, num_shards: int, capacity: float
) -> DataFrame:
    """Move nodes to their preferred shard up to its capacity, and reassign the overflow to other shards."""
    proposed = vote_results.select(
        "node", "size", "pull", "party", F.col("wish").alias("shard")
    )
    proposed_loads = _aggregate_per_shard(proposed, num_shards, F.sum("size"))
    if max(proposed_loads) <= capacity:
        return proposed
    # Sort a hub last in its cluster: if the cluster overflows, the hub moves and attracts the rest in the next pass.
    with_offsets = with_prefix_sum(
        proposed, ["shard", F.desc("party"), "pull", "node"], "size", "before"
    )
    overflow = _middle() - _lookup_by_shard(_start_offsets(proposed_loads)) - capacity
    overflow_offset = overflow + _lookup_by_shard(
        _start_offsets([max(load - capacity, 0.0) for load in proposed_loads])
    )
    fallback_shard = _shard_at_offset(
        overflow_offset, [capacity - load for load in proposed_loads]
    )
    return with_offsets.withColumn(
        "shard", F.when(overflow > 0, fallback_shard).otherwise(F.col("shard"))
    )


def _place_unassigned_rows(
    rows: DataFrame, num_shards: int, capacity: float, mean_size: float, seed: int
) -> DataFrame:
    """Distribute unassigned rows over the free capacity: large rows first, then small rows to balance the shards."""
    assigned = rows.filter(F.isnotnull("shard"))
    is_small_col = F.col("size") <= mean_size
    sort_keys = [
        is_small_col,
        F.xxhash64(F.lit(seed), "node"),
        F.col("row").cast("string"),
    ]
    unassigned = with_prefix_sum(
        rows.filter(F.isnull("shard")), sort_keys, "size", "before"
    )
    group_sizes = dict(unassigned.groupBy(is_small_col).sum("size").collect())
    loads, group_offset, newly_assigned = [0] * num_shards, 0, assigned
    for is_small, group_size in sorted(group_sizes.items()):
        loads = [
            load + delta
            for load, delta in zip(
                loads, _aggregate_per_shard(newly_assigned, num_shards, F.sum("size"))
            )
        ]
        free_capacities = [max(capacity - load, 0.0) for load in loads]
        shard = _shard_at_offset(
            (_middle() - group_offset) * (sum(free_capacities) / group_size),
            free_capacities,
        )
        newly_assigned = (
            unassigned.filter(is_small_col == is_small)
            .withColumn("shard", shard)
            .drop("before")
        )
        assigned = assigned.unionByName(newly_assigned)
        group_offset = group_offset + group_size
    return assigned


def _middle() -> Column:
    return F.col("before") + F.col("size") / 2


def _shard_at_offset(offset: Column, free_capacities: Sequence[float]) -> Column:
    """Map an offset into the cumulative free capacity to a shard, ordering shards by most free capacity first."""
    shard_order = sorted(
        (shard for shard, free in enumerate(free_capacities) if free > 0),
        key=lambda shard: -free_capacities[shard],
    )
    return F.lit(shard_order)[
        binary_search(
            _start_offsets([free_capacities[shard] for shard in shard_order]), offset
        )
    ]


def _aggregate_per_shard(
    rows: DataFrame, num_shards: int, agg_expr: Column
) -> list[int]:
    values_by_shard = dict(rows.groupBy("shard").agg(agg_expr).collect())
    return [values_by_shard.get(shard, 0) for shard in range(num_shards)]


def _start_offsets(lengths: Sequence[float]) -> list[float]:
    return list(accumulate(lengths[:-1], initial=0))


def _lookup_by_shard(values: list[float]) -> Column:
    return F.lit(values)[F.col("shard")]
