"""Topological ordering, cycle detection and blocked occurrences for the ``task_dependency`` graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.model import TASK, TASK_DEPENDENCY, TASK_OCCURRENCE
from carerota.model.tasks import COMPLETED
from carerota.operators.combine import all_not_null, skew_safe_join
from carerota.operators.graphs import find_cycles, compute_topological_levels
from carerota.registry import job
from carerota.sources.scratch import materialize, materialized
from carerota.sources.tables import Source, read_tables


def sort_tasks_topologically(tasks: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Assign each task a ``state`` and, where applicable, a ``level`` or a ``cycle_id``.

    The ``level`` of an ``ordered`` task is the length of its longest prerequisite chain, so processing
    the levels in order satisfies every dependency. A task is ``in_cycle`` if it transitively depends on
    itself, and its ``cycle_id`` is the lowest id in its strongly connected component. Tasks that depend
    on a cycle without being part of one are ``behind_cycle``, even if another cycle depends on them.
    """
    edges = dependencies.select(
        F.col("task_id").alias("node"), F.col("prerequisite_id").alias("needs")
    )
    levels = compute_topological_levels(edges).withColumn(
        "stuck", F.col("level").isNull()
    )
    levels_with_cycles = levels.join(
        _find_cycle_ids(edges, levels.filter("stuck")), "node", "left"
    )
    state = (
        F.when(all_not_null("cycle_id"), "in_cycle")
        .when(F.col("stuck"), "behind_cycle")
        .otherwise("ordered")
    )
    return skew_safe_join(tasks, levels_with_cycles, {"id": "node"}).select(
        F.col("id").alias("task_id"),
        state.alias("state"),
        F.when(F.col("stuck").isNull(), 0).otherwise(F.col("level")).alias("level"),
        "cycle_id",
    )


def find_blocked_occurrences(
    occurrences: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """List the unfinished occurrences whose prerequisite has unfinished work due on or before the same date.

    ``waits_for_task_id`` is the prerequisite with the oldest unfinished occurrence. Each task is first
    aggregated to its oldest unfinished date, which avoids a self-join on occurrences.
    """
    unfinished = occurrences.filter(
        all_not_null("occurrence_date") & ~F.col("status").eqNullSafe(COMPLETED)
    )
    backlog = unfinished.groupBy("task_id").agg(
        F.min("occurrence_date").alias("open_since")
    )
    oldest_blockers = (
        skew_safe_join(dependencies, backlog, {"prerequisite_id": "task_id"}, "inner")
        .groupBy("task_id")
        .agg(F.min(F.struct("open_since", "prerequisite_id")).alias("oldest"))
    )
    return (
        skew_safe_join(unfinished, oldest_blockers, "task_id", "inner")
        .filter(F.col("oldest.open_since") <= F.col("occurrence_date"))
        .select(
            "task_id",
            F.col("id").alias("blocked_occurrence_id"),
            "occurrence_date",
            F.col("oldest.prerequisite_id").alias("waits_for_task_id"),
        )
    )


def build_dependency_report(
    tasks: DataFrame, occurrences: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Report each task's topological position, with one row per blocked occurrence or one row if it has none.

    Dependencies that reference an unknown task are ignored.
    """
    dependencies = dependencies.select("task_id", "prerequisite_id")
    for join_key in dependencies.columns:
        dependencies = skew_safe_join(
            dependencies, tasks.select("id"), {join_key: "id"}, "left_semi"
        )
    valid_dependencies = materialize(dependencies.distinct())
    task_order = materialize(sort_tasks_topologically(tasks, valid_dependencies))
    blocked = materialize(find_blocked_occurrences(occurrences, valid_dependencies))
    unblocked = task_order.join(
        blocked.select("task_id").distinct(), "task_id", "left_anti"
    )
    return unblocked.unionByName(
        skew_safe_join(blocked, task_order, "task_id"), allowMissingColumns=True
    )


@job
def task_dependency_order(spark: SparkSession, source: Source) -> DataFrame:
    """Order tasks by their prerequisites in ``task_dependency``, find cycles and list blocked work."""
    return build_dependency_report(
        *read_tables(spark, source, TASK, TASK_OCCURRENCE, TASK_DEPENDENCY)
    )


def _find_cycle_ids(edges: DataFrame, unresolved_nodes: DataFrame) -> DataFrame:
    """Return the ``cycle_id`` of each unresolved ``node`` that is part of a cycle."""
    if unresolved_nodes.isEmpty():
        return unresolved_nodes.selectExpr("node", "node AS cycle_id")
    # Topologically sorting the reversed subgraph prunes the nodes that no cycle depends on.
    reversed_edges = _induced_subgraph(edges, unresolved_nodes).selectExpr(
        "needs AS node", "node AS needs"
    )
    candidate_nodes = (
        compute_topological_levels(reversed_edges)
        .filter(F.col("level").isNull())
        .select("node")
    )
    with materialized(_induced_subgraph(edges, candidate_nodes)) as candidate_edges:
        return find_cycles(candidate_edges).withColumnRenamed("cycle", "cycle_id")


def _induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return skew_safe_join(
        skew_safe_join(edges, nodes, "node", "left_semi"),
        nodes,
        {"needs": "node"},
        "left_semi",
    )
