"""Close tasks that reached their completion count, and reject early completions and updates to finished tasks."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.functions.dates import utc_clock
from carerota.model import (
    OCCURRENCE_UPDATE,
    PERSON,
    TASK,
    TASK_ASSIGNMENT,
    TASK_OCCURRENCE,
    Table,
)
from carerota.model.tasks import COMPLETED, NOT_STARTED
from carerota.operators.combine import (
    all_not_null,
    skew_safe_join,
    with_match_flag,
    union_all,
)
from carerota.operators.replay import BLOCK_ROWS, split_next_block, replay_groups
from carerota.plans.tasks.progress import get_task_finish_dates
from carerota.plans.tasks.status import (
    APPLIED,
    compute_net_changes,
    update_outcome,
    apply_net_changes,
)
from carerota.registry import job
from carerota.sources.scratch import materialize, materialized
from carerota.sources.store import QUARANTINE_TABLE, Store
from carerota.sources.tables import (
    Source,
    read_table_if_exists,
    snapshot_source,
    read_table_group,
    read_tables,
)

_DECISIONS_TABLE = "decision/update"
_UPDATE_ORDER = ["changed_at", "update_id"]


@job
def close_finished_tasks(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Close the tasks that reached their completion count, and trim their assignments and occurrences.

    The end dates of the recurrence and its assignment windows are capped at the task's finish date.
    Windows that start after that date, and unstarted occurrences due after it, are deleted. Publishes
    all three tables in one version. Returns the ``action`` for every input row, and the resulting
    ``end_date`` for tasks and windows.
    """
    tables = read_table_group(spark, source, [TASK, TASK_ASSIGNMENT, TASK_OCCURRENCE])
    finish_dates = materialize(
        get_task_finish_dates(tables[TASK], tables[TASK_OCCURRENCE])
    )
    finished_on = F.col("finished_on")

    def with_action(
        table: Table, join_key: str, should_delete: Column, end_col: str | None = None
    ) -> DataFrame:
        df = skew_safe_join(tables[table], finish_dates, {join_key: "task_id"})
        if end_col is None:
            return df.withColumn(
                "action", F.when(should_delete, "deleted").otherwise("kept")
            )
        new_end = F.least(end_col, finished_on)
        action = (
            F.when(should_delete, "deleted")
            .when(new_end.eqNullSafe(F.col(end_col)), "kept")
            .otherwise("updated")
        )
        return df.withColumns(
            {
                "action": action,
                "end_date": F.when(should_delete, None).otherwise(new_end),
                end_col: new_end,
            }
        )

    is_unstarted_after_finish = (F.col("occurrence_date") > finished_on) & (
        F.col("status") == NOT_STARTED
    )
    actions_by_table = {
        TASK: with_action(TASK, "id", F.lit(False), "recurrence_end_date"),
        TASK_ASSIGNMENT: with_action(
            TASK_ASSIGNMENT,
            "task_id",
            F.col("assigned_from") > finished_on,
            "assigned_to",
        ),
        TASK_OCCURRENCE: with_action(
            TASK_OCCURRENCE, "task_id", is_unstarted_after_finish
        ),
    }
    output_tables = {
        table.name: df.filter("action != 'deleted'")[table.columns]
        for table, df in actions_by_table.items()
    }
    with Store(spark, target).new_version() as version:
        version.write_all(output_tables)
    labeled_dfs = (
        df.withColumn("table_name", F.lit(table.name))
        for table, df in actions_by_table.items()
    )
    return union_all(labeled_dfs, allow_missing=True).select(
        "table_name", "id", "action", "end_date"
    )


@job
def enforce_completion_rules(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply the update feed in event-time order, rejecting early completions and work on finished tasks.

    A task is finished while it has at least ``recurrence_count`` completed occurrences, so reopening
    an occurrence can reopen the task. Publishes the occurrences and quarantines the rejected updates.
    Returns each update's ``outcome``: ``invalid``, ``too_early``, ``task_finished`` or ``applied``. If
    the source is the output of a previous run, updates that were already processed are skipped.
    """
    snapshot = snapshot_source(spark, source)
    updates, occurrences, tasks, people = read_tables(
        spark, snapshot, OCCURRENCE_UPDATE, TASK_OCCURRENCE, TASK, PERSON
    )
    prior_decisions = read_table_if_exists(spark, snapshot, _DECISIONS_TABLE)
    updates = (
        updates.distinct()
        if prior_decisions is None
        else updates.distinct().join(prior_decisions, "update_id", "left_anti")
    )

    outcome = F.col("outcome")
    is_completed = F.col("status").eqNullSafe(COMPLETED)
    current_state = occurrences.select(
        "id", "task_id", "occurrence_date", is_completed.alias("completed")
    )
    is_early = is_completed & (
        utc_clock(F.col("changed_at")).cast("date") < F.col("occurrence_date")
    )
    is_invalid = update_outcome(all_not_null("completed")) != APPLIED
    flagged_updates = with_match_flag(
        updates, people, {"assigned_person_id": "id"}, "known_person"
    )
    validated = skew_safe_join(
        flagged_updates, current_state, {"occurrence_id": "id"}
    ).withColumn(
        "outcome",
        F.when(is_invalid, "invalid").when(is_early, "too_early").otherwise(APPLIED),
    )
    completion_counts = (
        current_state.groupBy(F.col("task_id").alias("id"))
        .agg(F.count_if("completed").alias("done"))
        .join(tasks, "id")
    )
    remaining_counts = completion_counts.filter(
        all_not_null("recurrence_count")
    ).selectExpr("id", "recurrence_count - done AS missing")

    with materialized(validated) as validated, Store(
        spark, target
    ).new_version() as version:
        changes = validated.filter((outcome == APPLIED) & all_not_null("status"))
        changes = changes.select(
            *_UPDATE_ORDER, "occurrence_id", "status", "completed", "task_id"
        )
        late_updates = _find_updates_after_completion(
            skew_safe_join(changes, remaining_counts, {"task_id": "id"}, "inner"),
            block_rows,
        )
        decisions = with_match_flag(
            validated, late_updates, {"update_id": "update_id"}, "late"
        ).select(
            *OCCURRENCE_UPDATE.columns,
            F.when(F.col("late"), "task_finished").otherwise(outcome).alias("outcome"),
        )
        net_changes = compute_net_changes(decisions.filter(outcome == APPLIED))
        written_tables = version.write_all(
            {
                TASK_OCCURRENCE.name: apply_net_changes(
                    occurrences.join(net_changes, "id", "left")
                ),
                _DECISIONS_TABLE: (
                    decisions
                    if prior_decisions is None
                    else decisions.unionByName(prior_decisions)
                ),
            }
        )
        version.write(
            f"{QUARANTINE_TABLE}/update",
            written_tables[_DECISIONS_TABLE].filter(outcome != APPLIED),
        )
    return written_tables[_DECISIONS_TABLE].select(
        "update_id", "occurrence_id", "outcome"
    )


def _find_updates_after_completion(pending: DataFrame, block_rows: int) -> DataFrame:
    """Return the ``update_id`` of each status change rejected because its task was already finished.

    Each input row carries its occurrence's ``completed`` flag and its task's ``missing`` completion count.
    Tasks that cannot finish have no rejections, and tasks that stay finished are evaluated per
    occurrence. Only the remaining tasks are replayed, one block at a time, and they are reclassified
    after each block.
    """
    sort_key = F.struct(*_UPDATE_ORDER)
    is_completion = F.col("status") == COMPLETED
    rejected_dfs = []
    while True:
        occurrences = pending.groupBy(
            "task_id", "missing", "occurrence_id", "completed"
        ).agg(
            F.bool_or(is_completion).alias("completes"),
            F.min(F.when(~is_completion, sort_key)).alias("reopened"),
        )
        task_flags = occurrences.groupBy("task_id", "missing").agg(
            (
                F.count_if(F.expr("completes AND NOT completed")) >= F.col("missing")
            ).alias("can_finish"),
            (
                F.count_if(F.expr("completed AND reopened IS NOT NULL"))
                <= -F.col("missing")
            ).alias("stays_finished"),
        )
        candidates = materialize(
            skew_safe_join(
                pending,
                task_flags.filter("can_finish").drop("missing"),
                "task_id",
                "inner",
            )
        )
        finished_task_changes = candidates.filter(
            F.col("stays_finished") & (F.col("status") != NOT_STARTED)
        )
        with_first_reopen = skew_safe_join(
            finished_task_changes,
            occurrences.select("occurrence_id", "reopened"),
            "occurrence_id",
        )
        rejected_dfs.append(
            with_first_reopen.filter(
                ~F.col("completed") | (sort_key > F.col("reopened"))
            )
        )

        block, remaining = split_next_block(
            candidates.filter("NOT stays_finished")[pending.columns],
            "task_id",
            _UPDATE_ORDER,
            block_rows,
        )
        schema = block.withColumn("refused", F.lit(True)).schema
        replayed = materialize(
            replay_groups(block, "task_id", _UPDATE_ORDER, _apply_in_order, schema)
        )
        rejected_dfs.append(replayed.filter("refused"))
        if remaining.isEmpty():
            return union_all(df.select("update_id") for df in rejected_dfs)
        for key, state_col in (("occurrence_id", "completed"), ("task_id", "missing")):
            latest_state = replayed.groupBy(key).agg(
                F.max_by(state_col, sort_key).alias("latest")
            )
            remaining = (
                skew_safe_join(remaining, latest_state, key)
                .withColumn(state_col, F.coalesce("latest", state_col))
                .drop("latest")
            )
        pending = materialize(remaining)


def _apply_in_order(changes: Iterator[dict]) -> Iterator[dict]:
    """Replay one task's changes, yielding each with a ``refused`` flag and updated ``completed`` and ``missing``."""
    completed_by_id, net_completions = {}, 0
    for change in changes:
        occurrence_id = change["occurrence_id"]
        status = change["status"]
        was_completed = completed_by_id.get(occurrence_id, change["completed"])
        is_rejected = (
            status != NOT_STARTED
            and not was_completed
            and net_completions >= change["missing"]
        )
        completed_by_id[occurrence_id] = status == COMPLETED and not is_rejected
        net_completions += completed_by_id[occurrence_id] - was_completed
        yield change | {
            "refused": is_rejected,
            "completed": completed_by_id[occurrence_id],
            "missing": change["missing"] - net_completions,
        }
