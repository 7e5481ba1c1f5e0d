"""Validate assignment windows so that a task has at most one owner per day."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.model import PERSON, TASK, TASK_ASSIGNMENT
from carerota.model.tasks import ASSIGNMENT_UNIQUE_KEY
from carerota.operators.combine import skew_safe_join, union_all
from carerota.operators.replay import BLOCK_ROWS, split_next_block, replay_groups
from carerota.operators.rules import (
    LOADED,
    key_expressions,
    build_foreign_key_checks,
    with_validation_outcome,
)
from carerota.plans.tasks.ownership import WINDOWS
from carerota.registry import job
from carerota.sources.scratch import materialize, materialized
from carerota.sources.store import QUARANTINE_TABLE, Store
from carerota.sources.tables import Source, read_table_group

_ADMITTED = "admitted"
_WINDOW_START_KEY = ["task_id", "person_id", "first"]
_OPEN_END_SENTINEL = 2**31 - 1


@job
def enforce_single_owner(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Admit windows in ID order, rejecting any that would assign two people to a task on the same day.

    Table constraints are checked first, and a rejected window never blocks another. Publishes the
    admitted windows and quarantines the rest. Returns each row's ``outcome``. For ``unique`` and
    ``double_booked`` outcomes, ``clashes_with`` holds the lowest conflicting admitted ID.
    """
    tables = read_table_group(spark, source, [TASK_ASSIGNMENT, TASK, PERSON])
    epoch_day_bounds = {
        "first": F.unix_date(key_expressions(ASSIGNMENT_UNIQUE_KEY)["assigned_from"]),
        "last": F.coalesce(F.unix_date("assigned_to"), F.lit(_OPEN_END_SENTINEL)),
    }
    validated = with_validation_outcome(
        tables[TASK_ASSIGNMENT],
        TASK_ASSIGNMENT,
        build_foreign_key_checks(TASK_ASSIGNMENT, tables),
    )
    is_valid = F.col("outcome") == LOADED
    table_name = TASK_ASSIGNMENT.name
    with materialized(validated.withColumns(epoch_day_bounds)) as candidates:
        classified = union_all(
            [
                _validate_windows(candidates.filter(is_valid), block_rows),
                candidates.filter(~is_valid),
            ],
            allow_missing=True,
        )
        outcomes = materialize(
            classified.select(*TASK_ASSIGNMENT.columns, "outcome", "clashes_with")
        )
    is_admitted = F.col("outcome") == _ADMITTED
    with Store(spark, target).new_version() as version:
        admitted = outcomes.filter(is_admitted)[TASK_ASSIGNMENT.columns]
        version.write_all(
            {
                table_name: admitted,
                f"{QUARANTINE_TABLE}/{table_name}": outcomes.filter(~is_admitted),
            }
        )
    return outcomes.select("id", "task_id", "outcome", "clashes_with")


def _validate_windows(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Set ``outcome`` and ``clashes_with`` for each candidate window.

    A window that covers no days cannot overlap another, but it still blocks later windows with the
    same unique key (task, person and start date).
    """
    empty_windows = (
        candidates.filter(~WINDOWS.covers())
        .groupBy(*_WINDOW_START_KEY)
        .agg(F.min("id").alias("id"))
    )
    nonempty_windows = skew_safe_join(
        candidates.filter(WINDOWS.covers()),
        empty_windows.withColumnRenamed("id", "blank"),
        _WINDOW_START_KEY,
    )
    admitted = _resolve_admitted_windows(
        nonempty_windows.filter("blank IS NULL OR id < blank").select(
            "id", *_WINDOW_START_KEY, "last"
        ),
        block_rows,
    )
    first_id_per_key = (
        admitted.drop("last")
        .unionByName(empty_windows)
        .groupBy(*_WINDOW_START_KEY)
        .agg(F.min("id").alias("holder"))
    )
    is_admitted = F.col("id") == F.col("holder")
    is_duplicate = F.col("id") > F.col("holder")
    min_conflicting_id = F.array_min(F.filter("admitted", _is_conflicting_window)["id"])
    return _join_admitted_windows(
        skew_safe_join(candidates, first_id_per_key, _WINDOW_START_KEY), admitted
    ).withColumns(
        {
            "outcome": F.when(is_admitted, _ADMITTED)
            .when(is_duplicate, "unique")
            .otherwise("double_booked"),
            "clashes_with": F.when(is_admitted, None)
            .when(is_duplicate, F.col("holder"))
            .otherwise(min_conflicting_id),
        }
    )


def _resolve_admitted_windows(pending: DataFrame, block_rows: int) -> DataFrame:
    """Return the admitted windows by replaying each task's pending windows in blocks, in ID order.

    After each block, prune the remaining windows that conflict with or duplicate an admitted one.
    """

    def is_conflict_or_duplicate(window: Column) -> Column:
        return _is_conflicting_window(window) | (window["first"] == F.col("first"))

    admitted = pending.limit(0)
    while True:
        block, remaining = split_next_block(pending, "task_id", ["id"], block_rows)
        already_admitted = admitted.join(
            block.select("task_id").distinct(), "task_id", "left_semi"
        )
        replayed = replay_groups(
            block.unionByName(already_admitted),
            "task_id",
            ["id"],
            _admit_in_order,
            block.schema,
        )
        admitted = admitted.unionByName(
            materialize(replayed.join(already_admitted, "id", "left_anti"))
        )
        if remaining.isEmpty():
            return admitted
        pending = (
            _join_admitted_windows(remaining, admitted)
            .filter(~F.exists("admitted", is_conflict_or_duplicate))
            .drop("admitted")
        )


def _admit_in_order(windows: Iterator[dict]) -> Iterator[dict]:
    """Yield one task's admitted windows, tracking owned periods as sorted, non-overlapping intervals."""
    interval_starts = []
    interval_ends = []
    owners = []
    seen_starts = set()
    for window in windows:
        person_id, start, end = window["person_id"], window["first"], window["last"]
        overlap = slice(
            bisect_left(interval_ends, start), bisect_right(interval_starts, end)
        )
        if start not in seen_starts and all(
            owner == person_id for owner in owners[overlap]
        ):
            interval_starts[overlap], interval_ends[overlap] = [
                min([start, *interval_starts[overlap]])
            ], [max([end, *interval_ends[overlap]])]
            owners[overlap] = [person_id]
            seen_starts.add(start)
            yield window


def _join_admitted_windows(windows: DataFrame, admitted: DataFrame) -> DataFrame:
    """Add an ``admitted`` array of the task's admitted windows.

    Start dates are unique within a task, so the array size is bounded by the number of calendar days.
    """
    admitted_array = F.collect_list(F.struct("id", "person_id", "first", "last")).alias(
        "admitted"
    )
    return skew_safe_join(
        windows, admitted.groupBy("task_id").agg(admitted_array), "task_id"
    )


def _is_conflicting_window(window: Column) -> Column:
    overlaps = (window["first"] <= F.col("last")) & (F.col("first") <= window["last"])
    return overlaps & (window["person_id"] != F.col("person_id"))
