"""Assign owners to unowned occurrences and reassign the work of departing staff."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carerota.defaults import DEFAULT_SEED, DEFAULT_TODAY
from carerota.functions.draws import SeededRandom
from carerota.model import (
    DELETE_REQUEST,
    PERSON,
    TASK,
    TASK_ASSIGNMENT,
    TASK_OCCURRENCE,
)
from carerota.operators.combine import (
    all_not_null,
    skew_safe_join,
    with_match_flag,
    union_all,
)
from carerota.operators.inserts import INSERTED, get_next_serial_id
from carerota.operators.ordering import with_position_and_lag, with_row_number
from carerota.plans.tasks.ownership import WINDOWS
from carerota.plans.tasks.schedule import window_days
from carerota.registry import job
from carerota.sources.scratch import materialized
from carerota.sources.store import Store
from carerota.sources.tables import Source, snapshot_source, read_table, read_tables

_WINDOW_START_KEY = ["task_id", "assigned_from"]


@job
def assign_unowned_occurrences(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Create an assignment window with a random person for each unowned occurrence, without double-booking.

    Each window has the default length for its recurrence type, truncated to end before the task's next
    owned day or unowned occurrence. Appends the new windows to a working copy of the assignments in the
    target and returns them.
    """
    store = Store(spark, target)
    occurrences, tasks, people = read_tables(
        spark, source, TASK_OCCURRENCE, TASK, PERSON
    )
    assignments = read_table(
        spark, [store.snapshot(), *snapshot_source(spark, source)], TASK_ASSIGNMENT
    )

    unassigned = occurrences.filter("assigned_person_id IS NULL").withColumnRenamed(
        "occurrence_date", "assigned_from"
    )
    unowned = WINDOWS.coverage(
        assignments, "person_id", unassigned, "assigned_from"
    ).filter("windows = 0")
    # Window starts are enough here: the first covered day after an uncovered day always starts a window.
    window_starts = WINDOWS.covering(assignments).filter(all_not_null("person_id"))[
        _WINDOW_START_KEY
    ]
    next_start = F.lead("assigned_from").over(
        Window.partitionBy("task_id").orderBy("assigned_from")
    )
    grouped_starts = union_all([unowned, window_starts], allow_missing=True).groupBy(
        *_WINDOW_START_KEY
    )
    gaps = grouped_starts.agg(
        F.count("windows").alias("unowned"), F.date_sub(next_start, 1).alias("room")
    ).filter("unowned > 0")
    new_windows = skew_safe_join(
        gaps, tasks.select("id", "recurrence"), {"task_id": "id"}, "inner"
    ).select(
        *_WINDOW_START_KEY,
        F.least(F.date_add("assigned_from", window_days()), "room").alias("assigned_to")
    )
    with store.new_version() as version:
        if version.find(TASK_ASSIGNMENT.name) is None:
            version.write(TASK_ASSIGNMENT.name, assignments)
        inserted = version.added.write(
            TASK_ASSIGNMENT.name,
            generate_assignments(new_windows, assignments, people, seed),
        )
    return inserted.select(*_WINDOW_START_KEY, "assigned_to", "id", "person_id")


@job
def hand_over_assignments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    day: date = DEFAULT_TODAY,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Reassign the work of people with a delete request to random remaining staff, from ``day`` onward.

    Affected windows are ``closed`` on the previous day, or ``deleted`` if they start on or after ``day``.
    One replacement window is ``inserted`` per task and first vacated day. Publishes the assignments and
    returns each row's ``action``.
    """
    assignments, delete_requests, people, tasks = read_tables(
        spark, source, TASK_ASSIGNMENT, DELETE_REQUEST, PERSON, TASK
    )
    staff = with_match_flag(
        people.select("id"),
        delete_requests.select("person_id").distinct(),
        {"id": "person_id"},
        "leaves",
    )
    needs_handover = (
        F.col("leaves")
        & WINDOWS.covers()
        & (F.coalesce("assigned_to", F.lit(day)) >= day)
    )
    action = (
        F.when(~needs_handover, "kept")
        .when(F.col("assigned_from") < day, "closed")
        .otherwise("deleted")
    )
    flagged = with_match_flag(
        assignments, staff.filter("leaves"), {"person_id": "id"}, "leaves"
    )
    classified = flagged.withColumn("action", action)

    vacated_by_start = classified.filter(needs_handover).groupBy(
        "task_id", F.greatest("assigned_from", F.lit(day)).alias("assigned_from")
    )
    vacated_periods = vacated_by_start.agg(
        F.when(F.bool_and(all_not_null("assigned_to")), F.max("assigned_to")).alias(
            "assigned_to"
        )
    )
    new_windows = skew_safe_join(
        vacated_periods, tasks.select("id"), {"task_id": "id"}, "left_semi"
    )
    inserted = generate_assignments(
        new_windows, assignments, staff.filter("NOT leaves"), seed
    ).withColumn("action", F.lit(INSERTED))

    end_date = F.when(F.col("action") == "closed", F.lit(day - timedelta(1))).otherwise(
        F.col("assigned_to")
    )
    all_windows = union_all(
        [
            classified.withColumns({"stored_id": F.col("id"), "assigned_to": end_date}),
            inserted,
        ],
        True,
    )
    with Store(spark, target).new_version() as version:
        version.write(
            TASK_ASSIGNMENT.name,
            all_windows.filter("action != 'deleted'")[TASK_ASSIGNMENT.columns],
        )
    return all_windows.select(
        "stored_id", "task_id", "person_id", "assigned_from", "assigned_to", "action"
    )


def generate_assignments(
    new_windows: DataFrame,
    existing_assignments: DataFrame,
    people: DataFrame,
    seed: int,
) -> DataFrame:
    """Assign a random eligible person and the next ``id`` to each distinct task and start date.

    People are eligible if they have no existing assignment with that task and start date. Windows with
    no eligible person are dropped. To sample uniformly, people are indexed by row number (``seat``) and
    a random rank among the eligible ones is offset by the number of excluded indexes it skips.
    """
    indexed_people = with_row_number(
        people.select(F.col("id").alias("person_id")), ["person_id"], "seat"
    )
    people_count = people.count()
    with materialized(new_windows) as new_windows:
        conflicts = (
            skew_safe_join(
                existing_assignments,
                new_windows[_WINDOW_START_KEY],
                _WINDOW_START_KEY,
                "left_semi",
            )
            .select(*_WINDOW_START_KEY, "person_id")
            .distinct()
        )
        indexed_conflicts = skew_safe_join(
            conflicts, indexed_people, "person_id", "inner"
        ).select(F.struct(*_WINDOW_START_KEY).alias("start"), "seat")
        excluded = with_position_and_lag(
            indexed_conflicts, "start", ["seat"], "seat"
        ).selectExpr("start.*", "seat - position AS free_below")

        eligible_count = people_count - F.coalesce("count", F.lit(0))
        random_rank = SeededRandom(seed, F.struct(*_WINDOW_START_KEY)).integer(
            "owner", 1, F.greatest(eligible_count, F.lit(1))
        )
        sampled = (
            skew_safe_join(
                new_windows,
                excluded.groupBy(*_WINDOW_START_KEY).count(),
                _WINDOW_START_KEY,
            )
            .filter(eligible_count > 0)
            .withColumn("draw", random_rank)
        )
        skipped_by_start = (
            skew_safe_join(excluded, sampled, _WINDOW_START_KEY, "inner")
            .filter("free_below < draw")
            .groupBy(*_WINDOW_START_KEY)
        )
        with_offsets = skew_safe_join(
            sampled,
            skipped_by_start.agg(F.count("*").alias("passed")),
            _WINDOW_START_KEY,
        )
        assigned = skew_safe_join(
            with_offsets.withColumn("seat", F.expr("draw + coalesce(passed, 0)")),
            indexed_people,
            "seat",
            "inner",
        )
        new_assignments = with_row_number(
            assigned.select(*new_windows.columns, "person_id"),
            _WINDOW_START_KEY,
            "id",
            get_next_serial_id(existing_assignments),
        )
    return new_assignments[TASK_ASSIGNMENT.columns]
