"""Expand task recurrence rules into due dates and reconcile stored occurrences with them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.defaults import DEFAULT_HORIZON, DEFAULT_SEED
from carerota.functions.draws import SeededRandom
from carerota.model import PERSON, TASK, TASK_ASSIGNMENT, TASK_OCCURRENCE
from carerota.model.tasks import DAILY, MONTHLY, NOT_STARTED, ONCE
from carerota.operators.combine import all_not_null, skew_safe_join
from carerota.operators.inserts import get_next_serial_id
from carerota.operators.ordering import with_row_number, with_prefix_sum
from carerota.operators.recurrence import due_count, expand_rules, is_due, is_valid_rule
from carerota.registry import job
from carerota.sources.store import Store
from carerota.sources.tables import Source, read_table, read_tables

# Days from the due date to the end of the assignment window, by recurrence type.
_WINDOW_DAYS = {ONCE: 7, DAILY: 0, MONTHLY: 5}


def window_days() -> Column:
    """Return the number of days a task's default assignment window extends past its due date."""
    days_by_recurrence = F.create_map(
        *(F.lit(item) for entry in _WINDOW_DAYS.items() for item in entry)
    )
    return F.coalesce(days_by_recurrence[F.col("recurrence")], F.lit(0))


def expand_due_dates(tasks: DataFrame, horizon: date) -> DataFrame:
    """Return one row per task and due date up to the horizon, with a 1-based ``sequence_no``."""
    return expand_rules(tasks, "id", due_count(horizon)).select(
        F.col("id").alias("task_id"),
        "occurrence_date",
        (F.col("step") + 1).alias("sequence_no"),
    )


@job
def filter_counted_tasks(
    spark: SparkSession, source: Source, *, title: str = "Count shelf stock"
) -> DataFrame:
    """Select the tasks that match ``title`` exactly and have a non-null ``recurrence_count``."""
    return (
        read_table(spark, source, TASK)
        .filter((F.col("title") == title) & all_not_null("recurrence_count"))
        .select("id", "start_date", "recurrence_count")
    )


@job
def expand_recurrence(
    spark: SparkSession, source: Source, *, horizon: date = DEFAULT_HORIZON
) -> DataFrame:
    """Expand one-off, daily, weekly and monthly rules, honouring count, end date and horizon."""
    return expand_due_dates(read_table(spark, source, TASK), horizon)


@job
def build_task_schedule(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Publish an initial schedule with one occurrence and one random assignment per due date.

    Covers one-off tasks, plus daily and monthly tasks that have a recurrence count. Only the count
    limits the expansion. IDs come from a prefix sum over the tasks, which avoids sorting the expanded rows.
    """
    tasks, people = read_tables(spark, source, TASK, PERSON)
    recurrence = F.col("recurrence")
    occurrence_count = F.when(recurrence == ONCE, 1).otherwise(
        F.col("recurrence_count")
    )
    rules = tasks.filter(
        recurrence.isin(*_WINDOW_DAYS)
        & all_not_null("start_date")
        & (occurrence_count > 0)
    ).select(
        F.col("id").alias("task_id"),
        "start_date",
        "recurrence",
        occurrence_count.alias("dates"),
    )
    rules_with_offsets = with_prefix_sum(rules, ["task_id"], "dates", "earlier")
    unassigned_windows = expand_rules(
        rules_with_offsets, "task_id", F.col("dates")
    ).select(
        (F.col("earlier") + F.col("step") + 1).alias("id"),
        "task_id",
        "occurrence_date",
        F.col("occurrence_date").alias("assigned_from"),
        F.date_add("occurrence_date", window_days()).alias("assigned_to"),
    )
    with Store(spark, target).new_version() as version:
        assignments = version.write(
            TASK_ASSIGNMENT.name,
            _with_random_person(unassigned_windows, people, seed)[
                TASK_ASSIGNMENT.columns
            ],
        )
        due_dates = assignments.withColumnRenamed("assigned_from", "occurrence_date")
        version.write(TASK_OCCURRENCE.name, _build_new_occurrences(due_dates))
    return assignments.select(
        "task_id",
        F.col("assigned_from").alias("occurrence_date"),
        F.col("id").alias("occurrence_id"),
        F.lit(NOT_STARTED).alias("status"),
        F.col("id").alias("assignment_id"),
        "assigned_from",
        "assigned_to",
        "person_id",
    )


@job
def regenerate_occurrences(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    horizon: date = DEFAULT_HORIZON
) -> DataFrame:
    """Reconcile stored occurrences with their recurrence rules up to the horizon, preserving started work.

    An unstarted occurrence that is no longer due is ``deleted``, a due date without an occurrence
    is ``inserted`` with a new ID, and everything else is ``kept``. Returns each row's ``action``.
    """
    tasks, occurrences = read_tables(spark, source, TASK, TASK_OCCURRENCE)
    is_obsolete = (
        is_valid_rule()
        & (F.col("status") == NOT_STARTED)
        & ~is_due(F.col("occurrence_date"), horizon)
    )
    classified = skew_safe_join(occurrences, tasks, {"task_id": "id"}).select(
        *TASK_OCCURRENCE.columns,
        F.when(is_obsolete, "deleted").otherwise("kept").alias("outcome"),
    )

    key_columns = ["task_id", "occurrence_date"]
    missing = (
        expand_due_dates(tasks, horizon)
        .select(*key_columns)
        .join(occurrences.select(*key_columns).distinct(), key_columns, "left_anti")
    )
    first_new_id = get_next_serial_id(occurrences)
    inserted = _build_new_occurrences(
        with_row_number(missing, key_columns, "id", first_new_id)
    )

    with Store(spark, target).new_version() as version:
        all_occurrences = classified.unionByName(
            inserted.withColumn("outcome", F.lit("kept"))
        )
        outcomes = version.route(
            TASK_OCCURRENCE.name, all_occurrences, "kept", aside="removed"
        ).outcomes
    is_existing = F.col("id") < first_new_id
    return outcomes.select(
        F.when(is_existing, F.col("id")).alias("stored_id"),
        *key_columns,
        "status",
        F.when(is_existing, F.col("outcome")).otherwise("inserted").alias("action"),
    )


def _build_new_occurrences(due_dates: DataFrame) -> DataFrame:
    return due_dates.select(
        "id",
        "task_id",
        "occurrence_date",
        F.lit(NOT_STARTED).alias("status"),
        F.lit(None).cast("bigint").alias("assigned_person_id"),
        F.lit(None).cast("timestamp").alias("completed_at"),
    )


def _with_random_person(windows: DataFrame, people: DataFrame, seed: int) -> DataFrame:
    """Add a uniformly sampled ``person_id``. IDs have gaps, so sample by row number (``seat``)."""
    indexed_people = with_row_number(
        people.select(F.col("id").alias("person_id")), ["person_id"], "seat"
    )
    rng = SeededRandom(seed, F.struct("task_id", "occurrence_date"))
    return skew_safe_join(
        windows.withColumn("seat", rng.integer("person", 1, max(people.count(), 1))),
        indexed_people,
        "seat",
    )
