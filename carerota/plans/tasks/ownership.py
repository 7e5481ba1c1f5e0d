"""Task ownership over time: effective assignees, overlapping assignment windows and handovers.

An assignment window covers ``assigned_from`` to ``assigned_to``, inclusive. A null end means the window
is open-ended. A window with a null start, or that ends before it starts, is empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.model import TASK, TASK_ASSIGNMENT, TASK_OCCURRENCE
from carerota.operators.combine import all_not_null, skew_safe_join
from carerota.operators.intervals import DateIntervals
from carerota.operators.ordering import with_position_and_lag, rank_rows
from carerota.registry import job
from carerota.sources.scratch import materialize
from carerota.sources.tables import Source, read_table, read_tables

WINDOWS = DateIntervals("task_id", "assigned_from", "assigned_to")
_OCCURRENCE_KEY = ["task_id", "occurrence_date"]


def with_responsible_person(
    occurrences: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Add ``person_id``: the occurrence's direct assignee, else the owner of a covering window, else null.

    If several windows cover the date, the latest start takes precedence, with ties broken by lowest id.
    The owner is resolved once per task and date, regardless of how many windows or occurrences match.
    """
    priority = F.struct(
        (-F.unix_date("assigned_from")).alias("recency"), "id", "person_id"
    )
    candidates = assignments.filter(all_not_null("person_id")).withColumn(
        "claim", priority
    )
    unassigned = occurrences.filter(F.col("assigned_person_id").isNull())
    owners = WINDOWS.least(candidates, "claim", unassigned, "occurrence_date").select(
        *_OCCURRENCE_KEY, "claim.person_id"
    )
    return skew_safe_join(occurrences, owners, _OCCURRENCE_KEY).withColumn(
        "person_id", F.coalesce("assigned_person_id", "person_id")
    )


@job
def effective_assignee(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the person responsible for each occurrence and report the source of the assignment."""
    assignee_source = (
        F.when(all_not_null("assigned_person_id"), "occurrence")
        .when(all_not_null("person_id"), "assignment")
        .otherwise("none")
    )
    resolved = with_responsible_person(
        *read_tables(spark, source, TASK_OCCURRENCE, TASK_ASSIGNMENT)
    )
    return resolved.select(
        "id", *_OCCURRENCE_KEY, "person_id", assignee_source.alias("source")
    )


@job
def person_task_history(
    spark: SparkSession, source: Source, *, person_id: int = 3
) -> DataFrame:
    """List the occurrences assigned directly to one person, with the task title, newest first."""
    occurrences, tasks = read_tables(spark, source, TASK_OCCURRENCE, TASK)
    person_occurrences = occurrences.filter(F.col("assigned_person_id") == person_id)
    with_titles = skew_safe_join(
        person_occurrences, tasks.select("id", "title"), {"task_id": "id"}, "inner"
    )
    return rank_rows(with_titles, "occurrence_date", descending=True)


@job
def person_assigned_occurrences(
    spark: SparkSession, source: Source, *, person_id: int = 2
) -> DataFrame:
    """List the occurrences within one person's assignment windows, oldest first and once per matching window."""
    occurrences, assignments = read_tables(
        spark, source, TASK_OCCURRENCE, TASK_ASSIGNMENT
    )
    # Materialize so Spark knows the size: a typical person's windows can then filter occurrences at the scan.
    windows = materialize(
        assignments.filter(F.col("person_id") == person_id).withColumnRenamed(
            "id", "assignment_id"
        )
    )
    candidates = skew_safe_join(
        occurrences, windows.select("task_id").distinct(), "task_id", "left_semi"
    )
    matched = WINDOWS.join(candidates, windows, "occurrence_date").select(
        *TASK_OCCURRENCE.columns, "assignment_id"
    )
    return rank_rows(matched, "occurrence_date")


@job
def double_booked_occurrences(spark: SparkSession, source: Source) -> DataFrame:
    """Find the occurrences whose task is assigned to more than one person on the due date."""
    occurrences, assignments = read_tables(
        spark, source, TASK_OCCURRENCE, TASK_ASSIGNMENT
    )
    double_booked_dates = WINDOWS.coverage(
        assignments, "person_id", occurrences, "occurrence_date"
    ).filter("holders > 1")
    return skew_safe_join(
        occurrences, double_booked_dates, _OCCURRENCE_KEY, "inner"
    ).select(
        "id",
        *_OCCURRENCE_KEY,
        F.col("holders").alias("people"),
        "windows",
        all_not_null("assigned_person_id").alias("has_override"),
    )


@job
def assignment_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of overlapping assignment windows on the same task, which the unique keys do not prevent.

    Two windows overlap if and only if one starts inside the other, so the join generates only those pairs.
    """
    windows = WINDOWS.covering(read_table(spark, source, TASK_ASSIGNMENT))
    window_starts = windows.select(
        "task_id",
        F.col("assigned_from").alias("overlap_from"),
        F.struct("*").alias("later"),
    )
    return (
        WINDOWS.join(window_starts, windows, "overlap_from")
        .filter(
            (F.col("assigned_from") < F.col("overlap_from"))
            | (F.col("id") < F.col("later.id"))
        )
        .select(
            "task_id",
            F.least("id", "later.id").alias("id_a"),
            F.greatest("id", "later.id").alias("id_b"),
            F.coalesce(
                F.col("person_id") == F.col("later.person_id"), F.lit(False)
            ).alias("same_person"),
            "overlap_from",
            F.least("assigned_to", "later.assigned_to").alias("overlap_to"),
        )
    )


@job
def merge_assignment_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each person's overlapping or adjacent assignment windows on a task into continuous periods."""
    periods = WINDOWS.merge(read_table(spark, source, TASK_ASSIGNMENT), "person_id")
    return periods.withColumnsRenamed(
        {"assigned_from": "period_from", "assigned_to": "period_to"}
    )


@job
def task_handovers(spark: SparkSession, source: Source) -> DataFrame:
    """List the handovers of each task from one person to another.

    ``gap_days`` is 0 for adjacent windows, negative for an overlap, and null if the previous
    window is open-ended.
    """
    windows = WINDOWS.covering(read_table(spark, source, TASK_ASSIGNMENT)).filter(
        all_not_null("person_id")
    )
    tenures = windows.withColumn("tenure", F.struct("person_id", "assigned_to")).drop(
        "person_id", "assigned_to"
    )
    return (
        with_position_and_lag(tenures, "task_id", ["assigned_from", "id"], "tenure")
        .filter(F.col("tenure.person_id") != F.col("previous.person_id"))
        .select(
            F.col("id").alias("assignment_id"),
            "task_id",
            F.col("previous.person_id").alias("from_person_id"),
            F.col("tenure.person_id").alias("to_person_id"),
            F.col("assigned_from").alias("handover_date"),
            (F.datediff("assigned_from", "previous.assigned_to") - 1).alias("gap_days"),
        )
    )
