"""Progress reports per task and per person, and checks for overdue, early and post-finish occurrences."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carerota.defaults import DEFAULT_TODAY
from carerota.functions.dates import month_start, utc_clock, year_month
from carerota.model import TASK, TASK_ASSIGNMENT, TASK_OCCURRENCE
from carerota.model.tasks import COMPLETED, STATUSES
from carerota.operators.combine import all_not_null, skew_safe_join
from carerota.plans.tasks.ownership import with_responsible_person
from carerota.registry import job
from carerota.sources.scratch import materialize
from carerota.sources.store import Store
from carerota.sources.tables import Source, read_table, read_tables


@job
def task_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Count each task's occurrences by status and flag the tasks that reached their completion count."""
    tasks, occurrences = read_tables(spark, source, TASK, TASK_OCCURRENCE)
    status_by_column = {status.lower().replace(" ", "_"): status for status in STATUSES}
    status_counts = occurrences.groupBy("task_id").agg(
        *(
            F.count_if(F.col("status") == status).alias(name)
            for name, status in status_by_column.items()
        )
    )
    is_finished = F.coalesce(
        F.col("completed") >= F.col("recurrence_count"), F.lit(False)
    )
    return (
        tasks.withColumnRenamed("id", "task_id")
        .join(status_counts, "task_id", "left")
        .fillna(0, list(status_by_column))
        .select("task_id", *status_by_column, is_finished.alias("finished"))
    )


@job
def early_completions(spark: SparkSession, source: Source) -> DataFrame:
    """Find the occurrences marked as completed before their due date in UTC."""
    days_early = F.datediff("occurrence_date", utc_clock(F.col("completed_at")))
    return (
        read_table(spark, source, TASK_OCCURRENCE)
        .filter((F.col("status") == COMPLETED) & (days_early > 0))
        .select(
            "id",
            "task_id",
            "occurrence_date",
            "completed_at",
            days_early.alias("days_early"),
        )
    )


def get_task_finish_dates(tasks: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return ``task_id`` and ``finished_on`` for each task whose completions reach its ``recurrence_count``."""
    required_counts = tasks.filter(F.col("recurrence_count") >= 1).select(
        F.col("id").alias("task_id"), "recurrence_count"
    )
    # Aggregate by day first, so the running total processes only one row per task and date.
    return (
        occurrences.filter(
            (F.col("status") == COMPLETED) & all_not_null("occurrence_date")
        )
        .groupBy("task_id", "occurrence_date")
        .agg(
            F.sum(F.count("*"))
            .over(Window.partitionBy("task_id").orderBy("occurrence_date"))
            .alias("so_far")
        )
        .join(required_counts, "task_id")
        .filter(F.col("so_far") >= F.col("recurrence_count"))
        .groupBy("task_id")
        .agg(F.min("occurrence_date").alias("finished_on"))
    )


@job
def occurrences_after_finish(spark: SparkSession, source: Source) -> DataFrame:
    """Find the occurrences due after the date on which their task reached its completion count."""
    tasks, occurrences = read_tables(spark, source, TASK, TASK_OCCURRENCE)
    return (
        skew_safe_join(
            occurrences, get_task_finish_dates(tasks, occurrences), "task_id", "inner"
        )
        .filter(F.col("occurrence_date") > F.col("finished_on"))
        .select("id", "task_id", "occurrence_date", "status", "finished_on")
    )


@job
def person_monthly_workload(
    spark: SparkSession, source: Source, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Count the due, completed and overdue occurrences per person and month."""
    return (
        with_responsible_person(
            *read_tables(spark, source, TASK_OCCURRENCE, TASK_ASSIGNMENT)
        )
        .filter(all_not_null("person_id", "occurrence_date"))
        .groupBy("person_id", month_start(F.col("occurrence_date")).alias("yearmonth"))
        .agg(
            F.count("*").alias("due"),
            F.count_distinct("task_id").alias("tasks"),
            F.count_if(F.col("status") == COMPLETED).alias("completed"),
            F.count_if(_is_overdue(today)).alias("overdue"),
        )
        .withColumn("yearmonth", year_month(F.col("yearmonth")))
    )


@job
def overdue_occurrences(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Write a notice for each overdue occurrence, with the person to notify, to ``target/<today>``.

    Each occurrence gets at most one notice per day. A rerun appends only the missing notices, but
    returns all currently overdue occurrences.
    """
    outbox = Store(spark, f"{Store(spark, target).root}/{today.isoformat()}")
    occurrences, assignments, tasks = read_tables(
        spark, source, TASK_OCCURRENCE, TASK_ASSIGNMENT, TASK
    )
    overdue = with_responsible_person(
        occurrences.filter(_is_overdue(today)), assignments
    )
    notices = skew_safe_join(
        overdue, tasks.select("id", "title"), {"task_id": "id"}
    ).select(
        "id",
        "task_id",
        "occurrence_date",
        "status",
        "title",
        F.datediff(F.lit(today), "occurrence_date").alias("days_overdue"),
        "person_id",
    )
    with outbox.new_version() as version:
        if version.number == 1:
            return version.write("notice", notices)
        notices = materialize(notices)
        version.added.write("notice", outbox.not_yet_in("notice", notices, "id"))
        return notices


def _is_overdue(today: date) -> Column:
    return (F.col("occurrence_date") < today) & ~F.col("status").eqNullSafe(COMPLETED)
