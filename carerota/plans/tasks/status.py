"""Update the status and assignee of task occurrences.

Marking an occurrence as completed sets ``completed_at`` to midnight UTC on its due date, even if
it was already completed. No other update changes or clears that timestamp.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.defaults import DEFAULT_SEED
from carerota.functions.dates import utc_midnight
from carerota.functions.draws import SeededRandom
from carerota.model import OCCURRENCE_UPDATE, PERSON, TASK_OCCURRENCE
from carerota.model.tasks import COMPLETED, STATUSES
from carerota.operators.combine import all_not_null, skew_safe_join, with_match_flag
from carerota.operators.ordering import with_position_and_lag
from carerota.registry import job
from carerota.sources.store import Store
from carerota.sources.tables import Source, read_table, read_tables

APPLIED = "applied"


def set_completion_timestamp(
    occurrences: DataFrame, is_completed: Column | None = None
) -> DataFrame:
    """Set ``completed_at`` where ``is_completed`` is true, by default on all rows with completed status."""
    is_completed = (
        F.col("status") == COMPLETED if is_completed is None else is_completed
    )
    completed_at = F.when(
        is_completed, utc_midnight(F.col("occurrence_date"))
    ).otherwise(F.col("completed_at"))
    return occurrences.withColumn("completed_at", completed_at)


def validate_updates(
    updates: DataFrame, occurrences: DataFrame, people: DataFrame
) -> DataFrame:
    """Validate each update's occurrence, status and assignee, and add the result as ``outcome``."""
    flagged = with_match_flag(
        updates, people, {"assigned_person_id": "id"}, "known_person"
    )
    flagged = with_match_flag(
        flagged, occurrences, {"occurrence_id": "id"}, "known_occurrence"
    )
    return flagged.select(
        *updates.columns, update_outcome(F.col("known_occurrence")).alias("outcome")
    )


def update_outcome(known_occurrence: Column) -> Column:
    """Return ``applied`` or the reason the entire update is rejected. Requires a ``known_person`` column."""
    return (
        F.when(~known_occurrence, "unknown_occurrence")
        .when(~F.col("status").isin(*STATUSES), "unknown_status")
        .when(
            all_not_null("assigned_person_id") & ~F.col("known_person"),
            "unknown_person",
        )
        .otherwise(APPLIED)
    )


def compute_net_changes(updates: DataFrame) -> DataFrame:
    """Aggregate valid updates into one row per occurrence ``id`` using ``net_change_aggregates``."""
    return updates.groupBy(F.col("occurrence_id").alias("id")).agg(
        *net_change_aggregates()
    )


def net_change_aggregates() -> list[Column]:
    """Return aggregates that summarize valid updates, regardless of input order or duplicates.

    ``last_status`` and ``last_assignee`` are structs of the latest non-null ``value`` and when it was
    set. Using ``max`` lets Spark partially aggregate hot keys before the shuffle, without sorting them.
    """

    def latest_non_null(column: str) -> Column:
        return F.max(
            F.when(
                all_not_null(column),
                F.struct("changed_at", "update_id", F.col(column).alias("value")),
            )
        )

    return [
        latest_non_null("status").alias("last_status"),
        latest_non_null("assigned_person_id").alias("last_assignee"),
        F.bool_or(F.col("status") == COMPLETED).alias("ever_completed"),
        F.max("changed_at").alias("last_changed_at"),
    ]


def apply_net_changes(occurrences: DataFrame) -> DataFrame:
    """Update occurrences from their joined ``net_change_aggregates`` columns. Nulls leave values unchanged."""
    updated_columns = {
        "status": F.coalesce("last_status.value", "status"),
        "assigned_person_id": F.coalesce("last_assignee.value", "assigned_person_id"),
    }
    return set_completion_timestamp(
        occurrences.withColumns(updated_columns), F.col("ever_completed")
    )[TASK_OCCURRENCE.columns]


@job
def randomize_task_status(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the occurrences with uniformly sampled statuses, for demos and testing."""
    status = SeededRandom(seed, F.col("id")).choice("status", STATUSES)
    occurrences = read_table(spark, source, TASK_OCCURRENCE).withColumn(
        "status", status
    )
    with Store(spark, target).new_version() as version:
        return version.write(
            TASK_OCCURRENCE.name, set_completion_timestamp(occurrences)
        )


@job
def apply_occurrence_updates(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    feed: str | None = None,
) -> DataFrame:
    """Merge the update feed into the occurrences in event-time order and publish the result.

    Updates are read from the ``feed`` directory if given, otherwise from the source. They are
    deduplicated, and rejected updates are quarantined with the rejection reason.
    """
    occurrences, people = read_tables(spark, source, TASK_OCCURRENCE, PERSON)
    updates = read_table(spark, feed or source, OCCURRENCE_UPDATE).distinct()
    with Store(spark, target).new_version() as version:
        valid_updates = version.route(
            "update", validate_updates(updates, occurrences, people), APPLIED
        ).accepted
        merged = apply_net_changes(
            occurrences.join(compute_net_changes(valid_updates), "id", "left")
        )
        published = version.write(TASK_OCCURRENCE.name, merged)
    update_counts = valid_updates.groupBy(F.col("occurrence_id").alias("id")).agg(
        F.count("*").alias("updates_applied")
    )
    return published.join(update_counts, "id", "left").fillna(0, "updates_applied")


@job
def occurrence_status_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish an audit trail of status transitions, with the validity period of each status."""
    with Store(spark, target).new_version() as version:
        return version.write(
            "status_history", _find_transitions(spark, source, "status")
        )


@job
def occurrence_assignee_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish an audit trail of reassignments, with the validity period of each assignee."""
    with Store(spark, target).new_version() as version:
        return version.write(
            "assignee_history", _find_transitions(spark, source, "assigned_person_id")
        )


def _find_transitions(spark: SparkSession, source: Source, column: str) -> DataFrame:
    """Return the valid updates that change ``column``, using the stored value as the initial state."""
    updates, occurrences, people = read_tables(
        spark, source, OCCURRENCE_UPDATE, TASK_OCCURRENCE, PERSON
    )
    old_column = f"old_{column}"
    new_column = f"new_{column}"
    valid_updates = (
        validate_updates(
            updates.filter(all_not_null(column)).drop("received_at").distinct(),
            occurrences,
            people,
        )
        .filter(F.col("outcome") == APPLIED)
        .select(
            "update_id",
            "occurrence_id",
            F.col(column).alias(new_column),
            F.col("changed_at").alias("valid_from"),
        )
    )
    with_previous_value = with_position_and_lag(
        valid_updates, "occurrence_id", ["valid_from", "update_id"], new_column
    )
    transitions = (
        skew_safe_join(
            with_previous_value,
            occurrences.select("id", column),
            {"occurrence_id": "id"},
        )
        .select(
            "update_id",
            "occurrence_id",
            F.coalesce("previous", column).alias(old_column),
            new_column,
            "valid_from",
        )
        .filter(~F.col(new_column).eqNullSafe(F.col(old_column)))
    )
    # A lag in descending order acts as a lead: the next transition's valid_from is this one's valid_to.
    with_end_time = with_position_and_lag(
        transitions,
        "occurrence_id",
        [F.desc("valid_from"), F.desc("update_id")],
        "valid_from",
    )
    return with_end_time.select(
        *transitions.columns, F.col("previous").alias("valid_to")
    )
