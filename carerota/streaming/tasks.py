"""Streaming jobs that maintain task tables, notices and counts from incoming submissions and updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.defaults import DEFAULT_HORIZON, DEFAULT_NOW
from carerota.functions.dates import utc_hour
from carerota.model import (
    INSERT_REQUEST,
    OCCURRENCE_UPDATE,
    PERSON,
    TASK,
    TASK_OCCURRENCE,
)
from carerota.model.tasks import COMPLETED, NOT_STARTED, STATUSES
from carerota.operators.combine import (
    all_not_null,
    skew_safe_join,
    with_match_flag,
    union_all,
)
from carerota.operators.inserts import fill_defaults
from carerota.operators.recurrence import due_count, expand_rules, is_valid_rule
from carerota.plans.tasks.status import (
    APPLIED,
    net_change_aggregates,
    update_outcome,
    apply_net_changes,
)
from carerota.registry import job
from carerota.sources.requests import (
    READABLE_COLUMN,
    parse_payloads,
    filter_requests_for_table,
)
from carerota.sources.scratch import materialized
from carerota.sources.store import QUARANTINE_TABLE, Store, Version
from carerota.sources.tables import Source, read_tables, stream_table
from carerota.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    upsert_streaming_aggregate,
    publish_batches,
)
from carerota.streaming.standing import recall, select_recalled_rows

_BROADCAST_PEOPLE, _PERSON_SALTS = 1_000_000, 32


@job
def stream_occurrence_status(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert status and assignee changes into the stored occurrence table, handling late and duplicate updates.

    Rejected updates are quarantined once. Returns the occurrences that have been updated.
    """
    occurrences_df, people_df = read_tables(spark, source, TASK_OCCURRENCE, PERSON)
    store = Store(spark, target)
    table_name = TASK_OCCURRENCE.name
    if not store.current():
        with store.version_after(None, 0) as initial_version:
            initial_version.write(table_name, occurrences_df)
            initial_version.write(
                "last_change",
                occurrences_df.limit(0).selectExpr(
                    "id", "completed_at AS last_changed_at"
                ),
            )

    def merge_updates(batch_df: DataFrame, version: Version) -> None:
        with materialized(batch_df) as df:
            known_occurrences_df = select_recalled_rows(df, "occurrence_id", "effect.*")
            updates_df = df.filter(all_not_null("update_id"))[stream_df.columns]
            flagged_df = with_match_flag(
                updates_df, known_occurrences_df, {"occurrence_id": "id"}, "exists"
            )
            validated_df = flagged_df.select(
                *OCCURRENCE_UPDATE.columns,
                update_outcome(F.col("exists")).alias("outcome"),
            )
            version.added.write(
                f"{QUARANTINE_TABLE}/update",
                validated_df.filter(F.col("outcome") != APPLIED),
            )
            changed_df = known_occurrences_df.filter(all_not_null("last_changed_at"))
            version.upsert(table_name, apply_net_changes(changed_df), ["id"])
            version.upsert(
                "last_change", changed_df.select("id", "last_changed_at"), ["id"]
            )

    stream_df = _with_known_person(
        stream_table(spark, source, OCCURRENCE_UPDATE, files_per_batch), people_df
    )
    # Null out rejected updates' fields instead of dropping the rows, which still need the occurrence lookup.
    is_valid = update_outcome(known_occurrence=F.lit(True)) == APPLIED
    change_columns = ("status", "assigned_person_id", "changed_at")
    masked_df = stream_df.withColumns(
        {column: F.when(is_valid, F.col(column)) for column in change_columns}
    )
    state_df = recall(
        masked_df,
        {"occurrence_id": occurrences_df},
        store,
        F.struct(*net_change_aggregates()).alias("effect"),
    )
    publish_batches(
        union_all([deduplicate_stream(stream_df, ["update_id"]), state_df], True),
        store,
        merge_updates,
        poll_seconds,
    )
    updated_df = store.read(table_name).join(store.read("last_change"), "id")
    return updated_df.select(
        "id", "status", "assigned_person_id", "completed_at", "last_changed_at"
    )


@job
def stream_completion_notices(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append one notice per occurrence to the ``outbox`` table when it is first reported completed."""
    occurrences_df, tasks_df, people_df = read_tables(
        spark, source, TASK_OCCURRENCE, TASK, PERSON
    )
    store = Store(spark, target)

    def write_notices(batch_df: DataFrame, version: Version) -> None:
        with materialized(batch_df) as df:
            known_occurrences_df = select_recalled_rows(
                df, "occurrence_id"
            ).withColumnRenamed("id", "occurrence_id")
            version.added.write(
                "outbox",
                known_occurrences_df.join(
                    df.select("occurrence_id"), "occurrence_id", "left_semi"
                ),
            )

    updates_df = stream_table(spark, source, OCCURRENCE_UPDATE, files_per_batch).filter(
        F.col("status") == COMPLETED
    )
    valid_df = _with_known_person(updates_df, people_df).filter(
        update_outcome(all_not_null("occurrence_id")) == APPLIED
    )
    completions_df = valid_df.select("occurrence_id")
    lookup_df = skew_safe_join(occurrences_df, tasks_df, {"task_id": "id"}).select(
        "id", "task_id", "occurrence_date", "title"
    )
    deduplicated_df = deduplicate_stream(completions_df, ["occurrence_id"])
    details_df = recall(completions_df, {"occurrence_id": lookup_df}, store)
    publish_batches(
        deduplicated_df.unionByName(details_df, allowMissingColumns=True),
        store,
        write_notices,
        poll_seconds,
    )
    return store.read("outbox")


@job
def stream_hourly_status_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    late_after_minutes: int = 60,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count total and late-arriving status changes per status and UTC hour of event time."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    changes_df = (
        stream_table(spark, source, OCCURRENCE_UPDATE, files_per_batch)
        .filter(F.col("status").isin(*STATUSES))
        .select(
            "update_id",
            utc_hour(F.col("changed_at")).alias("hour_start"),
            "status",
            (delay_micros > late_after_minutes * 60_000_000).alias("late"),
        )
    )
    counts_df = (
        deduplicate_stream(changes_df, ["update_id"])
        .groupBy("hour_start", "status")
        .agg(F.count("*").alias("updates"), F.count_if("late").alias("late_updates"))
    )
    return upsert_streaming_aggregate(
        counts_df,
        Store(spark, target),
        "hourly_status_changes",
        ["hour_start", "status"],
        poll_seconds,
    )


@job
def stream_schedule_new_tasks(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    horizon: date = DEFAULT_HORIZON,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Generate occurrences up to ``horizon`` for newly submitted tasks, once per request.

    Requests that cannot be parsed, lack a title or start date, have an unknown cadence or are never due
    are quarantined. Returns the occurrences generated so far.
    """
    outcome = (
        F.when(F.col("outcome") != READABLE_COLUMN, F.col("outcome"))
        .when(~all_not_null("title", "start_date"), "not_null")
        .when(~is_valid_rule(), "enum")
        .when(due_count(horizon) == 0, "never_due")
        .otherwise("scheduled")
    )

    def schedule_tasks(batch_df: DataFrame, version: Version) -> None:
        tasks_df = fill_defaults(
            parse_payloads(batch_df, TASK), TASK, DEFAULT_NOW
        ).drop("id", "created_at", "given")
        scheduled_df = version.added.route(
            "task_request", tasks_df.withColumn("outcome", outcome), "scheduled"
        ).accepted
        occurrences_df = expand_rules(
            scheduled_df, "request_id", due_count(horizon)
        ).select("request_id", "occurrence_date")
        version.added.write(
            "occurrence", occurrences_df.withColumn("status", F.lit(NOT_STARTED))
        )

    store = Store(spark, target)
    requests_df = filter_requests_for_table(
        stream_table(spark, source, INSERT_REQUEST, files_per_batch), TASK
    )
    publish_batches(
        deduplicate_stream(requests_df, ["request_id"]),
        store,
        schedule_tasks,
        poll_seconds,
    )
    return store.read("occurrence")


def _with_known_person(updates_df: DataFrame, people_df: DataFrame) -> DataFrame:
    """Add a ``known_person`` flag to a stream, using a broadcast join if ``people_df`` is small, else a salted join."""
    person_ids_df = people_df.select(F.col("id").alias("_person"))
    join_condition = F.col("assigned_person_id") == F.col("_person")
    if people_df.count() <= _BROADCAST_PEOPLE:
        joined_df = updates_df.join(F.broadcast(person_ids_df), join_condition, "left")
    else:
        salted_df = person_ids_df.withColumn(
            "_salt", F.explode(F.lit(list(range(_PERSON_SALTS))))
        )
        joined_df = updates_df.join(
            salted_df,
            join_condition
            & (F.pmod(F.hash("update_id"), _PERSON_SALTS) == F.col("_salt")),
            "left",
        )
    return joined_df.select(
        *updates_df.columns, all_not_null("_person").alias("known_person")
    )
