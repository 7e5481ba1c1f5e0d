"""Apply delete requests while preserving referential integrity.

Each foreign key either cascades or restricts, as declared by its table. Source tables are never modified:
the remaining rows are published as a new version, along with the removed rows and per-request results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.model import (
    CLINICAL_TABLES,
    DELETE_REQUEST,
    ENCOUNTER,
    PATIENT,
    PERSON,
    PRACTITIONER,
    TASK,
    TASK_OCCURRENCE,
    TASK_TABLES,
    Field,
    Table,
)
from carerota.operators.combine import (
    all_not_null,
    skew_safe_join,
    with_match_flag,
    union_all,
)
from carerota.operators.rules import union_foreign_keys
from carerota.registry import job
from carerota.session import run_concurrently
from carerota.sources.store import RoutedOutput, Store, Version
from carerota.sources.tables import Source, read_table_group

TableFrames = dict[Table, DataFrame]

_KEPT = "kept"


@job
def delete_restrict(spark: SparkSession, source: Source) -> DataFrame:
    """List the child rows that block each delete request, before any deletes are applied."""
    tables = read_table_group(
        spark, source, (*CLINICAL_TABLES, PERSON, TASK_OCCURRENCE, DELETE_REQUEST)
    )
    return union_all(
        _find_blocking_rows(parent, tables).select(
            F.lit(parent.name).alias("parent_table"),
            F.col("parent_id").cast("string"),
            "child_table",
            F.col("child_id").cast("string"),
        )
        for parent in (PATIENT, PRACTITIONER, ENCOUNTER, PERSON)
    )


@job
def delete_cascade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested tasks and then the requested people, cascading to dependent rows.

    Deleting a person still referenced by a remaining occurrence is refused. Returns each input row's
    ``outcome``: ``deleted``, ``cascaded``, ``refused`` or ``kept``.
    """
    tables = read_table_group(spark, source, (*TASK_TABLES, DELETE_REQUEST))
    with Store(spark, target).new_version() as version:
        request_results, row_outcomes = _apply_deletes(
            version, tables, [[TASK], [PERSON]]
        )
    refused_df = request_results[PERSON].filter(F.col("outcome") == "refused")
    row_outcomes[PERSON] = _mark_deleted_rows(
        row_outcomes[PERSON], "id", refused_df, "refused"
    )
    return union_all(
        df.select(F.lit(table.name).alias("table_name"), "id", "outcome")
        for table, df in row_outcomes.items()
    )


@job
def apply_clinical_deletes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested encounters, then patients and practitioners, unless they are still referenced.

    Returns each requested id's ``outcome`` (``deleted``, ``refused`` or ``not_found``) and the number of
    rows that block it.
    """
    tables = read_table_group(spark, source, (*CLINICAL_TABLES, DELETE_REQUEST))
    with Store(spark, target).new_version() as version:
        request_results, _ = _apply_deletes(
            version, tables, [[ENCOUNTER], [PATIENT, PRACTITIONER]]
        )
    return union_all(
        df.select(F.lit(table.name).alias("table_name"), "*")
        for table, df in request_results.items()
    )


def _apply_deletes(
    version: Version, tables: TableFrames, steps: Sequence[Sequence[Table]]
) -> tuple[TableFrames, TableFrames]:
    """Apply deletes step by step, evaluating each step against the rows remaining after earlier ones.

    Returns the per-request results and each affected table's rows with their ``outcome``.
    """
    last_step = {
        table: step
        for step in steps
        for parent in step
        for table, _, _ in _get_delete_targets(parent, tables)
    }
    marked = {
        table: tables[table].withColumn("outcome", F.lit(_KEPT)) for table in last_step
    }
    remaining = dict(tables)
    request_results = {}
    row_outcomes = {}

    def write_marked_table(table: Table) -> RoutedOutput:
        return version.route(table.name, marked[table], _KEPT, aside="removed")

    for step in steps:
        step_results = version.write_all(
            {
                f"verdict/{parent.name}": _evaluate_delete_requests(parent, remaining)
                for parent in step
            }
        )
        request_results.update(zip(step, step_results.values()))
        for parent in step:
            deleted_df = request_results[parent].filter(F.col("outcome") == "deleted")
            for table, column, outcome in _get_delete_targets(parent, tables):
                marked[table] = _mark_deleted_rows(
                    marked[table], column, deleted_df, outcome
                )
                remaining[table] = marked[table].filter(F.col("outcome") == _KEPT)
        # Write tables with no further deletes now, so later steps read them instead of recomputing their joins.
        finalized_tables = [table for table in marked if last_step[table] is step]
        for table, output in zip(
            finalized_tables,
            run_concurrently(version.spark, write_marked_table, finalized_tables),
        ):
            remaining[table], row_outcomes[table] = output
    return request_results, row_outcomes


def _get_delete_targets(
    parent: Table, tables: TableFrames
) -> list[tuple[Table, str, str]]:
    """Return ``(table, join column, outcome)`` for ``parent`` and each table its deletes cascade to."""
    cascades = [
        (child, key.name, "cascaded")
        for child, key in parent.children(tables)
        if key.cascade
    ]
    return [(parent, "id", "deleted"), *cascades]


def _evaluate_delete_requests(parent: Table, tables: TableFrames) -> DataFrame:
    """Return each requested id with its ``outcome`` and its number of ``blocking_rows``."""
    existing_ids = _get_existing_ids(parent, tables)
    union_inputs = [
        _get_requested_ids(parent, tables),
        existing_ids.withColumn("count", F.lit(0)),
    ]
    if foreign_keys := _get_restricting_foreign_keys(parent, tables):
        # Aggregate before the join so each parent contributes one row, however many children it has.
        child_counts = (
            union_foreign_keys(foreign_keys, tables)
            .groupBy(F.col("parent_id").alias("id"))
            .count()
        )
        union_inputs.append(child_counts.join(existing_ids, "id", "left_semi"))
    blocking_count = F.sum("count")
    outcome = (
        F.when(blocking_count > 0, "refused")
        .when(blocking_count == 0, "deleted")
        .otherwise("not_found")
    )
    return (
        union_all(union_inputs, allow_missing=True)
        .groupBy("id")
        .agg(
            outcome.alias("outcome"),
            F.coalesce(blocking_count, F.lit(0)).alias("blocking_rows"),
        )
    )


def _get_requested_ids(parent: Table, tables: TableFrames) -> DataFrame:
    return (
        tables[DELETE_REQUEST]
        .select(F.col(f"{parent.name}_id").alias("id"))
        .filter(all_not_null("id"))
        .distinct()
    )


def _get_existing_ids(parent: Table, tables: TableFrames) -> DataFrame:
    """Return the requested ids that exist in ``parent``.

    The ids are selected from the request feed, so Spark's size estimate is bounded by that feed. As long
    as the feed is small enough to broadcast, no stored table is shuffled.
    """
    requested_ids = _get_requested_ids(parent, tables)
    return requested_ids.join(
        tables[parent].join(requested_ids, "id", "left_semi"), "id", "left_semi"
    )


def _get_restricting_foreign_keys(
    parent: Table, tables: TableFrames
) -> list[tuple[Table, Field]]:
    return [(child, key) for child, key in parent.children(tables) if not key.cascade]


def _find_blocking_rows(parent: Table, tables: TableFrames) -> DataFrame:
    references = union_foreign_keys(
        _get_restricting_foreign_keys(parent, tables), tables
    )
    return skew_safe_join(
        references, _get_existing_ids(parent, tables), {"parent_id": "id"}, "left_semi"
    )


def _mark_deleted_rows(
    df: DataFrame, column: str, target_ids: DataFrame, outcome: str
) -> DataFrame:
    """Set ``outcome`` on the rows whose ``column`` matches an id in ``target_ids``."""
    flagged_df = with_match_flag(df, target_ids, {column: "id"}, "_hit")
    return flagged_df.withColumn(
        "outcome", F.when(F.col("_hit"), outcome).otherwise(F.col("outcome"))
    ).drop("_hit")
