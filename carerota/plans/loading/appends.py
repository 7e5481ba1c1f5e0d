"""Append rows to a table with default values, generated keys and constraint validation.

The target holds a working copy of the table, copied from the source on the first run. Each version
commits the inserted rows together with their request outcomes, so no request is ever appended
twice. Rejected requests are written to ``quarantine/<table>_request``.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.defaults import DEFAULT_NOW, DEFAULT_SEED
from carerota.model import ENCOUNTER, INSERT_REQUEST, TASK, TASK_OCCURRENCE, Table
from carerota.operators.inserts import INSERTED, validate_inserts
from carerota.plans.tasks.status import set_completion_timestamp
from carerota.registry import job
from carerota.sources.requests import (
    READABLE_COLUMN,
    as_parsed,
    parse_payloads,
    filter_requests_for_table,
)
from carerota.sources.scratch import materialize
from carerota.sources.store import QUARANTINE_TABLE, Store
from carerota.sources.tables import (
    Source,
    snapshot_source,
    read_table_group,
    read_table,
)


def append_rows(
    df: DataFrame,
    table: Table,
    source: Source,
    target: str,
    *,
    now: datetime = DEFAULT_NOW,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append rows that have a unique ``request_id`` and any subset of the table's columns.

    Supports all nine tables. Returns every row processed for the target so far, with defaults and
    keys filled in, and its ``outcome``.
    """
    if (
        not df.groupBy("request_id")
        .count()
        .filter("request_id IS NULL OR count > 1")
        .isEmpty()
    ):
        raise ValueError("every row needs a request_id of its own")
    return _append_requests(
        df, as_parsed, table, source, Store(df.sparkSession, target), now, seed
    )


@job
def append_encounters(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append submitted encounters to a working copy of the table, applying defaults, keys and constraints.

    Returns the ``outcome`` of every parseable request processed for the target so far.
    """
    requests = filter_requests_for_table(
        read_table(spark, source, INSERT_REQUEST), ENCOUNTER
    ).distinct()
    decisions = _append_requests(
        requests, parse_payloads, ENCOUNTER, source, Store(spark, target), now, seed
    )
    return decisions.select("request_id", "outcome", "patient_id", "encounter_date")


@job
def append_tasks(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Append submitted tasks to a working copy of the table, applying defaults, keys and constraints.

    Returns the ``outcome`` of every parseable request processed for the target so far, and the
    serial ``id`` of each inserted row.
    """
    requests = filter_requests_for_table(
        read_table(spark, source, INSERT_REQUEST), TASK
    ).distinct()
    decisions = _append_requests(
        requests, parse_payloads, TASK, source, Store(spark, target), now, DEFAULT_SEED
    )
    new_id = F.when(F.col("outcome") == INSERTED, F.col("id"))
    return decisions.select(
        "request_id", "outcome", new_id.alias("id"), "title", "recurrence"
    )


def _append_requests(
    requests: DataFrame,
    parse: Callable[[DataFrame, Table], DataFrame],
    table: Table,
    source: Source,
    store: Store,
    now: datetime,
    seed: int,
) -> DataFrame:
    decision_table = f"decision/{table.name}"
    quarantine_table = f"{QUARANTINE_TABLE}/{table.name}_request"
    for name in (decision_table, quarantine_table):
        requests = store.not_yet_in(name, requests, "request_id")
    parsed = materialize(parse(requests, table))
    is_parseable = F.col("outcome") == READABLE_COLUMN
    is_inserted = F.col("outcome") == INSERTED

    parents = [key.parent for key in table.foreign_keys]
    existing = read_table_group(
        store.spark,
        [store.snapshot(), *snapshot_source(store.spark, source)],
        [table, *parents],
    )
    with store.new_version() as version:
        validated = validate_inserts(
            parsed.filter(is_parseable).drop("outcome"), table, existing, now, seed
        )
        decisions = version.added.write(
            decision_table,
            (
                set_completion_timestamp(validated)
                if table is TASK_OCCURRENCE
                else validated
            ),
        )
        new_rows = decisions.filter(is_inserted).select(*table.columns)
        if store.find(table.name) is None:
            new_rows = existing[table].union(new_rows)
        rejected = decisions.filter(~is_inserted).unionByName(
            parsed.filter(~is_parseable)
        )
        version.added.write_all(
            {
                table.name: new_rows,
                quarantine_table: rejected.select("request_id", "payload", "outcome"),
            }
        )
    return store.read(decision_table)
