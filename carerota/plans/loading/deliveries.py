"""Append batches of complete rows that already have ids, validating all declared constraints.

Unlike a bulk load, a key conflict rejects only the later row, so splitting a delivery into smaller
batches does not change any outcome. The target keeps a ledger of processed row hashes and skips
redelivered rows. Rejected rows are written to ``quarantine/<table>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.model import (
    MEDICATION_REQUEST,
    PERSON,
    PRACTITIONER,
    TASK_ASSIGNMENT,
    TASK_OCCURRENCE,
    Table,
)
from carerota.model.tasks import COMPLETED
from carerota.operators.combine import union_all
from carerota.operators.inserts import INSERTED, simulate_sequential_inserts
from carerota.operators.rules import content_hash
from carerota.plans.tasks.status import set_completion_timestamp
from carerota.registry import job
from carerota.session import run_concurrently
from carerota.sources.store import Store, Version
from carerota.sources.tables import (
    Source,
    create_small_dataframe,
    snapshot_source,
    read_table_group,
    read_table,
)

DELIVERY_TABLES = {
    table.name: table
    for table in (
        PRACTITIONER,
        MEDICATION_REQUEST,
        PERSON,
        TASK_ASSIGNMENT,
        TASK_OCCURRENCE,
    )
}


@job
def append_delivered_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table: str | None = None,
) -> DataFrame:
    """Append the source's practitioners, prescriptions, people, assignments and occurrences to the target.

    ``table`` limits the job to one of the five. Patients and tasks are read from the source if the
    target has none. Returns the ``outcome`` of every distinct row processed for the target so far.
    """
    tables = [_get_delivery_table(table)] if table else list(DELIVERY_TABLES.values())
    return _append_deliveries(
        read_table_group(spark, source, tables), source, Store(spark, target)
    )


def append_delivery(
    table: str, df: DataFrame, source: Source, target: str
) -> DataFrame:
    """Append a DataFrame containing all columns of one table. See ``append_delivered_rows``."""
    table_spec = _get_delivery_table(table)
    return _append_deliveries(
        {table_spec: df.to(table_spec.schema)}, source, Store(df.sparkSession, target)
    )


def _get_delivery_table(name: str) -> Table:
    if name not in DELIVERY_TABLES:
        raise ValueError(
            f"rows are delivered to {', '.join(DELIVERY_TABLES)}, not to {name}"
        )
    return DELIVERY_TABLES[name]


def _append_deliveries(
    deliveries: dict[Table, DataFrame], source: Source, store: Store
) -> DataFrame:
    with store.new_version() as version:
        for has_foreign_keys in (False, True):
            ready_tables = [
                table
                for table in deliveries
                if bool(table.foreign_keys) == has_foreign_keys
            ]
            run_concurrently(
                store.spark,
                lambda table: _append_to_table(
                    deliveries[table], table, source, version
                ),
                ready_tables,
            )
    return union_all(
        version.find(_ledger_name(table)).selectExpr(
            f"'{table.name}' AS table_name", "string(id) AS id", "outcome"
        )
        for table in deliveries
    )


def _append_to_table(
    df: DataFrame, table: Table, source: Source, version: Version
) -> None:
    def read_existing(table_spec: Table) -> DataFrame:
        if table_spec.name not in DELIVERY_TABLES:
            return read_table(
                version.spark,
                [version, *snapshot_source(version.spark, source)],
                table_spec,
            )
        existing_df = version.find(table_spec.name, table_spec.schema)
        return (
            create_small_dataframe(version.spark, [], table_spec.schema)
            if existing_df is None
            else existing_df
        )

    df = df.distinct().withColumn(
        "content", F.struct(*(content_hash(table, seed) for seed in (1, 2)))
    )
    if (ledger := version.find(_ledger_name(table))) is not None:
        df = df.join(ledger, "content", "left_anti")
    tables = {
        table_spec: read_existing(table_spec)
        for table_spec in (table, *(key.parent for key in table.foreign_keys))
    }
    # Practitioner ids are random, so use creation time as the insert order.
    insert_order = (
        [F.isnull("created_at").alias("undated"), "created_at", "id"]
        if table is PRACTITIONER
        else ["id"]
    )
    decisions = simulate_sequential_inserts(df, table, tables, "content", insert_order)
    if table is TASK_OCCURRENCE:
        decisions = set_completion_timestamp(
            decisions, (F.col("outcome") == INSERTED) & (F.col("status") == COMPLETED)
        )
    version.added.route(table.name, decisions.drop("content"), INSERTED)
    version.added.write(
        _ledger_name(table), decisions.select("content", "id", "outcome")
    )


def _ledger_name(table: Table) -> str:
    return f"delivery/{table.name}"
