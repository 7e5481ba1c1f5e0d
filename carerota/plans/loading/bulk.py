"""Bulk load raw tables, validating all declared constraints and quarantining invalid rows.

A row is rejected for the first constraint it violates: ``not_null``, ``uuid``, ``length``, ``enum``,
``primary_key``, ``unique``, ``foreign_key``. All rows in a key conflict are rejected. Foreign keys must
reference a loaded parent row, so rejections cascade to all descendants.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.model import CLINICAL_TABLES, TASK_OCCURRENCE, TASK_TABLES, Table
from carerota.model.tasks import COMPLETED
from carerota.operators.combine import union_all
from carerota.operators.rules import LOADED, validate_rows
from carerota.plans.tasks.status import set_completion_timestamp
from carerota.registry import job
from carerota.session import run_concurrently
from carerota.sources.store import RoutedOutput, Store
from carerota.sources.tables import Source, read_table_group


def load_tables(
    raw_tables: Mapping[Table, DataFrame], store: Store
) -> dict[Table, DataFrame]:
    """Publish valid and quarantined rows as one version, and return each table's outcomes.

    Tables at the same dependency depth load concurrently, and each is written in a single pass.
    """
    outputs: dict[Table, RoutedOutput] = {}
    with store.new_version() as version:

        def load_table(table: Table) -> RoutedOutput:
            parents = {
                key.parent: outputs[key.parent].accepted for key in table.foreign_keys
            }
            validated = validate_rows(raw_tables[table], table, parents)
            if table is TASK_OCCURRENCE:
                validated = set_completion_timestamp(
                    validated,
                    (F.col("outcome") == LOADED) & (F.col("status") == COMPLETED),
                )
            return version.route(table.name, validated, LOADED)

        for depth in sorted({table.depth for table in raw_tables}):
            ready_tables = [table for table in raw_tables if table.depth == depth]
            outputs.update(
                zip(
                    ready_tables,
                    run_concurrently(store.spark, load_table, ready_tables),
                )
            )
    return {table: outputs[table].outcomes for table in raw_tables}


@job
def load_clinical_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the five clinical tables and return row counts by table and outcome."""
    outcomes = load_tables(
        read_table_group(spark, source, CLINICAL_TABLES), Store(spark, target)
    )
    all_outcomes = union_all(
        df.select(F.lit(table.name).alias("table_name"), "outcome")
        for table, df in outcomes.items()
    )
    return all_outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )


@job
def load_task_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the four task tables, timestamp completed occurrences, and return each row's outcome."""
    outcomes = load_tables(
        read_table_group(spark, source, TASK_TABLES), Store(spark, target)
    )
    completed_at = F.when(F.col("outcome") == LOADED, F.col("completed_at"))
    return union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            "id",
            "outcome",
            (
                completed_at
                if table is TASK_OCCURRENCE
                else F.lit(None).cast("timestamp")
            ).alias("completed_at"),
        )
        for table, df in outcomes.items()
    )
