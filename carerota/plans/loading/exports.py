"""Export tables for downstream consumers as clustered files, globally sorted files or database tables."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.functions.dates import year_month
from carerota.model import (
    CLINICAL_TABLES,
    ENCOUNTER,
    OBSERVATION,
    TASK,
    TASK_ASSIGNMENT,
    TASK_OCCURRENCE,
    Table,
)
from carerota.model.spec import TEXT
from carerota.operators.combine import union_all
from carerota.operators.ordering import with_file_order_row_number
from carerota.registry import job
from carerota.session import run_concurrently, is_local
from carerota.sources.database import Database
from carerota.sources.scratch import scratch_tables
from carerota.sources.store import Store
from carerota.sources.tables import (
    Source,
    read_table_group,
    read_table_by_name,
    read_table,
)

JDBC_URL_CONF_KEY = "spark.carerota.jdbc.url"

# Per table: the date column used for monthly partitioning, and the sort columns within a partition.
_CLUSTERING = {
    TASK: ("start_date", ["start_date"]),
    TASK_ASSIGNMENT: ("assigned_from", ["task_id", "assigned_from"]),
    TASK_OCCURRENCE: ("occurrence_date", ["task_id", "status"]),
}


def read_month(
    spark: SparkSession, source: Source, table: Table, month: str
) -> DataFrame:
    """Read one month (``yyyy-MM`` or ``unknown``) of a clustered table, using partition pruning."""
    clustered = read_table_by_name(
        spark, source, table.name, table.schema.add("month", TEXT)
    )
    return clustered.filter(F.col("month") == month).drop("month")


@job
def write_clustered_task_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write tasks, assignments and occurrences clustered for efficient lookups by date, task and status.

    Each table is partitioned by month and sorted within partitions, so Parquet statistics enable data
    skipping. The id is the last sort column, which spreads a skewed month or task across many files.
    Returns summary statistics per table and month.
    """
    tables = read_table_group(spark, source, list(_CLUSTERING))
    with Store(spark, target).new_version() as version:

        def write_table(table: Table) -> DataFrame:
            date_column, sort_columns = _CLUSTERING[table]
            df = tables[table].withColumn(
                "month", F.coalesce(year_month(F.col(date_column)), F.lit("unknown"))
            )
            written = version.write(
                table.name,
                df.orderBy("month", *sort_columns, "id"),
                partition_by="month",
            )
            return written.groupBy(F.lit(table.name).alias("table_name"), "month").agg(
                F.count("*").alias("row_count"),
                (F.count("id") if table is TASK else F.count_distinct("task_id")).alias(
                    "tasks"
                ),
                F.min(date_column).alias("first_date"),
                F.max(date_column).alias("last_date"),
            )

        return union_all(run_concurrently(spark, write_table, tables))


@job
def export_sorted_encounters(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export encounters sorted by patient, newest first, with file names following the sort order.

    Null sorts as the largest value, as in most SQL databases. Returns each row's ``position``.
    """
    sort_columns = [
        F.asc_nulls_last("patient_id"),
        F.desc_nulls_first("encounter_date"),
        "id",
    ]
    with Store(spark, target).new_version() as version:
        written = version.write(
            ENCOUNTER.name, read_table(spark, source, ENCOUNTER).orderBy(*sort_columns)
        )
    return with_file_order_row_number(written, "position").select(
        "id", "patient_id", "encounter_date", "status", "position"
    )


@job
def export_to_database(
    spark: SparkSession,
    source: Source,
    *,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
    connections: int = 8,
) -> DataFrame:
    """Load the clinical tables into a SQL database, parents first, and return its control totals.

    ``url`` defaults to the ``spark.carerota.jdbc.url`` config. If neither is set, the job does a dry
    run against an in-memory database in the Spark process, which is only supported in local mode.
    """
    url = url or spark.conf.get(JDBC_URL_CONF_KEY, None) or _dry_run_url(spark)
    database = Database(url, options or {}, connections)
    tables = read_table_group(spark, source, CLINICAL_TABLES)

    def export_table(table: Table) -> DataFrame:
        with scratch_tables() as materialize:
            df = (
                materialize(tables[table].distinct())
                if table.redelivered
                else tables[table]
            )
            return _compute_control_totals(table, database.load(table, df))

    totals = []
    for depth in sorted({table.depth for table in tables}):
        totals += run_concurrently(
            spark, export_table, [table for table in tables if table.depth == depth]
        )
    return union_all(totals)


def _dry_run_url(spark: SparkSession) -> str:
    if not is_local(spark):
        raise ValueError(
            f"give url, or set {JDBC_URL_CONF_KEY}, to a database that every executor can reach"
        )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def _compute_control_totals(table: Table, df: DataFrame) -> DataFrame:
    text_lengths = (
        F.sum(F.length(field.name)) for field in table.fields if field.type == TEXT
    )
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        sum(F.count("*") - F.count(name) for name in table.columns).alias("null_cells"),
        sum(F.coalesce(length, F.lit(0)) for length in text_lengths).alias(
            "text_length"
        ),
        F.max("recorded_at" if table is OBSERVATION else "created_at").alias("latest"),
    )
