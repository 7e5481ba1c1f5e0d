"""Parse JSON insert requests and assign defaults and keys. Duplicate requests are counted once."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.defaults import DEFAULT_NOW, DEFAULT_SEED
from carerota.functions.dates import utc_clock
from carerota.model import INSERT_REQUEST, PATIENT, TASK, Table
from carerota.model.spec import TIMESTAMP
from carerota.operators.combine import union_all
from carerota.operators.inserts import fill_defaults, generate_uuid, get_next_serial_id
from carerota.operators.ordering import with_row_number
from carerota.registry import job
from carerota.session import run_concurrently
from carerota.sources.requests import (
    READABLE_COLUMN,
    SUBMITTABLE_TABLES,
    parse_requests,
    select_readable_rows,
    is_field_present,
)
from carerota.sources.scratch import materialize
from carerota.sources.store import QUARANTINE_TABLE, Store
from carerota.sources.tables import Source, read_table, read_tables


@job
def parse_insert_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish parseable requests as typed rows in ``<table>_request``, and quarantine the rest.

    Returns each request's ``outcome`` and, for parseable requests, the number of fields provided.
    """
    requests = read_table(spark, source, INSERT_REQUEST)
    is_known_table = F.col("table_name").isin(
        *(table.name for table in SUBMITTABLE_TABLES)
    )
    unknown_table_requests = (
        requests.filter(~is_known_table.eqNullSafe(True))
        .distinct()
        .withColumn("outcome", F.lit("unknown_table"))
    )
    with Store(spark, target).new_version() as version:

        def route_requests(table: Table) -> DataFrame:
            written = version.route(
                f"{table.name}_request",
                parse_requests(requests, table),
                READABLE_COLUMN,
            )
            return written.outcomes.select(
                "request_id", F.lit(table.name).alias("table_name"), "outcome", "given"
            )

        outcomes = [
            *run_concurrently(spark, route_requests, SUBMITTABLE_TABLES),
            version.write(f"{QUARANTINE_TABLE}/stray_request", unknown_table_requests),
        ]
    fields_given = F.when(F.col("outcome") == READABLE_COLUMN, F.size("given")).alias(
        "fields_given"
    )
    return union_all(outcomes, allow_missing=True).select(
        "request_id", "table_name", "outcome", fields_given
    )


@job
def apply_defaults(
    spark: SparkSession, source: Source, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the resolved values of columns with defaults for each parseable request, preserving explicit nulls."""
    requests = read_table(spark, source, INSERT_REQUEST)
    results = []
    for table in SUBMITTABLE_TABLES:
        df = fill_defaults(
            select_readable_rows(parse_requests(requests, table)), table, now
        )
        if table.field("created_at").type == TIMESTAMP:
            df = df.withColumn("created_at", utc_clock(F.col("created_at")))
        default_columns = [
            field.name
            for field in table.fields
            if field.default is not None and field.name != "id"
        ]
        defaults_used = sum(
            (~is_field_present(name)).cast("int") for name in default_columns
        )
        results.append(
            df.select(
                "request_id",
                F.lit(table.name).alias("table_name"),
                *default_columns,
                defaults_used.alias("defaults_used"),
            )
        )
    return union_all(results, allow_missing=True).select(
        "request_id",
        "table_name",
        "active",
        "recurrence",
        "encounter_date",
        "created_at",
        "defaults_used",
    )


@job
def assign_uuid_keys(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each parseable patient request a deterministic UUID that is stable across retries and reruns."""
    submitted = select_readable_rows(
        parse_requests(read_table(spark, source, INSERT_REQUEST), PATIENT)
    )
    return submitted.select(
        "request_id", "identifier", generate_uuid(PATIENT, seed).alias("id")
    )


@job
def assign_serial_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign consecutive ids to parseable task requests in submission order, starting after the existing ids."""
    requests, tasks = read_tables(spark, source, INSERT_REQUEST, TASK)
    submitted = select_readable_rows(parse_requests(requests, TASK)).select(
        "request_id", "title", "start_date"
    )
    # Materialize first: a sort scans its input twice, and parsing is expensive.
    return with_row_number(
        materialize(submitted), ["request_id"], "id", get_next_serial_id(tasks)
    )
