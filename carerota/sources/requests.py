"""Parse JSON request payloads against the schema of their target table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerota.functions.payloads import (
    CORRUPT_RECORD_FIELD,
    is_json_object,
    parse_json_fields,
    cast_variant_strict,
)
from carerota.model import ENCOUNTER, PATIENT, TASK, Table

SUBMITTABLE_TABLES = (PATIENT, ENCOUNTER, TASK)
READABLE_COLUMN = "readable"


def filter_requests_for_table(requests: DataFrame, table: Table) -> DataFrame:
    """Return the ``request_id`` and ``payload`` of the requests for a table, including duplicates."""
    return requests.filter(F.col("table_name") == table.name).select(
        "request_id", "payload"
    )


def parse_payloads(requests: DataFrame, table: Table) -> DataFrame:
    """Parse each ``payload`` into the table's typed columns.

    Adds ``given``, the names of the columns present in the payload (including explicit nulls), and
    ``outcome``: ``malformed`` if the payload is not a single JSON object, ``bad_value`` if a field has
    the wrong type, and ``readable`` otherwise. Fields outside the table's schema are ignored.
    """
    payload = F.col("payload")
    raw = _with_columns_evaluated_once(
        requests,
        is_json_object(payload).alias("_object"),
        parse_json_fields(payload, table.columns).alias("_raw"),
    )
    typed_columns = (
        cast_variant_strict(F.col(f"_raw.{field.name}"), field.type).alias(field.name)
        for field in table.fields
    )
    type_mismatch_sql = " OR ".join(
        f"({name} IS NULL AND _raw.{name} IS NOT NULL AND NOT is_variant_null(_raw.{name}))"
        for name in table.columns
    )
    outcome = (
        F.when(~F.col("_object"), "malformed")
        .when(
            F.col(f"_raw.{CORRUPT_RECORD_FIELD}").isNotNull()
            | F.expr(type_mismatch_sql),
            "bad_value",
        )
        .otherwise(READABLE_COLUMN)
    )
    present_fields = F.array_compact(
        F.array(
            *(F.when(F.col(f"_raw.{name}").isNotNull(), name) for name in table.columns)
        )
    )
    return _with_columns_evaluated_once(raw, *typed_columns).select(
        *requests.columns,
        outcome.alias("outcome"),
        present_fields.alias("given"),
        *table.columns,
    )


def parse_requests(requests: DataFrame, table: Table) -> DataFrame:
    """Deduplicate the requests for a table and parse them with ``parse_payloads``."""
    return parse_payloads(filter_requests_for_table(requests, table).distinct(), table)


def as_parsed(rows: DataFrame, table: Table) -> DataFrame:
    """Convert rows with a ``request_id`` and a subset of a table's columns to the parsed request schema."""
    present_fields = [name for name in rows.columns if name != "request_id"]
    if unknown_columns := set(present_fields) - set(table.columns):
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    columns_by_name = {name: F.col(name) for name in present_fields}
    return rows.select(
        F.col("request_id").cast("bigint"),
        F.to_json(F.struct(*present_fields), {"ignoreNullFields": "false"}).alias(
            "payload"
        ),
        F.lit(READABLE_COLUMN).alias("outcome"),
        F.lit(present_fields).cast("array<string>").alias("given"),
        *(
            columns_by_name.get(field.name, F.lit(None))
            .cast(field.type)
            .alias(field.name)
            for field in table.fields
        ),
    )


def select_readable_rows(parsed_requests: DataFrame) -> DataFrame:
    """Return the ``request_id``, ``given`` and typed columns of the successfully parsed requests."""
    return parsed_requests.filter(F.col("outcome") == READABLE_COLUMN).drop(
        "payload", "outcome"
    )


def is_field_present(column: str) -> Column:
    """Return whether a parsed request contains the field, even if its value is null."""
    return F.array_contains("given", column)


def _with_columns_evaluated_once(rows: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive columns through a generator expression so that downstream filters do not re-evaluate them."""
    return rows.select("*", F.inline(F.array(F.struct(*columns))))
