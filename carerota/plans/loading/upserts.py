"""Upsert submitted patients into the patient table, keyed by record number (``identifier``)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.defaults import DEFAULT_NOW, DEFAULT_SEED
from carerota.functions.draws import SeededRandom
from carerota.model import INSERT_REQUEST, PATIENT
from carerota.operators.combine import all_not_null, skew_safe_join, with_match_flag
from carerota.operators.inserts import INSERTED, default_value
from carerota.registry import job
from carerota.sources.requests import READABLE_COLUMN, parse_requests, is_field_present
from carerota.sources.scratch import materialize
from carerota.sources.store import Store
from carerota.sources.tables import Source, read_tables

_UPDATABLE_COLUMNS = ("name", "gender", "birth_date", "address", "telecom", "active")


@job
def upsert_patients(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Upsert submitted patients by identifier and publish the result.

    Each column takes its value from the latest request that sets it, including to null. Requests that
    cannot be parsed or have no identifier are quarantined. Returns the patients with an ``action``
    (``inserted``, ``updated`` or ``kept``) and, for existing patients, their ``stored_id``.
    """
    requests, patients = read_tables(spark, source, INSERT_REQUEST, PATIENT)
    is_missing_identifier = (F.col("outcome") == READABLE_COLUMN) & F.col(
        "identifier"
    ).isNull()
    outcome = F.when(is_missing_identifier, "no_identifier").otherwise(F.col("outcome"))
    parsed = parse_requests(requests, PATIENT).withColumn("outcome", outcome)

    with Store(spark, target).new_version() as version:
        valid_requests = version.route(
            "patient_request", parsed, READABLE_COLUMN
        ).accepted
        changes = materialize(_compute_net_changes(valid_requests, patients))
        new_patients = _with_patient_defaults(
            changes.filter(~F.col("known")), now, seed
        )
        all_patients = skew_safe_join(patients, changes, "identifier").unionByName(
            new_patients
        )
        merged = all_patients.withColumns(
            {name: _merged_value(name) for name in _UPDATABLE_COLUMNS}
        )
        written = version.write(PATIENT.name, merged.select(*PATIENT.columns))

    action = (
        F.when(F.col("known"), "updated")
        .when(~F.col("known"), INSERTED)
        .otherwise("kept")
    )
    return skew_safe_join(
        written, changes.select("identifier", "known"), "identifier"
    ).select(
        *PATIENT.columns,
        F.when(action != INSERTED, F.col("id")).alias("stored_id"),
        action.alias("action"),
    )


def _compute_net_changes(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the latest value of each updatable column per identifier, flagging existing patients as ``known``.

    Values are wrapped in a struct to distinguish an explicit null from an omitted field.
    """
    latest_values = (
        F.max_by(
            F.struct(name), F.when(is_field_present(name), F.col("request_id"))
        ).alias(f"new_{name}")
        for name in _UPDATABLE_COLUMNS
    )
    changes = requests.groupBy("identifier").agg(*latest_values)
    return with_match_flag(
        changes,
        patients.select("identifier").distinct(),
        {"identifier": "identifier"},
        "known",
    )


def _with_patient_defaults(changes: DataFrame, now: datetime, seed: int) -> DataFrame:
    defaults = {
        field.name: default_value(field, now)
        for field in PATIENT.fields
        if field.name != "identifier"
    }
    return changes.withColumns(
        {
            **defaults,
            "id": SeededRandom(seed, F.col("identifier")).uuid("merged patient"),
        }
    )


def _merged_value(name: str) -> Column:
    return F.when(all_not_null(f"new_{name}"), F.col(f"new_{name}.{name}")).otherwise(
        F.col(name)
    )
