"""Generate synthetic clinical data at any scale, for demos and load tests.

Every value is a deterministic function of the seed and the row number. Foreign keys are derived from
a random parent row number, which ensures referential integrity without a join or a stored list of ids.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.defaults import DEFAULT_NOW, DEFAULT_SEED
from carerota.functions.dates import SECONDS_PER_DAY, timestamp_ntz_literal
from carerota.functions.draws import SeededRandom
from carerota.model import (
    CLINICAL_TABLES,
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    PATIENT,
    PRACTITIONER,
    Table,
)
from carerota.model.clinical import ENCOUNTER_STATUSES, PRESCRIPTION_STATUSES
from carerota.operators.combine import union_all
from carerota.operators.inserts import default_value
from carerota.operators.rules import LOADED, validate_rows
from carerota.registry import job
from carerota.session import run_concurrently
from carerota.sources.store import Store
from carerota.sources.tables import Source, read_table

# Values and inclusive ranges to sample from.
_GENDERS = ("Male", "Female", "Other")
_AGE_RANGE = (20, 80)
_ENCOUNTER_DAYS_BACK = 300
_OBSERVATION_TYPES = ("Blood Pressure", "Heart Rate", "Temperature")
_OBSERVATION_VALUE_RANGE = (90, 140)
_OBSERVATION_UNITS = ("mmHg", "bpm", "°C")
_MEDICATIONS = ("Aspirin", "Metformin", "Lisinopril", "Ibuprofen")
_DOSE_MG_RANGE = (5, 500)
_DOSE_FREQUENCIES = ("once daily", "twice daily")

# Placeholder values for the free-text columns.
_GIVEN_NAMES = (
    "Alva",
    "Bram",
    "Cleo",
    "Dov",
    "Edda",
    "Finn",
    "Gita",
    "Hugo",
    "Ines",
    "Joss",
    "Kaia",
    "Lev",
)
_FAMILY_NAMES = (
    "Ashgrove",
    "Birchall",
    "Coldwater",
    "Dunmere",
    "Elmsley",
    "Fernhill",
    "Greyford",
    "Holloway",
)
_STREETS = (
    "Mill Lane",
    "Orchard Row",
    "Quarry Road",
    "Station Walk",
    "Tanner Street",
    "Willow Close",
)
_TOWNS = ("Eastmere", "Northwick", "Southcombe", "Westholt")
_SPECIALTIES = (
    "Cardiology",
    "Dermatology",
    "General practice",
    "Neurology",
    "Paediatrics",
    "Psychiatry",
)
_REASONS = (
    "Annual check",
    "Back pain",
    "Cough",
    "Follow-up",
    "Headache",
    "Medicine review",
    "Vaccination",
)


def generate_synthetic_table(
    spark: SparkSession,
    table: Table,
    row_counts: Mapping[Table, int],
    seed: int,
    now: datetime,
) -> DataFrame:
    """Generate ``row_counts[table]`` rows for a clinical table, with a 1-based ``row_no``."""
    draws = SeededRandom(f"{seed}:{table.name}", F.col("row_no"))
    values = {"id": draws.uuid("id"), **_COLUMN_GENERATORS[table](draws, now)}
    for key in table.foreign_keys:
        if row_counts[table] and not row_counts[key.parent]:
            raise ValueError(f"{table.name} rows need at least one {key.parent.name}")
        parent_row_no = draws.integer(key.name, 1, max(row_counts[key.parent], 1))
        values[key.name] = SeededRandom(
            f"{seed}:{key.parent.name}", parent_row_no
        ).uuid("id")
    columns = (
        values.get(field.name, default_value(field, now)).alias(field.name)
        for field in table.fields
    )
    return (
        spark.range(1, row_counts[table] + 1).toDF("row_no").select("row_no", *columns)
    )


@job
def seed_clinical_tables(
    spark: SparkSession,
    source: Source | None = None,
    target: str | None = None,
    *,
    patients: int | None = None,
    practitioners: int | None = None,
    encounters: int | None = None,
    observations: int | None = None,
    medication_requests: int | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Publish the five clinical tables with reproducible synthetic rows that satisfy all constraints.

    ``patients`` defaults to the source's patient count; the other row counts default to fixed
    ratios of ``patients``. Returns every row as a JSON ``record``.
    """
    if patients is None:
        if source is None:
            raise ValueError("give a number of patients, or a source to take it from")
        patients = read_table(spark, source, PATIENT).count()
    requested_counts = (
        patients,
        practitioners,
        encounters,
        observations,
        medication_requests,
    )
    default_counts = (
        patients,
        (patients + 1) // 2,
        (3 * patients + 1) // 2,
        2 * patients,
        patients,
    )
    row_counts = {
        table: default if size is None else size
        for table, size, default in zip(
            CLINICAL_TABLES, requested_counts, default_counts
        )
    }
    generated = {
        table: generate_synthetic_table(spark, table, row_counts, seed, now)
        for table in CLINICAL_TABLES
    }

    with Store(spark, target).new_version() as version:

        def validate_and_write(table: Table) -> None:
            invalid_rows = validate_rows(generated[table], table, generated).filter(
                F.col("outcome") != LOADED
            )
            if count := invalid_rows.count():
                raise ValueError(
                    f"{count} invented rows break the rules of {table.name}"
                )
            version.write(table.name, generated[table].drop("row_no"))

        run_concurrently(spark, validate_and_write, CLINICAL_TABLES)

    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    return union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            "row_no",
            "id",
            F.to_json(F.struct(*table.columns), json_options).alias("record"),
        )
        for table, df in generated.items()
    )


def _generate_identity_columns(draws: SeededRandom) -> dict[str, Column]:
    given_name = draws.choice("given name", _GIVEN_NAMES)
    family_name = draws.choice("family name", _FAMILY_NAMES)
    return {
        "identifier": draws.uuid("identifier"),
        "name": F.concat_ws(" ", given_name, family_name),
        "telecom": F.concat(
            F.concat_ws(".", given_name, family_name, draws.key), F.lit("@example.org")
        ),
    }


def _generate_patient_columns(draws: SeededRandom, now: datetime) -> dict[str, Column]:
    min_age, max_age = _AGE_RANGE
    max_birth_date = F.add_months(F.lit(now.date()), -12 * min_age)
    min_birth_date_exclusive = F.add_months(F.lit(now.date()), -12 * (max_age + 1))
    offset_days = draws.integer(
        "birth", 0, F.datediff(max_birth_date, min_birth_date_exclusive) - 1
    )
    street = F.concat_ws(
        " ", draws.integer("house", 1, 200), draws.choice("street", _STREETS)
    )
    return {
        **_generate_identity_columns(draws),
        "gender": draws.choice("gender", _GENDERS),
        "birth_date": F.date_sub(max_birth_date, offset_days.cast("int")),
        "address": F.concat_ws(", ", street, draws.choice("town", _TOWNS)),
    }


def _generate_practitioner_columns(
    draws: SeededRandom, now: datetime
) -> dict[str, Column]:
    return {
        **_generate_identity_columns(draws),
        "specialty": draws.choice("specialty", _SPECIALTIES),
    }


def _generate_encounter_columns(
    draws: SeededRandom, now: datetime
) -> dict[str, Column]:
    offset_seconds = draws.integer("time", 1, _ENCOUNTER_DAYS_BACK * SECONDS_PER_DAY)
    return {
        "status": draws.choice("status", ENCOUNTER_STATUSES),
        "encounter_date": F.timestamp_add(
            "SECOND", -offset_seconds, timestamp_ntz_literal(now)
        ),
        "reason": draws.choice("reason", _REASONS),
    }


def _generate_observation_columns(
    draws: SeededRandom, now: datetime
) -> dict[str, Column]:
    return {
        "type": draws.choice("type", _OBSERVATION_TYPES),
        "value": draws.integer("value", *_OBSERVATION_VALUE_RANGE).cast("string"),
        "unit": draws.choice("unit", _OBSERVATION_UNITS),
    }


def _generate_medication_request_columns(
    draws: SeededRandom, now: datetime
) -> dict[str, Column]:
    dose = draws.integer("dose", *_DOSE_MG_RANGE)
    frequency = draws.choice("frequency", _DOSE_FREQUENCIES)
    return {
        "medication_name": draws.choice("medication", _MEDICATIONS),
        "dosage": F.concat(dose, F.lit("mg "), frequency),
        "status": draws.choice("status", PRESCRIPTION_STATUSES),
    }


_COLUMN_GENERATORS = {
    PATIENT: _generate_patient_columns,
    PRACTITIONER: _generate_practitioner_columns,
    ENCOUNTER: _generate_encounter_columns,
    OBSERVATION: _generate_observation_columns,
    MEDICATION_REQUEST: _generate_medication_request_columns,
}
