"""Prescribing oversight: practitioner activity and prescriptions without a matching encounter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.model import ENCOUNTER, MEDICATION_REQUEST, PATIENT, PRACTITIONER
from carerota.operators.combine import all_not_null
from carerota.operators.ordering import with_position_and_lag
from carerota.registry import job
from carerota.sources.tables import Source, read_tables


def find_prescribed_without_encounter(
    patients: DataFrame, requests: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Return the ids of patients who appear in ``requests`` but not in ``encounters``."""
    return (
        patients.select("id")
        .join(_distinct_ids(requests, "patient_id"), "id", "left_semi")
        .join(_distinct_ids(encounters, "patient_id"), "id", "left_anti")
    )


@job
def non_prescribers(spark: SparkSession, source: Source) -> DataFrame:
    """List the practitioners who have never prescribed a medication."""
    practitioners, requests = read_tables(
        spark, source, PRACTITIONER, MEDICATION_REQUEST
    )
    return practitioners.select("id").join(
        _distinct_ids(requests, "practitioner_id"), "id", "left_anti"
    )


@job
def rx_without_encounter(spark: SparkSession, source: Source) -> DataFrame:
    """List the patients who have a prescription but have never had an encounter."""
    patients, encounters, requests = read_tables(
        spark, source, PATIENT, ENCOUNTER, MEDICATION_REQUEST
    )
    return find_prescribed_without_encounter(patients, requests, encounters)


@job
def practitioner_caseload(spark: SparkSession, source: Source) -> DataFrame:
    """Count each practitioner's encounters, prescriptions and patients, including those prescribed for but not seen."""
    practitioners, encounters, requests = read_tables(
        spark, source, PRACTITIONER, ENCOUNTER, MEDICATION_REQUEST
    )
    group_keys = ["practitioner_id", "patient_id"]
    contacts = (
        encounters.select(*group_keys, F.lit(True).alias("is_visit"))
        .unionByName(requests.select(*group_keys, F.lit(False).alias("is_visit")))
        .groupBy(*group_keys)
        .agg(
            F.count_if("is_visit").alias("visits"),
            F.bool_or(~F.col("is_visit")).alias("prescribed"),
        )
    )
    has_encounter = F.col("patient_id").isNotNull() & (F.col("visits") > 0)
    has_prescription = F.col("patient_id").isNotNull() & F.col("prescribed")
    caseloads = contacts.groupBy("practitioner_id").agg(
        F.sum("visits").alias("encounters"),
        F.count_if(has_encounter).alias("patients_seen"),
        F.count_if(has_prescription).alias("patients_prescribed"),
        F.count_if(has_prescription & ~has_encounter).alias("prescribed_unseen"),
    )
    prescription_counts = requests.groupBy("practitioner_id").agg(
        F.count_distinct("id").alias("prescriptions")
    )
    count_cols = [
        "encounters",
        "patients_seen",
        "prescriptions",
        "patients_prescribed",
        "prescribed_unseen",
    ]
    return (
        practitioners.withColumnRenamed("id", "practitioner_id")
        .join(caseloads, "practitioner_id", "left")
        .join(prescription_counts, "practitioner_id", "left")
        .select("practitioner_id", "specialty", *count_cols)
        .fillna(0)
    )


@job
def prescription_prior_encounter(spark: SparkSession, source: Source) -> DataFrame:
    """Link each prescription to the patient's latest encounter at or before it, if there is one.

    This as-of join unions both tables into one timeline per patient and forward-fills the latest
    visit. The cost grows with the sum of a patient's row counts rather than their product.
    """
    requests, encounters = read_tables(spark, source, MEDICATION_REQUEST, ENCOUNTER)
    prescriptions = requests.select(
        "patient_id", F.col("created_at").alias("time"), "id"
    ).distinct()
    visits = encounters.filter(all_not_null("patient_id", "encounter_date")).select(
        "patient_id",
        F.col("encounter_date").alias("time"),
        F.struct("id", "encounter_date").alias("visit"),
    )
    timeline = prescriptions.unionByName(visits, allowMissingColumns=True)
    # On timestamp ties, visits sort before prescriptions and by descending id, so the lowest id is matched.
    order_by = ["time", F.desc_nulls_last("visit"), "id"]
    return (
        with_position_and_lag(timeline, "patient_id", order_by, "visit")
        .filter(F.col("visit").isNull())
        .select(
            F.col("id").alias("request_id"),
            "patient_id",
            F.col("time").alias("created_at"),
            F.col("previous.id").alias("encounter_id"),
            "previous.encounter_date",
            F.datediff("time", "previous.encounter_date").alias("days_since"),
        )
    )


def _distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct ids in ``column``, so that a hot key is shuffled only once per task."""
    return df.select(F.col(column).alias("id")).distinct()
