"""Lookups for active patients and for a single patient's records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.defaults import UNIDENTIFIED_PATIENT_ID
from carerota.model import ENCOUNTER, OBSERVATION, PATIENT
from carerota.operators.ordering import rank_rows
from carerota.registry import job
from carerota.sources.tables import Source, read_table


@job
def active_patients(spark: SparkSession, source: Source) -> DataFrame:
    """List the patients whose ``active`` flag is true."""
    return read_table(spark, source, PATIENT).filter("active")


@job
def patient_encounters(
    spark: SparkSession, source: Source, *, patient_id: str = UNIDENTIFIED_PATIENT_ID
) -> DataFrame:
    """List one patient's encounters by date ascending, nulls last."""
    encounters = read_table(spark, source, ENCOUNTER).filter(
        F.col("patient_id") == patient_id
    )
    return rank_rows(
        encounters.select("id", "patient_id", "status", "encounter_date"),
        "encounter_date",
    )


@job
def patient_observations(
    spark: SparkSession, source: Source, *, patient_id: str = UNIDENTIFIED_PATIENT_ID
) -> DataFrame:
    """List one patient's deduplicated observations by value descending.

    Values are free text and sort lexicographically, so ``99`` comes before ``140``.
    """
    observations = read_table(spark, source, OBSERVATION).filter(
        F.col("patient_id") == patient_id
    )
    return rank_rows(
        observations.drop("encounter_id").distinct(), "value", descending=True
    )
