"""Visit recency and frequency per patient. Encounters of all statuses are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.functions.dates import calendar_span
from carerota.functions.numbers import rounded_ratio
from carerota.model import ENCOUNTER, PATIENT
from carerota.plans.encounters import profiles
from carerota.registry import job
from carerota.sources.tables import Source, read_table, read_tables


@job
def latest_encounter(spark: SparkSession, source: Source) -> DataFrame:
    """Return exactly one latest encounter per patient.

    An encounter with a null date ranks as the latest, and the lowest id breaks ties.
    """
    return profiles.get_latest_encounters(_load_visit_profiles(spark, source))


@job
def latest_encounter_ties(spark: SparkSession, source: Source) -> DataFrame:
    """Return all encounters at each patient's latest non-null timestamp."""
    encounters = read_table(spark, source, ENCOUNTER)
    return profiles.get_latest_encounters_with_ties(
        profiles.build_visit_profiles(encounters), encounters
    )


@job
def first_last_encounter(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's first and last encounter timestamps and the calendar span between them."""
    span = calendar_span(
        F.col("last_date").cast("date"), F.col("first_date").cast("date")
    )
    return _load_visit_profiles(spark, source).select(
        "patient_id",
        "first_date",
        F.col("last_date").alias("max_encounter_date"),
        *(span[part].alias(f"span_{part}") for part in ("years", "months", "days")),
    )


@job
def repeat_patient_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count encounters with a non-null practitioner, for patients with more than one."""
    return profiles.count_repeat_encounters(_load_visit_profiles(spark, source))


@job
def repeat_patients(spark: SparkSession, source: Source) -> DataFrame:
    """List the patients with multiple encounters that have a practitioner, even the same one."""
    return repeat_patient_counts(spark, source).select("patient_id")


@job
def multi_practitioner_patients(spark: SparkSession, source: Source) -> DataFrame:
    """List the patients who have seen at least two different practitioners."""
    return (
        _load_visit_profiles(spark, source)
        .filter("several_practitioners")
        .select("patient_id")
    )


@job
def avg_encounters_seen_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean number of encounters among patients with at least one."""
    return profiles.compute_average_encounters(_load_visit_profiles(spark, source))


@job
def avg_encounters_all_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean number of encounters per registered patient, including those with none.

    Any encounter with a non-null patient id counts, registered or not, so this needs two counts and no join.
    """
    encounters, patients = read_tables(spark, source, ENCOUNTER, PATIENT)
    average = rounded_ratio(F.count("patient_id"), patients.agg(F.count("*")).scalar())
    return encounters.agg(average.alias("avg_encounters_per_patient"))


def _load_visit_profiles(spark: SparkSession, source: Source) -> DataFrame:
    return profiles.build_visit_profiles(read_table(spark, source, ENCOUNTER))
