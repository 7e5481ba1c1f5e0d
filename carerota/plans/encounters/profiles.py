"""Per-patient encounter aggregates and the queries derived from them.

Spark prunes unused aggregates, so a single query computes only the ones it needs. A run of
multiple queries computes the profiles once and reuses them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerota.functions.dates import latest_first_sort_key, year_month
from carerota.functions.numbers import rounded_ratio
from carerota.operators.combine import all_not_null, skew_safe_join


def latest_visit_agg() -> Column:
    """Return an aggregate for the latest encounter. Null dates rank as latest; the lowest id breaks ties."""
    visit = F.struct(F.col("id").alias("encounter_id"), "encounter_date", "status")
    return F.min_by(
        visit, F.struct(latest_first_sort_key(F.col("encounter_date")), "id")
    )


def build_visit_profiles(encounters: DataFrame) -> DataFrame:
    """Aggregate encounters of all statuses into one row per patient."""
    return (
        encounters.filter(all_not_null("patient_id"))
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("encounters"),
            F.count("practitioner_id").alias("with_practitioner"),
            (F.min("practitioner_id") < F.max("practitioner_id")).alias(
                "several_practitioners"
            ),
            F.min("encounter_date").alias("first_date"),
            F.max("encounter_date").alias("last_date"),
            latest_visit_agg().alias("latest"),
        )
    )


def get_latest_encounters(profiles: DataFrame) -> DataFrame:
    """Return exactly one latest encounter per patient."""
    return profiles.select("patient_id", "latest.encounter_date", "latest.status")


def get_latest_encounters_with_ties(
    profiles: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Return all encounters at each patient's latest non-null timestamp."""
    join_keys = {"patient_id": "patient_id", "encounter_date": "last_date"}
    return skew_safe_join(
        encounters.select("patient_id", "encounter_date", "status"),
        profiles,
        join_keys,
        "left_semi",
    )


def count_repeat_encounters(profiles: DataFrame) -> DataFrame:
    """Count encounters with a non-null practitioner, for patients with more than one."""
    return profiles.filter("with_practitioner > 1").selectExpr(
        "patient_id", "with_practitioner AS encounter_counts"
    )


def compute_average_encounters(profiles: DataFrame) -> DataFrame:
    """Compute the mean number of encounters among patients with at least one."""
    return profiles.agg(
        rounded_ratio(F.sum("encounters"), F.count("*")).alias(
            "avg_encounters_per_patient"
        )
    )


def count_long_span_patients(profiles: DataFrame, months: int) -> DataFrame:
    """Count the patients whose visit dates span more than ``months``, by month of first encounter."""
    return (
        profiles.filter(
            F.col("last_date").cast("date") > F.add_months("first_date", months)
        )
        .groupBy(year_month(F.col("first_date")).alias("yearmonth"))
        .count()
    )
