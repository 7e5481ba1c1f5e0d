"""Run the standard clinical queries as a single job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carerota.defaults import RETURN_WINDOW_MONTHS, UNIDENTIFIED_PATIENT_ID
from carerota.model import ENCOUNTER, MEDICATION_REQUEST, PATIENT
from carerota.plans.encounters import cohorts, profiles, visits
from carerota.plans.patients import lookups
from carerota.plans.prescribing import medications, oversight
from carerota.registry import job
from carerota.session import run_concurrently
from carerota.sources.scratch import materialize
from carerota.sources.store import Store
from carerota.sources.tables import (
    Source,
    create_small_dataframe,
    snapshot_source,
    read_tables,
)


@job
def answer_clinical_questions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    patient_id: str = UNIDENTIFIED_PATIENT_ID
) -> DataFrame:
    """Run all standard clinical queries and publish the results in one version, one table per query.

    Half of the queries share one scan of the encounters. Returns the number of rows written per query.
    """
    queries = _build_queries(spark, snapshot_source(spark, source), patient_id)
    with Store(spark, target).new_version() as version:
        row_counts = run_concurrently(
            spark, lambda name: version.write(name, queries[name]()).count(), queries
        )
    return create_small_dataframe(
        spark, zip(queries, row_counts), "answer string, row_count bigint"
    )


def _build_queries(
    spark: SparkSession, source: Source, patient_id: str
) -> dict[str, Callable[[], DataFrame]]:
    patients, encounters, requests = read_tables(
        spark, source, PATIENT, ENCOUNTER, MEDICATION_REQUEST
    )
    visit_profiles = materialize(profiles.build_visit_profiles(encounters))
    return {
        "active_patients": lambda: lookups.active_patients(spark, source),
        "patient_encounters": lambda: lookups.patient_encounters(
            spark, source, patient_id=patient_id
        ),
        "patient_observations": lambda: lookups.patient_observations(
            spark, source, patient_id=patient_id
        ),
        "latest_encounter_ties": lambda: profiles.get_latest_encounters_with_ties(
            visit_profiles, encounters
        ),
        "latest_encounter": lambda: profiles.get_latest_encounters(visit_profiles),
        "repeat_patient_counts": lambda: profiles.count_repeat_encounters(
            visit_profiles
        ),
        "repeat_patients": lambda: profiles.count_repeat_encounters(
            visit_profiles
        ).select("patient_id"),
        "top_medications": lambda: medications.top_medications(spark, source),
        "non_prescribers": lambda: oversight.non_prescribers(spark, source),
        "avg_encounters_seen_patients": lambda: profiles.compute_average_encounters(
            visit_profiles
        ),
        "avg_encounters_all_patients": lambda: visits.avg_encounters_all_patients(
            spark, source
        ),
        "rx_without_encounter": lambda: oversight.find_prescribed_without_encounter(
            patients, requests, visit_profiles
        ),
        "cohort_long_span": lambda: profiles.count_long_span_patients(
            visit_profiles, RETURN_WINDOW_MONTHS
        ),
        "cohort_retention": lambda: cohorts.cohort_retention(spark, source),
    }
