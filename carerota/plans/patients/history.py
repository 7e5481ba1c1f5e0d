"""Per-patient summaries and event timelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.model import ENCOUNTER, MEDICATION_REQUEST, OBSERVATION, PATIENT, Table
from carerota.operators.combine import all_not_null, union_all
from carerota.operators.ordering import with_position_and_lag
from carerota.operators.rules import drop_redelivered_rows
from carerota.registry import job
from carerota.sources.tables import Source, read_table_group, read_tables

_EVENT_TIME_COLUMNS = {
    ENCOUNTER: "encounter_date",
    OBSERVATION: "recorded_at",
    MEDICATION_REQUEST: "created_at",
}


@job
def patient_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each patient's encounters, observations and prescriptions in one row.

    Each table is aggregated to one row per patient before the joins.
    """
    patients, encounters, observations, requests = read_tables(
        spark, source, PATIENT, ENCOUNTER, OBSERVATION, MEDICATION_REQUEST
    )
    encounter_stats = encounters.groupBy("patient_id").agg(
        F.count("*").alias("encounters"),
        F.count_distinct("practitioner_id").alias("practitioners"),
        F.min("encounter_date").alias("first_encounter"),
        F.max("encounter_date").alias("last_encounter"),
    )
    observation_stats = observations.groupBy("patient_id").agg(
        F.count_distinct("id").alias("observations")
    )
    prescription_stats = requests.groupBy("patient_id").agg(
        F.count_distinct("id").alias("prescriptions"),
        F.count_distinct("medication_name").alias("medications"),
    )
    return (
        patients.select(F.col("id").alias("patient_id"), "active")
        .join(encounter_stats, "patient_id", "left")
        .join(observation_stats, "patient_id", "left")
        .join(prescription_stats, "patient_id", "left")
        .fillna(0)
    )


@job
def patient_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Combine each patient's encounters, observations and prescriptions into one numbered timeline."""
    events = union_all(
        _to_events(table, df)
        for table, df in read_table_group(
            spark, source, list(_EVENT_TIME_COLUMNS)
        ).items()
    )
    return with_position_and_lag(
        events, "patient_id", ["event_time", "kind", "event_id"], "event_time"
    ).select(
        "patient_id",
        "position",
        "kind",
        "event_id",
        "event_time",
        F.col("previous").alias("previous_time"),
    )


def _to_events(table: Table, df: DataFrame) -> DataFrame:
    events = df.select(
        "patient_id",
        F.col("id").alias("event_id"),
        F.col(_EVENT_TIME_COLUMNS[table]).alias("event_time"),
    )
    valid_events = events.filter(all_not_null("patient_id", "event_time"))
    return drop_redelivered_rows(valid_events, table).withColumn(
        "kind", F.lit(table.name)
    )
