"""Aggregate observations by patient and by month. Redelivered observations are deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.functions.dates import month_start, latest_first_sort_key, year_month
from carerota.functions.text import leading_number
from carerota.model import ENCOUNTER, OBSERVATION
from carerota.operators.combine import all_not_null, skew_safe_join
from carerota.operators.skew import split_hot_partitions
from carerota.registry import job
from carerota.sources.tables import Source, read_table, read_tables


@job
def latest_observation_per_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest observation for each patient and type, breaking ties by lowest id.

    A single shuffle by patient handles both deduplication and finding the latest row. Rows in skewed
    partitions are instead shuffled on all columns, and a second shuffle merges their partial aggregates.
    """
    observations = (
        read_table(spark, source, OBSERVATION)
        .filter(all_not_null("patient_id", "type", "recorded_at"))
        .drop("encounter_id")
    )
    non_skewed, skewed = split_hot_partitions(observations, "patient_id")
    # ``count_distinct`` reuses the sort that finds the latest row, whereas ``distinct`` would add two hash tables.
    non_skewed_latest = _get_latest_per_type(
        non_skewed.repartition("patient_id"), F.count_distinct("reading")
    )
    return non_skewed_latest.union(
        _get_latest_per_type(skewed.distinct(), F.count("reading"))
    )


@job
def observation_monthly_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Parse numbers from free-text values and aggregate them by type, unit and month."""
    readings = (
        read_table(spark, source, OBSERVATION)
        .filter(all_not_null("type", "recorded_at"))
        .select(
            "id",
            "type",
            F.coalesce("unit", F.lit("")).alias("unit"),
            month_start(F.col("recorded_at")).alias("yearmonth"),
            leading_number(F.col("value")).alias("number"),
        )
        .distinct()
    )
    return (
        readings.groupBy("type", "unit", "yearmonth")
        .agg(
            F.count("*").alias("readings"),
            F.count("number").alias("numeric_readings"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.avg("number").alias("mean_value"),
        )
        .withColumn("yearmonth", year_month(F.col("yearmonth")))
    )


@job
def observation_patient_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Find observations whose patient differs from their encounter's patient, which no constraint prevents."""
    observations, encounters = read_tables(spark, source, OBSERVATION, ENCOUNTER)
    observation_patients = observations.select(
        F.col("id").alias("observation_id"),
        "encounter_id",
        F.col("patient_id").alias("observation_patient_id"),
    )
    encounter_patients = encounters.select(
        "id", F.col("patient_id").alias("encounter_patient_id")
    )
    joined = skew_safe_join(
        observation_patients.distinct(),
        encounter_patients,
        {"encounter_id": "id"},
        "inner",
    )
    return joined.filter(
        F.col("observation_patient_id") != F.col("encounter_patient_id")
    )


def _get_latest_per_type(observations: DataFrame, count_expr: Column) -> DataFrame:
    """Return the latest ``reading`` per patient and type, with ``count_expr`` aggregated over that column."""
    reading = F.struct(
        F.col("id").alias("observation_id"), "value", "unit", "recorded_at"
    )
    sort_key = F.struct(
        latest_first_sort_key(F.col("reading.recorded_at")), "reading.observation_id"
    )
    return (
        observations.withColumn("reading", reading)
        .groupBy("patient_id", "type")
        .agg(
            F.min_by("reading", sort_key).alias("latest"), count_expr.alias("readings")
        )
        .select("patient_id", "type", "latest.*", "readings")
    )
