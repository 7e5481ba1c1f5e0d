"""Medication frequency and dosage statistics. Medication names are matched exactly."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carerota.functions.text import daily_milligrams
from carerota.model import MEDICATION_REQUEST, PRACTITIONER
from carerota.operators.combine import all_not_null, skew_safe_join
from carerota.operators.ordering import top_k_rows
from carerota.registry import job
from carerota.sources.tables import Source, read_table, read_tables


def rank_top_medications(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``count``, breaking ties by ``medication_name``."""
    return top_k_rows(counts, [-F.col("count"), "medication_name"], k)


@job
def top_medications(spark: SparkSession, source: Source, *, k: int = 3) -> DataFrame:
    """Find the ``k`` most prescribed medications. Duplicate prescription records count once."""
    requests = read_table(spark, source, MEDICATION_REQUEST).filter(
        all_not_null("medication_name")
    )
    return rank_top_medications(
        requests.groupBy("medication_name").agg(F.count_distinct("id").alias("count")),
        k,
    )


@job
def top_medications_by_specialty(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """Find the ``k`` most prescribed medications within each practitioner specialty."""
    requests, practitioners = read_tables(
        spark, source, MEDICATION_REQUEST, PRACTITIONER
    )
    prescriptions = requests.select(
        "id", "practitioner_id", "medication_name"
    ).distinct()
    # Spark also applies the limit before this window's shuffle, so each task writes at most k rows per specialty.
    rank_window = Window.partitionBy("specialty").orderBy(
        F.desc("prescriptions"), "medication_name"
    )
    return (
        skew_safe_join(
            prescriptions,
            practitioners.select("id", "specialty"),
            {"practitioner_id": "id"},
            "inner",
        )
        .filter(all_not_null("specialty", "medication_name"))
        .groupBy("specialty", "medication_name")
        .agg(F.count_distinct("id").alias("prescriptions"))
        .select(
            "specialty",
            F.row_number().over(rank_window).alias("position"),
            "medication_name",
            "prescriptions",
        )
        .filter(F.col("position") <= k)
    )


@job
def approx_frequent_medications(
    spark: SparkSession, source: Source, *, share: float = 0.01
) -> DataFrame:
    """Find the medications that appear in at least ``share`` of the input rows, with estimated counts.

    A single scan builds a fixed-size frequent-items sketch whose frequency error is below
    ``share / 10``. A reporting threshold of ``0.75 * share`` therefore gives no false negatives, and
    no false positives with a true frequency below ``share / 2``.
    """
    threshold = 0.75 * share
    sketch_expr = f"approx_top_k(medication_name, {math.ceil(2 / share)}, {math.ceil(40 / share)})"
    return (
        read_table(spark, source, MEDICATION_REQUEST)
        .filter(all_not_null("medication_name"))
        .agg(F.expr(sketch_expr).alias("frequent"), F.count("*").alias("total_rows"))
        .select(
            F.inline("frequent").alias("medication_name", "estimated_count"),
            "total_rows",
        )
        .filter(F.col("estimated_count") >= threshold * F.col("total_rows"))
    )


@job
def medication_daily_dose(spark: SparkSession, source: Source) -> DataFrame:
    """Parse dosage text into milligrams per day and summarize the doses of each medication."""
    return (
        read_table(spark, source, MEDICATION_REQUEST)
        .filter(all_not_null("medication_name"))
        .select("id", "medication_name", "dosage")
        .distinct()
        .withColumn("daily_mg", daily_milligrams(F.col("dosage")))
        .groupBy("medication_name")
        .agg(
            F.count("*").alias("prescriptions"),
            F.count("daily_mg").alias("readable"),
            F.avg("daily_mg").alias("mean_daily_mg"),
            F.max("daily_mg").alias("max_daily_mg"),
        )
    )
