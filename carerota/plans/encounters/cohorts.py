"""Retention analysis for patient cohorts defined by first encounter.

Encounters with a null patient or date are ignored; all statuses are included. Window functions run over
a patient's distinct months or days, so partition size is bounded by the date range, not the visit count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carerota.defaults import RETURN_WINDOW_MONTHS
from carerota.functions.dates import (
    month_start,
    calendar_month_diff,
    add_calendar_months,
    year_month,
)
from carerota.model import ENCOUNTER
from carerota.operators.combine import all_not_null
from carerota.plans.encounters.profiles import (
    count_long_span_patients,
    build_visit_profiles,
)
from carerota.registry import job
from carerota.sources.tables import Source, read_table

_MIN_DAYS_PER_MONTH = 28


def filter_dated_encounters(encounters: DataFrame) -> DataFrame:
    """Return the encounters with a non-null patient and date."""
    return encounters.filter(all_not_null("patient_id", "encounter_date"))


def get_first_visits(encounters: DataFrame, months: int) -> DataFrame:
    """Return each patient's ``first_date`` and a ``return_date`` within ``months`` of it, or null if none.

    Uses one aggregation and no join. Dates are bucketed into blocks of 28 * ``months`` days, so any later
    visit in the first visit's block is within the return window, and the window never extends past the
    next two blocks. Only four candidate visits therefore need checking: the last in the first block,
    and the earliest for each value of the block number modulo 3.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    visit_time = F.col("encounter_date")
    block_days = _MIN_DAYS_PER_MONTH * months
    block = F.floor(F.unix_date(visit_time.cast("date")) / block_days).cast("int")
    block_start = F.date_from_unix_date(F.col("block") * block_days).cast(
        "timestamp_ntz"
    )
    # Reflecting each timestamp around its block's start makes the first block's last visit the minimum.
    last_in_first_block = F.min_by(visit_time, block_start - (visit_time - block_start))
    earliest_by_remainder = [
        F.min(F.when(F.pmod("block", F.lit(3)) == remainder, visit_time))
        for remainder in range(3)
    ]

    first_visit = F.min(visit_time)
    return_candidates = (
        F.when(
            (visit > first_visit) & (visit <= add_calendar_months(first_visit, months)),
            visit,
        )
        for visit in (last_in_first_block, *earliest_by_remainder)
    )
    bucketed_df = filter_dated_encounters(encounters).withColumn("block", block)
    return bucketed_df.groupBy("patient_id").agg(
        first_visit.alias("first_date"),
        F.least(*return_candidates).alias("return_date"),
    )


@job
def cohort_retention(
    spark: SparkSession, source: Source, *, months: int = RETURN_WINDOW_MONTHS
) -> DataFrame:
    """Count the patients who returned within ``months``, by month of first encounter."""
    return (
        get_first_visits(read_table(spark, source, ENCOUNTER), months)
        .filter(all_not_null("return_date"))
        .groupBy(year_month(F.col("first_date")).alias("yearmonth"))
        .agg(F.count("*").alias("retained_patients"))
        .orderBy("yearmonth")
    )


@job
def cohort_long_span(
    spark: SparkSession, source: Source, *, months: int = RETURN_WINDOW_MONTHS
) -> DataFrame:
    """Count the patients whose visit dates span more than ``months``, by month of first encounter."""
    return count_long_span_patients(
        build_visit_profiles(read_table(spark, source, ENCOUNTER)), months
    )


@job
def cohort_retention_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count the active patients in each first-encounter cohort by months since first encounter."""
    cohort_counts = (
        filter_dated_encounters(read_table(spark, source, ENCOUNTER))
        .select("patient_id", month_start(F.col("encounter_date")).alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("patient_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("patients"))
    )
    # Every patient is active in their first month, so a cohort's largest monthly count is its size.
    cohort_size = F.max("patients").over(Window.partitionBy("cohort"))
    return cohort_counts.select(
        year_month(F.col("cohort")).alias("yearmonth"),
        calendar_month_diff(F.col("month"), F.col("cohort")).alias("months_since"),
        "patients",
        cohort_size.alias("cohort_size"),
        (F.col("patients") / cohort_size).alias("share"),
    )


@job
def approx_return_gap_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median and 90th percentile of days until the second visit, by cohort year.

    The rank error is at most the number of patients divided by ``accuracy``.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    gaps = (
        filter_dated_encounters(read_table(spark, source, ENCOUNTER))
        .select("patient_id", F.col("encounter_date").cast("date").alias("day"))
        .distinct()
        .withColumn("place", F.row_number().over(patient_window))
        .filter(F.col("place") <= 2)
        .groupBy("patient_id")
        .agg(
            F.year(F.min("day")).alias("cohort_year"),
            F.datediff(F.max("day"), F.min("day")).alias("gap"),
        )
        .filter(F.col("gap") > 0)
    )
    quantiles = F.percentile_approx("gap", [0.5, 0.9], accuracy)
    return gaps.groupBy("cohort_year").agg(
        F.count("*").alias("patients"),
        quantiles[0].alias("median_days"),
        quantiles[1].alias("p90_days"),
    )
