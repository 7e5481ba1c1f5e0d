"""Daily and monthly encounter activity metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.functions.dates import month_start, year_month
from carerota.model import ENCOUNTER
from carerota.model.clinical import ENCOUNTER_STATUSES
from carerota.operators.combine import all_not_null
from carerota.plans.encounters.cohorts import filter_dated_encounters
from carerota.registry import job
from carerota.sources.scratch import materialize
from carerota.sources.tables import Source, read_table

_TRAILING_DAYS = 7


@job
def daily_encounter_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Count encounters by day and status, including days with none, with a rolling 7-day total."""
    statuses = {status.replace("-", "_"): status for status in ENCOUNTER_STATUSES}
    encounters = (
        read_table(spark, source, ENCOUNTER)
        .filter(all_not_null("encounter_date"))
        .select(F.col("encounter_date").cast("date").alias("day"), "status")
    )
    status_counts = (
        F.count_if(F.col("status") == status).alias(name)
        for name, status in statuses.items()
    )
    daily_counts = materialize(
        encounters.groupBy("day").agg(F.count("*").alias("encounters"), *status_counts)
    )
    # Explode each day onto itself and the next six days to compute the rolling total without a sort.
    is_same_day = F.col("age") == 0
    totals = (
        daily_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(_TRAILING_DAYS - 1)))
        )
        .groupBy(F.date_add("day", F.col("age")).alias("day"))
        .agg(
            *(
                F.sum(F.when(is_same_day, F.col(name))).alias(name)
                for name in ("encounters", *statuses)
            ),
            F.sum(
                F.when(is_same_day, F.col("encounters") - sum(map(F.col, statuses)))
            ).alias("other"),
            F.sum("encounters").alias("last_7_days"),
        )
    )
    calendar = daily_counts.agg(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")
    )
    return calendar.join(totals, "day", "left").fillna(0)


@job
def approx_monthly_patients(
    spark: SparkSession, source: Source, *, precision: int = 15
) -> DataFrame:
    """Estimate the number of distinct patients seen per month, per year and overall.

    A single scan builds one HyperLogLog sketch of 2^``precision`` buckets per month, and these are
    merged for the longer periods. The standard error is 0.6% at the default precision.
    """
    monthly_sketches = (
        filter_dated_encounters(read_table(spark, source, ENCOUNTER))
        .groupBy(month_start(F.col("encounter_date")).alias("month"))
        .agg(
            F.count("*").alias("encounters"),
            F.hll_sketch_agg(F.xxhash64("patient_id"), precision).alias("seen"),
        )
    )
    periods = F.array(
        year_month(F.col("month")), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("encounters").alias("encounters"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("patients"),
        )
    )
