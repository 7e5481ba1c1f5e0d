"""Streaming jobs that maintain latest visits and cohort retention from incoming encounters."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from carerota.defaults import RETURN_WINDOW_MONTHS
from carerota.functions.dates import (
    to_epoch_micros,
    add_calendar_months,
    utc_clock,
    year_month,
)
from carerota.model import ENCOUNTER
from carerota.plans.encounters.cohorts import filter_dated_encounters
from carerota.plans.encounters.profiles import latest_visit_agg
from carerota.registry import job
from carerota.sources.store import Store, Version
from carerota.sources.tables import Source, stream_table
from carerota.streaming.runner import (
    FILES_PER_BATCH,
    upsert_streaming_aggregate,
    publish_batches,
)


@job
def stream_latest_encounter(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each patient's most recent dated encounter and encounter count."""
    latest_df = (
        filter_dated_encounters(stream_table(spark, source, ENCOUNTER, files_per_batch))
        .groupBy("patient_id")
        .agg(latest_visit_agg().alias("latest"), F.count("*").alias("encounters"))
        .select("patient_id", "latest.*", "encounters")
    )
    return upsert_streaming_aggregate(
        latest_df,
        Store(spark, target),
        "latest_encounter",
        ["patient_id"],
        poll_seconds,
    )


@job
def stream_cohort_retention(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    months: int = RETURN_WINDOW_MONTHS,
    patient_groups: int = 16_384,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each cohort's size and retention, reassigning patients when visits arrive late.

    Cohort and retention depend only on a patient's two earliest visit times, so only those are kept in
    state. When they change, the patient's old contribution is retracted and the new one is added. State is
    read and written in ``patient_groups`` hash buckets; aim for under a thousand patients per bucket.
    ``months`` and ``patient_groups`` must not change between runs on the same target.
    """
    if min(months, patient_groups) < 1:
        raise ValueError("months and patient_groups must be at least 1")
    first_visit, second_visit = (
        utc_clock(F.timestamp_micros(F.get("times", index))) for index in (0, 1)
    )

    def update_cohorts(changelog_df: DataFrame, version: Version) -> None:
        counts_df = changelog_df.select(
            year_month(first_visit).alias("yearmonth"),
            F.col("sign").alias("cohort_size"),
            F.when(
                second_visit <= add_calendar_months(first_visit, months), F.col("sign")
            )
            .otherwise(0)
            .alias("retained_patients"),
        )
        if (cohorts_df := version.find("cohort")) is not None:
            counts_df = counts_df.union(cohorts_df)
        totals = (
            F.sum(name).alias(name) for name in ("cohort_size", "retained_patients")
        )
        version.write(
            "cohort",
            counts_df.groupBy("yearmonth").agg(*totals).where("cohort_size > 0"),
        )

    store = Store(spark, target)
    encounters_df = filter_dated_encounters(
        stream_table(spark, source, ENCOUNTER, files_per_batch)
    )
    visits_df = encounters_df.select(
        "patient_id", to_epoch_micros(F.col("encounter_date")).alias("time")
    )
    publish_batches(
        _first_visits_changelog(visits_df, patient_groups),
        store,
        update_cohorts,
        poll_seconds,
    )
    return store.read("cohort")


def _first_visits_changelog(visits_df: DataFrame, num_buckets: int) -> DataFrame:
    """Emit a changelog of each patient's two earliest ``times``, with ``sign`` -1 for old values and 1 for new."""

    # These functions are nested so they are pickled by value and executors do not need this package installed.
    def keep_two_earliest(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pdf.drop_duplicates().sort_values("time").groupby("patient_id").head(2)
            for pdf in pdfs
        )

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_times, updated_times = dict(zip(*state.get)) if state.exists else {}, {}
        for pdf in pdfs:
            for patient_id, time in zip(pdf["patient_id"], pdf["time"]):
                times = updated_times.get(patient_id) or stored_times.get(
                    patient_id, []
                )
                if (earliest := sorted({*times, time})[:2]) != times:
                    updated_times[patient_id] = earliest
        if updated_times:
            retractions = [
                (stored_times[patient_id], -1)
                for patient_id in updated_times.keys() & stored_times.keys()
            ]
            stored_times |= updated_times
            state.update((list(stored_times), list(stored_times.values())))
            yield pd.DataFrame(
                [*retractions, *((times, 1) for times in updated_times.values())],
                columns=["times", "sign"],
            )

    bucketed_df = visits_df.mapInPandas(keep_two_earliest, visits_df.schema).withColumn(
        "group", F.pmod(F.xxhash64("patient_id"), num_buckets)
    )
    return bucketed_df.groupBy("group").applyInPandasWithState(
        update_state,
        outputStructType="times array<long>, sign long",
        stateStructType="patients array<string>, times array<array<long>>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
