"""Streaming job that maintains the medication ranking from incoming prescriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.model import MEDICATION_REQUEST
from carerota.operators.combine import all_not_null
from carerota.plans.prescribing.medications import rank_top_medications
from carerota.registry import job
from carerota.sources.store import Store, Version
from carerota.sources.tables import Source, stream_table
from carerota.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    publish_batches,
)


@job
def stream_top_medications(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    k: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Publish the ``k`` most prescribed medications after each micro-batch, ignoring duplicate prescriptions.

    Counts only increase, so the new top ``k`` is computed from the previous top ``k`` and the medications
    whose counts just changed. As a result, ``k`` must not change between runs on the same target.
    """
    store = Store(spark, target)

    def update_ranking(counts_df: DataFrame, version: Version) -> None:
        if (ranking_df := version.find("ranking")) is not None:
            candidates_df = counts_df.unionByName(ranking_df.drop("position"))
            counts_df = candidates_df.groupBy("medication_name").agg(
                F.max("count").alias("count")
            )
        version.write("ranking", rank_top_medications(counts_df, k))

    dedup_keys = ["id", "medication_name"]
    prescriptions_df = (
        stream_table(spark, source, MEDICATION_REQUEST, files_per_batch)
        .filter(all_not_null(*dedup_keys))
        .select(*dedup_keys)
    )
    publish_batches(
        deduplicate_stream(prescriptions_df, dedup_keys)
        .groupBy("medication_name")
        .count(),
        store,
        update_ranking,
        poll_seconds,
    )
    return store.read("ranking")
