"""Streaming jobs that ingest observations and join them to their encounters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.model import ENCOUNTER, OBSERVATION
from carerota.operators.combine import all_not_null, skew_safe_join
from carerota.operators.rules import (
    LOADED,
    build_foreign_key_checks,
    with_validation_outcome,
)
from carerota.registry import job
from carerota.session import temporary_settings
from carerota.sources.scratch import materialized
from carerota.sources.store import QUARANTINE_TABLE, Store, Version
from carerota.sources.tables import Source, read_table, stream_table
from carerota.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    publish_batches,
)
from carerota.streaming.standing import is_recalled, recall, select_recalled_rows

# There are only a few outcomes, so each task keeps one file open per outcome instead of sorting its rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# Use a shuffled hash join when all partitions of one side are below this size, to avoid sorting a hot key's rows.
_SHUFFLED_HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}


@job
def stream_land_observations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest observations into a clean table exactly once, quarantining those that fail validation.

    A stateful lookup gives each micro-batch the referenced patient and encounter ids that do not exist, and the
    batch is validated against them in one pass. Returns the ``outcome`` of every observation processed so far.
    """

    def validate_and_write(batch_df: DataFrame, version: Version) -> None:
        # Materialize the missing ids separately so Spark knows their size and avoids a shuffle while they are few.
        with materialized(batch_df) as df, materialized(
            df.filter(is_recalled()).drop("reading")
        ) as missing_df:
            missing_ids_by_parent = {
                fk.parent: select_recalled_rows(missing_df, fk.name)
                for fk in OBSERVATION.foreign_keys
            }
            observations_df = df.filter(~is_recalled()).select("reading.*")
            fk_checks = build_foreign_key_checks(
                OBSERVATION, missing_ids_by_parent, missing=True
            )
            validated_df = with_validation_outcome(
                observations_df, OBSERVATION, fk_checks, identity=None
            )
            with temporary_settings(
                batch_df.sparkSession,
                _SHUFFLED_HASH_JOIN_SETTINGS | _CONCURRENT_WRITER_SETTINGS,
            ):
                version.added.route(OBSERVATION.name, validated_df, LOADED)

    store = Store(spark, target)
    stream_df = stream_table(spark, source, OBSERVATION, files_per_batch)
    parent_ids = {
        fk.name: read_table(spark, source, fk.parent).select("id")
        for fk in OBSERVATION.foreign_keys
    }
    deduplicated_df = deduplicate_stream(stream_df, ["id"]).select(
        F.struct("*").alias("reading")
    )
    combined_df = deduplicated_df.unionByName(
        recall(stream_df, parent_ids, store, missing=True), allowMissingColumns=True
    )
    publish_batches(combined_df, store, validate_and_write, poll_seconds)

    loaded_df = store.read(OBSERVATION.name).withColumn("outcome", F.lit(LOADED))
    quarantined_df = store.read(f"{QUARANTINE_TABLE}/{OBSERVATION.name}")
    return loaded_df.unionByName(quarantined_df).select(
        "id", "patient_id", "recorded_at", "outcome"
    )


@job
def stream_encounter_observations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Join observations to their encounter if recorded within ``hours`` after it, regardless of arrival order.

    A stream-stream join without a watermark would keep every observation in state indefinitely, with all
    of an encounter's observations in one task. Instead, the state holds one row per encounter, re-emitted
    in every micro-batch that references it. A single join per batch finds both the matches and the
    observations that arrive before their encounter, which are appended to ``early``. That table is read
    only when such an encounter arrives, and only from its first reference onward. Returns the matches so far.
    """
    observations_df = (
        stream_table(spark, source, OBSERVATION, files_per_batch)
        .filter(all_not_null("encounter_id", "recorded_at"))
        .select(
            F.col("id").alias("observation_id"),
            "patient_id",
            "type",
            "value",
            "recorded_at",
            "encounter_id",
        )
    )
    encounters_df = stream_table(spark, source, ENCOUNTER, files_per_batch).select(
        F.col("id").alias("encounter_id"),
        F.struct("practitioner_id", "encounter_date").alias("visit"),
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    batch_time = F.unix_micros(F.current_timestamp())
    has_encounter = all_not_null("visit")
    encounter_first_seen, observation_first_seen = (
        F.min(F.when(condition, F.col("seen_at")))
        for condition in (has_encounter, ~has_encounter)
    )
    referenced_encounters_df = (
        encounters_df.unionByName(
            observations_df.select("encounter_id"), allowMissingColumns=True
        )
        .withColumn("seen_at", batch_time)
        .groupBy("encounter_id")
        .agg(
            F.max("visit").alias("visit"),
            encounter_first_seen.alias("came"),
            observation_first_seen.alias("first_reading"),
        )
        .filter(all_not_null("visit", "first_reading"))
        .select(
            *encounters_df.columns,
            F.when(F.col("came") == batch_time, F.col("first_reading")).alias(
                "awaited_since"
            ),
        )
    )
    window_start = F.col("visit.encounter_date")
    in_window = F.col("recorded_at").between(
        window_start, F.timestamp_add("HOUR", F.lit(hours), window_start)
    )
    table_columns = {
        "match": [*observations_df.columns, "practitioner_id", "encounter_date"],
        "early": [*observations_df.columns, "seen_at"],
    }
    store = Store(spark, target)

    def join_to_encounters(batch_df: DataFrame, version: Version) -> None:
        with materialized(batch_df) as df:
            pending_df = df.filter(all_not_null("observation_id")).select(
                *observations_df.columns, "seen_at"
            )
            # Unlike the struct predicate, the id predicate is pushed down, so the scan skips the observation files.
            known_encounters_df = df.filter(
                F.isnull("observation_id") & has_encounter
            ).select(*encounters_df.columns)
            new_encounters_df = df.filter(all_not_null("awaited_since"))
            early_df = version.find("early")
            if early_df is not None and (
                min_seen_at := new_encounters_df.agg(F.min("awaited_since")).first()[0]
            ):
                recent_df = early_df.filter(F.col("seen_at") >= min_seen_at)
                pending_df = pending_df.union(
                    skew_safe_join(
                        recent_df,
                        new_encounters_df.select("encounter_id"),
                        "encounter_id",
                        "left_semi",
                    )
                )
            joined_df = skew_safe_join(
                pending_df, known_encounters_df, "encounter_id"
            ).filter(in_window | ~has_encounter)
            routed_df = joined_df.select(
                *pending_df.columns,
                "visit.*",
                F.when(has_encounter, "match").otherwise("early").alias("to"),
            )
            with temporary_settings(batch_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
                version.added.write_apart(routed_df, "to", table_columns)

    deduplicated_df = deduplicate_stream(
        observations_df, ["observation_id"]
    ).withColumn("seen_at", batch_time)
    combined_df = deduplicated_df.unionByName(
        referenced_encounters_df, allowMissingColumns=True
    )
    publish_batches(combined_df, store, join_to_encounters, poll_seconds)
    return store.read("match")
