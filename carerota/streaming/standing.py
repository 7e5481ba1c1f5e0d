"""Stateful lookups from a stream into large static tables, with cost proportional to the micro-batch size.

A stream-static join scans the static table in every micro-batch. Instead, the lookup tables are loaded into
the stream's keyed state once, and a row is re-emitted in each micro-batch that references its id.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerota.operators.combine import all_not_null, union_all
from carerota.sources import files
from carerota.sources.store import Store

_STATE_KEY_COLUMNS = ["_link", "_id"]


def recall(
    stream_df: DataFrame,
    lookup_tables: Mapping[str, DataFrame],
    store: Store,
    *aggregates: Column,
    missing: bool = False,
) -> DataFrame:
    """Stream the rows of ``lookup_tables`` that ``stream_df`` references.

    ``lookup_tables`` maps each foreign key column to the table whose ``id`` it references. ``aggregates`` over
    the stream are kept in the same state, per referenced id. The tables are snapshotted when the job starts;
    later runs load only the rows that changed. With ``missing``, the stream instead contains a row with just
    the ``id``, as a string, for each referenced id that is not in its table.
    """
    keyed_dfs = (
        df.select(*_build_state_key(fk, "id"), F.struct("*").alias(fk))
        for fk, df in lookup_tables.items()
    )
    lookup_df = union_all(keyed_dfs, allow_missing=True).select(
        *_STATE_KEY_COLUMNS, F.struct(*lookup_tables).alias("_fact")
    )
    lookup_stream_df = _stream_fact_snapshots(lookup_df, f"{store.root}/standing")
    references_df = stream_df.select(
        "*",
        F.inline(
            F.array(*(F.struct(*_build_state_key(fk, fk)) for fk in lookup_tables))
        ),
    )
    latest_row = F.max_by("_fact", "_edition").alias("_fact")
    is_referenced = F.bool_or(F.isnull("_edition")).alias("_mentioned")
    combined_df = lookup_stream_df.unionByName(
        references_df.filter(all_not_null("_id")), allowMissingColumns=True
    )
    result_df = (
        combined_df.groupBy(*_STATE_KEY_COLUMNS)
        .agg(latest_row, is_referenced, *aggregates)
        .filter("_mentioned")
        .drop("_mentioned")
    )
    if not missing:
        return result_df
    id_structs = (
        F.when(F.col("_link") == fk, F.struct(F.col("_id").alias("id"))).alias(fk)
        for fk in lookup_tables
    )
    return result_df.filter(F.isnull("_fact")).withColumn(
        "_fact", F.struct(*id_structs)
    )


def is_recalled() -> Column:
    """Return a predicate for rows emitted by ``recall``. Unlike a struct predicate, it is pushed down to Parquet."""
    return all_not_null("_link")


def select_recalled_rows(
    batch_df: DataFrame, foreign_key: str, *aggregates: str
) -> DataFrame:
    """Select the rows that ``recall`` emitted for one lookup table, along with the named aggregates."""
    return batch_df.filter(F.col(f"_fact.{foreign_key}").isNotNull()).select(
        f"_fact.{foreign_key}.*", *aggregates
    )


def _build_state_key(foreign_key: str, id_column: str) -> list[Column]:
    return [
        F.lit(foreign_key).alias("_link"),
        F.col(id_column).cast("string").alias("_id"),
    ]


def _stream_fact_snapshots(lookup_df: DataFrame, folder: str) -> DataFrame:
    """Stream numbered snapshots of the lookup rows, adding an incremental one if the input files have changed."""
    spark = lookup_df.sparkSession
    snapshots = files.list_names(spark, folder)
    snapshot_number = F.lit(len(snapshots)).alias("_edition")
    schema = lookup_df.select("*", snapshot_number).schema
    input_files_df = spark.read.format("binaryFile").load(lookup_df.inputFiles())
    fingerprint = f"_of_{input_files_df.agg(F.bit_xor(F.xxhash64('path', 'modificationTime', 'length'))).first()[0]}"
    if not (
        snapshots and files.exists(spark, f"{folder}/{snapshots[-1]}/{fingerprint}")
    ):
        if snapshots:
            # A deleted row is written as a tombstone (null _fact), which overrides its previous value.
            history_df = spark.read.schema(schema).parquet(f"{folder}/*")
            previous_df = history_df.groupBy(*_STATE_KEY_COLUMNS).agg(
                F.max_by("_fact", "_edition").alias("_held")
            )
            lookup_df = (
                lookup_df.join(previous_df, _STATE_KEY_COLUMNS, "full")
                .filter("NOT _fact <=> _held")
                .drop("_held")
            )
        lookup_df.select("*", snapshot_number).write.parquet(
            f"{folder}/{len(snapshots):08d}"
        )
        files.create_file(spark, f"{folder}/{len(snapshots):08d}/{fingerprint}", b"")
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", "36500d")
        .parquet(f"{folder}/*")
    )
