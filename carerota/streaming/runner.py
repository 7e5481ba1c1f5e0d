"""Helpers for publishing micro-batches exactly once and deduplicating redelivered rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carerota.session import SHUFFLE_PARTITIONS, shuffle_partitions, temporary_settings
from carerota.sources import files
from carerota.sources.store import Store, Version
from carerota.sources.tables import create_small_dataframe

FILES_PER_BATCH = 10_000

BatchWriter = Callable[[DataFrame, Version], object]

# State grows with the number of distinct keys, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, however far apart duplicates arrive. Only the keys are kept in state.

    Spark's streaming ``dropDuplicates`` shuffles every duplicate to the task that owns the key, so
    each Arrow batch is first deduplicated locally, before the shuffle.
    """

    # Nested so it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    write_batch: BatchWriter,
    poll_seconds: int | None,
) -> None:
    """Run a stream, calling ``write_batch`` to write micro-batch n as version n + 1 of the store.

    Versions are published atomically, and a batch that Spark replays after a restart is skipped if
    its version already exists. The stream runs in update mode, so aggregations emit only changed rows.
    """
    spark, latest = store.spark, store.current()
    if latest and latest.number > 0 and not files.exists(spark, store.checkpoint):
        raise FileNotFoundError(
            f"{store.root} holds versions but not the checkpoint that they belong to"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal latest
        if latest and batch_id < latest.number:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        # Stateful streams disable adaptive query execution, but joins within a batch need it to handle skew.
        with temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            with store.version_after(latest, batch_id + 1) as version:
                write_batch(batch_df, version)
        latest = version

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    default_settings = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS: str(shuffle_partitions(spark)),
    }
    missing_settings = {
        key: value
        for key, value in default_settings.items()
        if spark.conf.get(key, None) is None
    }
    with temporary_settings(spark, missing_settings):
        query = writer.start(checkpointLocation=store.checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if latest is None:
        # No files have arrived yet. Publish an empty batch so that readers get the table schemas.
        with store.version_after(latest, 0) as version:
            write_batch(create_small_dataframe(spark, [], stream_df.schema), version)


def upsert_streaming_aggregate(
    aggregated_df: DataFrame,
    store: Store,
    name: str,
    keys: Sequence[str],
    poll_seconds: int | None,
) -> DataFrame:
    """Run a streaming aggregation, upserting its changed rows into a table, and return that table."""
    publish_batches(
        aggregated_df,
        store,
        lambda batch_df, version: version.upsert(name, batch_df, keys),
        poll_seconds,
    )
    return store.read(name)
