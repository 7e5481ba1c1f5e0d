"""Helpers for vectorized text processing inside Spark tasks, using size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carerota.sources.shipping import ship_library

SLICE_BYTES = 1 << 20


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to ``text`` and return the ``keep`` columns plus the ``result_ddl`` columns for each row.

    A result column replaces any ``keep`` column with the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    keep_names = [
        f"`{name}`" for name in keep if name.lower() not in result_schema.names
    ]
    schema = StructType([*docs.select(*keep_names).schema, *result_schema])
    output_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            *passthrough_arrays, texts = batch.columns
            yield pa.RecordBatch.from_arrays(
                [*passthrough_arrays, *batch_fn(texts)], output_names
            )

    ship_library(docs.sparkSession)
    passthrough_cols = (
        F.col(name).alias(f"kept_{index}") for index, name in enumerate(keep_names)
    )
    return docs.select(*passthrough_cols, F.col("text").cast("string")).mapInArrow(
        process_batches, schema
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``slice_bytes`` of ``text``, not counting each slice's first row."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            )
            split_points = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
            for start, stop in pairwise([0, *split_points.tolist(), len(end_offsets)]):
                yield batch[start:stop]
                # Otherwise Arrow retains its peak memory for the worker's lifetime, on top of the executor heap.
                pa.default_memory_pool().release_unused()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lane_counts = (lengths + 7) // 8
    span_idx, lane_idx = expand_run_lengths(lane_counts)
    remaining_bytes = (lengths[span_idx] - 8 * lane_idx).astype(np.uint64)
    values = uint64_view[starts[span_idx] + 8 * lane_idx] << 8 * (
        8 - np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(
        splitmix64(splitmix64(values) + remaining_bytes),
        lengths_to_offsets(lane_counts)[:-1],
    )


def to_long_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an ``array<long>`` column from 64-bit values and list offsets."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.ravel().view(np.int64)
    )
