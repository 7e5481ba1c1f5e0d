"""A compact, seekable store of token ids, compressed as byte or bit planes.

The token ids of all documents form one stream ordered by ``doc_id``. Each write task splits its partition
(*part*) into *chunks* with a fixed number of ids; only the last chunk of a part may be shorter. A chunk is
transposed into planes, each holding the same byte or bit of every id, least significant first,
and each plane is compressed as one zstandard frame. All-zero high-order planes are omitted.

Parquet is the container format, so that Spark handles file commits on any file system and across task retries:

``chunks/``  ``part``, ``chunk``, ``offset`` within the part, ``n_ids``, ``plane_bits``, ``planes``, and the
             ``documents`` that overlap the chunk, each with its own ``offset`` and ``n_tokens``
``index/``   one row per chunk: its ``start`` in the stream, its ``file`` and ``row``, and its ``doc_id`` range
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carerota.llm.batches import lengths_to_offsets, slice_text_batches
from carerota.llm.corpus import text_or_empty
from carerota.llm.pieces import (
    PIECE_SLICE_BYTES,
    load_tokenizer,
    read_tokenizer_definition,
)
from carerota.operators.ordering import with_prefix_sum
from carerota.sources.shipping import ship_library

_CHUNK_SCHEMA = """chunk int, offset long, n_ids int, plane_bits int, planes array<binary>,
    documents array<struct<doc_id: long, offset: long, n_tokens: long>>"""
_FRAGMENT_SCHEMA = "doc_id long, start long, n_tokens long, chunk int, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_ROW_GROUP_BYTES = 16 << 20
_PREFIX_CHARS = 64


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    chunk_size: int = 1 << 16,
    plane_bits: int = 8,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids to a folder with no existing store.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. A null or empty text is stored as just the
    end id, and a long text spans multiple chunks. Every row is stored: rows with the same id are ordered
    by text, and null ids sort last. The index is written last and marks the store as complete.
    """
    if plane_bits not in (1, 8) or chunk_size < 1:
        raise ValueError(
            "planes are 1 or 8 bits wide, and a chunk holds at least one id"
        )
    spark = docs.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    ship_library(spark)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_index, (ids, documents) in enumerate(
            _rechunk_tokens(_encode_batches(batches, definition, end_id), chunk_size)
        ):
            chunk = [
                chunk_index,
                chunk_index * chunk_size,
                len(ids),
                plane_bits,
                compress_planes(ids, plane_bits),
                documents,
            ]
            yield pa.record_batch([[value] for value in chunk], to_arrow_schema(schema))

    doc_id_order = F.asc_nulls_last("doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    # The text prefix preserves the sort order and lets a heavily skewed or null id span multiple partitions.
    partitioned = texts.repartitionByRange(
        doc_id_order, F.substring("text", 1, _PREFIX_CHARS)
    )
    chunks = partitioned.sortWithinPartitions(doc_id_order, "text").mapInArrow(
        encode_partition, schema
    )
    chunks.select(
        F.spark_partition_id().alias("part"),
        F.array_min("documents.doc_id").alias("first_doc_id"),
        F.array_max("documents.doc_id").alias("last_doc_id"),
        "*",
    ).write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        f"{folder}/chunks", compression="none"
    )

    location_cols = F.col("_metadata.file_name").alias("file"), F.col(
        "_metadata.row_index"
    ).alias("row")
    index_entries = (
        spark.read.parquet(f"{folder}/chunks")
        .select("*", *location_cols)
        .drop("plane_bits", "planes", "documents")
    )
    with_prefix_sum(index_entries, ["part", "chunk"], "n_ids", "start").write.parquet(
        f"{folder}/index"
    )


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read all documents, or only the chunks and documents in the inclusive ``doc_ids`` range.

    Returns ``doc_id``, the ``start`` offset in the stream, ``n_tokens``, and ``ids`` as little-endian unsigned
    32-bit integers. Chunks are decoded independently; only documents that span multiple chunks are shuffled.
    """
    index, chunks = (
        spark.read.parquet(f"{folder}/{name}") for name in ("index", "chunks")
    )
    if doc_ids:
        overlaps_range = (F.col("last_doc_id") >= doc_ids[0]) & (
            F.col("first_doc_id") <= doc_ids[1]
        )
        index, chunks = index.where(overlaps_range), chunks.where(overlaps_range)
    # One row per write task, so this is small enough to broadcast.
    part_offsets = index.groupBy("part").agg(
        F.min(F.col("start") - F.col("offset")).alias("part_start")
    )
    chunks, schema = chunks.join(F.broadcast(part_offsets), "part"), StructType.fromDDL(
        _FRAGMENT_SCHEMA
    )
    ship_library(spark)
    complete_docs, fragments = (
        chunks.mapInArrow(partial(_extract_fragments, schema, whole), schema)
        for whole in (True, False)
    )
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY chunk)").alias("ids")
    reassembled_docs = fragments.groupBy("doc_id", "start", "n_tokens").agg(
        concatenated_ids
    )
    documents = complete_docs.drop("chunk").unionByName(reassembled_docs)
    return documents.where(F.col("doc_id").between(*doc_ids)) if doc_ids else documents


def compress_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Transpose ids into as many planes as the largest id requires, and compress each plane."""
    planes = (
        ids.astype(_TOKEN_ID_DTYPE)
        .view(np.uint8)
        .reshape(-1, _TOKEN_ID_DTYPE.itemsize)
        .T
    )
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    num_planes = -(-int(ids.max(initial=1)).bit_length() // plane_bits)
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes[:num_planes]]


def decompress_planes(frames: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """Restore the ids compressed by ``compress_planes``. A corrupt frame fails checksum validation."""
    ids = np.zeros(n_ids, _TOKEN_ID_DTYPE)
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        ids |= (np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane).astype(
            _TOKEN_ID_DTYPE
        ) << plane_index * plane_bits
    return ids


def _encode_batches(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[tuple[np.ndarray, list]]:
    """Yield a partition's token ids in batches, each with the id, offset and length of its documents."""
    offset = 0
    for batch in slice_text_batches(batches, PIECE_SLICE_BYTES):
        _, encoder = load_tokenizer(definition)
        encoded = encoder.encode(batch["text"])
        ids = np.insert(
            encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE),
            encoded.offsets.to_numpy()[1:],
            end_id,
        )
        lengths = encoded.value_lengths().to_numpy() + 1
        yield ids, list(
            zip(
                batch["doc_id"].to_pylist(),
                (offset + lengths_to_offsets(lengths)).tolist(),
                lengths.tolist(),
            )
        )
        offset += len(ids)


def _rechunk_tokens(
    token_batches: Iterator[tuple[np.ndarray, list]], chunk_size: int
) -> Iterator[tuple[np.ndarray, list]]:
    """Regroup batches of token ids into fixed-size chunks, each with the documents that overlap it."""
    buffer, documents, chunk_end = np.empty(0, _TOKEN_ID_DTYPE), [], chunk_size
    for ids, batch_documents in token_batches:
        buffer, documents = np.concatenate([buffer, ids]), documents + batch_documents
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size], [
                (doc_id, offset, length)
                for doc_id, offset, length in documents
                if offset < chunk_end
            ]
            documents = [
                (doc_id, offset, length)
                for doc_id, offset, length in documents
                if offset + length > chunk_end
            ]
            buffer, chunk_end = buffer[chunk_size:], chunk_end + chunk_size
    if len(buffer):
        yield buffer, documents


def _extract_fragments(
    schema: StructType, whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's fully contained documents if ``whole``, otherwise its fragments of multi-chunk documents."""
    arrow_schema = to_arrow_schema(schema)
    for chunk in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        ids = decompress_planes(chunk["planes"], chunk["n_ids"], chunk["plane_bits"])
        rows = []
        for doc_id, offset, n_tokens in map(dict.values, chunk["documents"]):
            relative_offset = offset - chunk["offset"]
            fragment = ids[max(relative_offset, 0) : relative_offset + n_tokens]
            if (len(fragment) == n_tokens) == whole:
                rows.append(
                    (
                        doc_id,
                        chunk["part_start"] + offset,
                        n_tokens,
                        chunk["chunk"],
                        fragment.tobytes(),
                    )
                )
        if rows:
            yield pa.record_batch(list(zip(*rows)), arrow_schema)
