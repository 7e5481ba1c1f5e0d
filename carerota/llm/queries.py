"""Queries that run each operator on a full source table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.llm import (
    bpe,
    digests,
    language,
    mixing,
    near_duplicates,
    neighbours,
    repeated_lines,
    sharding,
    token_counts,
    token_files,
)
from carerota.llm.corpus import read_documents, read_embeddings, text_or_empty
from carerota.llm.pieces import resolve_tokenizer_path
from carerota.operators.graphs import build_edges_by_shared_key
from carerota.sources.scratch import materialized, create_scratch_folder
from carerota.sources.tables import Source

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
ROW_OVERHEAD_BYTES = 8


def source_weight() -> Column:
    """Return each source's weight, cycling through ``SOURCE_WEIGHTS`` by ``source_number``."""
    return F.lit(list(SOURCE_WEIGHTS))[
        (F.col("source_number") % len(SOURCE_WEIGHTS)).cast("int")
    ]


def mix_sources(
    spark: SparkSession, source: Source, share: float = 1.5, max_epochs: int = 2
) -> DataFrame:
    """Mix the sources with cyclic weights of 5, 2 and 1, and report the words sampled from each document."""
    return mixing.plan_mix(
        read_documents(spark, source), source_weight(), share, max_epochs
    ).report()


def predict_languages(
    spark: SparkSession, source: Source, sample_size: int = 8000
) -> DataFrame:
    """Predict each document's language, training on a sample that excludes a deterministic 25% ``held_out`` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, source).withColumn(
        "held_out", F.coalesce(is_held_out, F.lit(False))
    )
    model = language.fit_language_model(docs.filter("NOT held_out"), sample_size)
    return language.identify_languages(docs, model, keep=["doc_id", "held_out"])


def nearest_embeddings(
    spark: SparkSession, source: Source, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Search all rows for the ``k`` nearest neighbours of each vector whose id is divisible by ``query_every``."""
    vectors = read_embeddings(spark, source)
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def near_duplicate_components(spark: SparkSession, source: Source) -> DataFrame:
    """Group documents with at least 75% similarity on five-word shingles, and keep the first of each group."""
    return near_duplicates.find_near_duplicate_groups(read_documents(spark, source))


def document_digests(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a similarity digest for each document, so that it can still be matched after edits."""
    return read_documents(spark, source).select(
        "doc_id", digests.digest("text").alias("digest")
    )


def shard_documents(spark: SparkSession, source: Source, shards: int = 24) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts where capacity allows."""
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = read_documents(spark, source).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    with materialized(doc_metadata) as nodes:
        sharded = sharding.assign_shards(
            nodes,
            build_edges_by_shared_key(nodes, "doc_id", ["text_hash", "text_crc32"]),
            shards,
        )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def texts_without_repeated_lines(
    spark: SparkSession, source: Source, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, and the number of deleted lines."""
    docs = read_documents(spark, source).select("doc_id", "text")
    return repeated_lines.remove_repeated_runs(
        docs, min_lines, min_words, counted_as="lines_deleted"
    )


def document_token_counts(
    spark: SparkSession,
    source: Source,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than ``limit`` tokens."""
    counts = token_counts.count_tokens(
        read_documents(spark, source),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def store_token_ids(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as compressed planes, then read them back and return each document's offset and checksum."""
    output_dir = target or create_scratch_folder(spark)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_tokens(
        read_documents(spark, source), output_dir, tokenizer_path, end_id
    )
    stored = token_files.read_tokens(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_round_trip(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 hashes of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.encode_texts(
        read_documents(spark, source), tokenizer_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
