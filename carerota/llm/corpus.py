"""Corpus table readers and shared helpers for word counts and document keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carerota.sources.tables import Source, read_table_by_name

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

_MAX_BROADCAST_KEYS = 1_000_000


def read_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table_by_name(spark, source, "documents")


def read_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``embeddings`` table: ``vec_id`` and the array column ``embedding``."""
    return read_table_by_name(spark, source, "embeddings")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"{NOT_SPACE}+"))


def document_key() -> Column:
    """Return a composite key that distinguishes documents with null or duplicate IDs. Sorts by ID, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def pack_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all input columns, avoiding name collisions with temporary columns."""
    # Make all key fields nullable, as in a stored table, so joins need no cast that would force another shuffle.
    ((_, nullable_type),) = docs.select(key).dtypes
    return docs.select(key.cast(nullable_type).alias("key"), F.struct("*").alias("row"))


def deduplicate_by_key(keyed_df: DataFrame) -> DataFrame:
    """Deterministically keep one row per ``key``. A subsequent join on ``key`` reuses the shuffle."""
    window = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    return (
        keyed_df.withColumn("copy", F.row_number().over(window))
        .filter("copy = 1")
        .drop("copy")
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count a materialized table of fixed-width keys and add a broadcast hint if it has at most a million rows.

    Broadcasting avoids shuffling the texts joined to it. Larger tables use a shuffle join.
    """
    return F.broadcast(keys_df) if keys_df.count() <= _MAX_BROADCAST_KEYS else keys_df
