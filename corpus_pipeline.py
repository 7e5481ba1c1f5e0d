"""Pipeline that turns raw documents into a weighted mix of token ids.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input columns and recompute ``n_chars`` if the text changes. Every stage accepts an empty
DataFrame; see the individual operators for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carerota.llm import bpe, language, mixing, near_duplicates, repeated_lines
from carerota.llm.corpus import read_documents
from carerota.llm.pieces import resolve_tokenizer_path
from carerota.llm.queries import BYTE_TOKENIZER, source_weight
from carerota.sources.scratch import materialize, release


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop texts with no letters or no majority language."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of runs of at least three lines or fifty words, and drop documents this empties."""
    return _recompute_n_chars(
        repeated_lines.remove_repeated_runs(docs, keep_emptied=False)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to 150% of the word count. Each document keeps its id and appears 0 to 2 times."""
    return _recompute_n_chars(
        mixing.plan_mix(docs, source_weight(), share=1.5, max_epochs=2).apply(docs)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ``ids`` and their count, ``n_tokens``."""
    encoded = bpe.encode_texts(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), keep=["doc_id", "lang", "source"]
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
