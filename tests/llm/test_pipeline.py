"""Test each corpus pipeline stage in isolation on edge-case input, and the pipeline end to end."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    generate_text,
    make_df_with_colliding_columns,
    split_words,
)
from tests.support import collect_sorted_rows

CLEAN_DOC_IDS = set(range(30))
NULL, EMPTY, DIGITS, COPY, NEAR_COPY, QUOTING, LONG = range(100, 107)


def make_texts_by_id():
    random = Random(1)
    texts = {
        doc_id: "\n".join(
            generate_text(random, 60, lang_for_id(doc_id)) for _ in range(2)
        )
        for doc_id in sorted(CLEAN_DOC_IDS)
    }
    return texts | {
        NULL: None,
        EMPTY: "",
        DIGITS: "12 34 !",
        COPY: texts[1],
        NEAR_COPY: texts[2].replace("\n", " ka\n") + " ka",
        QUOTING: texts[3].split("\n")[0] + "\n" + generate_text(random, 40, "south"),
        LONG: generate_text(random, 40_000),
        None: generate_text(random, 20),
    }


def lang_for_id(doc_id):
    return None if doc_id is None else ("north", "south")[doc_id % 2]


TEXTS = make_texts_by_id()


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents with at least one null in every schema column and a duplicate of row 0."""
    rows = [
        (
            doc_id,
            text,
            lang_for_id(doc_id),
            f"s{doc_id % 3}" if doc_id else None,
            len(text) if text else None,
        )
        for doc_id, text in TEXTS.items()
    ]
    return make_df_with_colliding_columns(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)


def run_stage(spark, stage, docs):
    result_df = stage(spark, docs, "unused")
    assert result_df.dtypes == docs.dtypes
    return collect_sorted_rows(result_df, "doc_id", "text", "n_chars")


def test_language_identification_drops_only_texts_without_letters(spark, docs):
    rows = run_stage(spark, corpus_pipeline.identify_language, docs)
    assert [row[0] for row in rows] == [
        0,
        *sorted(CLEAN_DOC_IDS),
        COPY,
        NEAR_COPY,
        QUOTING,
        LONG,
        None,
    ]


def test_line_deduplication_drops_exact_duplicate_and_removes_quoted_line(spark, docs):
    rows = run_stage(spark, corpus_pipeline.delete_repeated_lines, docs)
    expected = {doc_id: text for doc_id, text in TEXTS.items() if doc_id != COPY} | {
        QUOTING: TEXTS[QUOTING].split("\n")[1]
    }
    assert {doc_id: text for doc_id, text, _ in rows} == expected
    assert all(n_chars == len(text) for _, text, n_chars in rows if text is not None)


def test_near_deduplication_keeps_one_document_per_group(spark, docs):
    rows = run_stage(spark, corpus_pipeline.drop_near_duplicates, docs)
    assert [row[:2] for row in rows] == [
        row for row in TEXTS.items() if row[0] not in (COPY, NEAR_COPY)
    ]


def test_mixing_upsamples_to_150_percent_of_input_words(spark, docs):
    rows = run_stage(spark, corpus_pipeline.mix_sources, docs)
    input_word_count = sum(
        len(split_words(text)) for text in [*TEXTS.values(), TEXTS[0]]
    )
    assert sum(len(split_words(text)) for _, text, _ in rows) == pytest.approx(
        1.5 * input_word_count, rel=0.005
    )
    assert all(n_chars == len(text) for _, text, n_chars in rows)


def test_encoding_keeps_every_row(spark, docs, byte_bpe):
    rows = collect_sorted_rows(
        corpus_pipeline.encode_tokens(spark, docs, "unused"), "doc_id", "ids"
    )
    assert rows == [(doc_id, byte_bpe.ids(TEXTS[doc_id])) for doc_id in [0, *TEXTS]]


def test_pipeline_end_to_end(spark, docs, byte_bpe, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, str(tmp_path)), "doc_id", "ids", "n_tokens"
    )
    doc_id_counts = Counter(doc_id for doc_id, _, _ in rows)
    assert (
        set(doc_id_counts) == CLEAN_DOC_IDS | {QUOTING, LONG, None}
        and max(doc_id_counts.values()) == 2
    )
    assert all(
        len(ids) == n_tokens and byte_bpe.tokenizer.decode(ids) in TEXTS[doc_id]
        for doc_id, ids, n_tokens in rows
    )


def test_pipeline_handles_empty_input(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
