"""Test line deduplication against a brute-force reference that tracks every run of lines."""

from random import Random

import pytest

from carerota.llm.corpus import ASCII_WHITESPACE
from carerota.llm.repeated_lines import remove_repeated_runs, find_repeated_runs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_df_with_colliding_columns,
    make_texts_df,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_line_dedup(texts, min_lines, min_words):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, deleted = (text or "").split("\n"), set()
        non_blank = [line_no for line_no, line in enumerate(lines) if split_words(line)]
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(
                    lines[line_no].strip(ASCII_WHITESPACE)
                    for line_no in non_blank[first : last + 1]
                )
                if run in seen and (
                    len(run) >= min_lines
                    or len(split_words(" ".join(run))) >= min_words
                ):
                    deleted |= set(range(non_blank[first], non_blank[last] + 1))
                seen.add(run)
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
        results.append((doc_id, text and deduplicated_text, len(deleted)))
    return results


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 50), (5, 12)])
def test_removes_only_later_occurrences_of_long_runs_under_skew(
    spark, min_lines, min_words
):
    random = Random(min_lines)
    base_lines = [
        generate_text(random, random.choice([1, 1, 2, 4, 9, 55])) for _ in range(25)
    ]
    lines = [*base_lines, *[base_lines[0]] * 12, "", " \t", f"  {base_lines[1]}\r"]
    texts = [
        "\n".join(random.choices(lines, k=random.randrange(25))) for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:5],
        *(text[len(text) // 3 :] + "\nnew" for text in texts[5:10]),
    ]
    deduplicated_df = remove_repeated_runs(
        make_texts_df(spark, texts), min_lines, min_words, counted_as="count"
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "count"
    ) == reference_line_dedup(texts, min_lines, min_words)


def test_detects_shared_passage_but_not_shared_heading(spark):
    passage = generate_text(Random(1), 51)
    docs = make_texts_df(
        spark, [f"Notes\nfirst\n{passage}", f"Notes\nsecond\n\n{passage}\nend"]
    )
    runs_df = find_repeated_runs(docs).selectExpr(
        "key.doc_id", "first_line", "last_line", "origin.key.doc_id AS origin"
    )
    assert collect_sorted_rows(runs_df) == [(1, 3, 3, 0)]


def test_deduplicates_within_single_long_document(spark):
    half = "\n".join(f"line {line_no}" for line_no in range(40_000))
    assert collect_sorted_rows(
        remove_repeated_runs(make_texts_df(spark, [f"{half}\n{half}"])), "text"
    ) == [(half,)]


def test_handles_null_ids_duplicate_ids_and_emptied_texts(spark):
    run = "a\nb\nc"
    docs = make_df_with_colliding_columns(
        spark,
        [
            (None, f"{run}\nd"),
            (1, run),
            (1, run),
            (2, f"{run}\n \n"),
            (3, None),
            (4, ""),
        ],
    )
    deduplicated_df = remove_repeated_runs(docs, keep_emptied=False)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, run),
        (1, run),
        (3, None),
        (4, ""),
        (None, "d"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_runs(make_texts_df(spark, [])).isEmpty()
