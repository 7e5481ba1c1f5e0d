"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity of full shingle sets."""

import string
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carerota.llm import near_duplicates, queries
from carerota.llm.minhash import MinHash
from carerota.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_df_with_colliding_columns,
    make_texts_df,
    split_words,
)
from tests.support import collect_rows, collect_sorted_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text):
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_near_duplicates(rows):
    shingles = {doc_id: reference_shingles(text) for doc_id, text in rows}
    adjacency = defaultdict(set)
    for a, shingles_a in shingles.items():
        adjacency[a] = {
            b
            for b, shingles_b in shingles.items()
            if shingles_a
            and 4 * len(shingles_a & shingles_b) >= 3 * len(shingles_a | shingles_b)
        }
    component = {}
    for root in sorted(shingles):
        frontier = {root} - component.keys()
        while frontier:
            component[doc_id := frontier.pop()] = root
            frontier |= adjacency[doc_id] - component.keys()
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], doc_id == component[doc_id])
        for doc_id in sorted(shingles)
    ]


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_shingle_counts_are_exact_for_edge_case_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e f",
        "x " * 50,
        "A b\x0bc\x0cd e a B c d e",
        "ÉÉ a b c d éé a b c d",
    ]
    assert MinHash().sketch(pa.array(texts))[0].to_pylist() == [
        len(reference_shingles(text)) for text in texts
    ]
    assert MinHash().sketch(pa.array([None, " "], pa.string()))[0].to_pylist() == [0, 0]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_b_bit_minhash_estimate_corrects_for_collision_bias(spark, bits):
    minhash = MinHash(bits=bits)
    shifts = [0, 100, 350, 700]
    texts = [
        numbered_words(f"w{trial}_", shift, shift + 704)
        for trial in range(20)
        for shift in shifts
    ]
    signatures = minhash.sketch(pa.array(texts))[-1].to_pylist()
    assert len(signatures[0]) * 64 == minhash.minima * bits
    pairs = [
        (shifts[i % 4], signatures[i - i % 4], signature)
        for i, signature in enumerate(signatures)
    ]
    pairs_df = create_small_dataframe(
        spark, pairs, "shift int, a array<long>, b array<long>"
    )
    mean_estimates = dict(
        collect_rows(
            pairs_df.groupBy("shift").agg(
                F.avg(minhash.estimate(F.col("a"), F.col("b")))
            )
        )
    )
    assert mean_estimates == pytest.approx(
        {shift: (700 - shift) / (700 + shift) for shift in shifts}, abs=0.03
    )


def test_groups_match_brute_force_for_borderline_transitive_and_edge_cases(spark):
    long_text = generate_text(Random(1), 60_000)
    # Shifting 70 shingles by 10 gives a Jaccard similarity of exactly 0.75; shifting by 11 falls just below it.
    borderline_texts = [
        numbered_words(f"p{pair}_", shift, shift + 74)
        for pair in range(60)
        for shift in (0, 10 + pair % 2)
    ]
    chained_texts = [
        numbered_words("c", 9 * step, 9 * step + 74)
        for step in Random(2).sample(range(40), 40)
    ]
    short_texts = ["Two words", "two\tWORDS", "two words more", "words two"]
    texts = [
        *borderline_texts,
        *chained_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[9000:],
    ]
    assert collect_sorted_rows(
        near_duplicates.find_near_duplicate_groups(make_texts_df(spark, texts))
    ) == reference_near_duplicates(enumerate(texts))


@pytest.mark.usefixtures("as_if_large")
def test_finds_pairs_in_hot_buckets_that_do_not_match_first_member(spark, monkeypatch):
    """All texts share a long passage, so their LSH band keys collide with those of an earlier non-duplicate."""
    monkeypatch.setattr(near_duplicates, "_TILE", 40)
    random = Random(3)
    passage = numbered_words("p", 0, 100)
    dissimilar_texts = [
        f"{passage} {numbered_words(f'x{i}_', 0, random.randint(25, 45))}"
        for i in range(150)
    ]
    similar_texts = [
        f"{passage} {numbered_words(f'y{i}_', 0, random.randint(15, 18))}"
        for i in range(40)
    ]
    texts = [*dissimilar_texts, *similar_texts, *[similar_texts[0]] * 100]
    expected = reference_near_duplicates(enumerate(texts))
    assert 150 < sum(row[3] for row in expected) < 190
    assert (
        collect_sorted_rows(
            near_duplicates.find_near_duplicate_groups(make_texts_df(spark, texts))
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_pair_join_spreads_hot_key_across_partitions_without_losing_rows(spark):
    texts_df = spark.range(4001).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text"
    )
    joined_df = near_duplicates.join_pair_texts(
        spark.range(1, 4001).selectExpr("id div 4000 AS a", "id AS b"), texts_df
    )
    rows = collect_sorted_rows(
        joined_df.withColumn("task", F.spark_partition_id()),
        "b",
        "text",
        "other",
        "task",
    )
    assert [row[:3] for row in rows] == [
        (b, f"text {b // 4000}", f"text {b}") for b in range(1, 4001)
    ]
    assert max(Counter(row[3] for row in rows).values()) < 0.65 * len(rows)


def test_handles_null_and_duplicate_ids(spark):
    text_a = numbered_words("a", 0, 50)
    text_b = numbered_words("b", 0, 50)
    docs = make_df_with_colliding_columns(
        spark,
        [
            (1, text_a),
            (1, text_a),
            (2, text_a + " end"),
            (2, text_b),
            (3, text_b),
            (None, text_a),
            (4, None),
        ],
    )
    groups = collect_sorted_rows(
        near_duplicates.find_near_duplicate_groups(docs),
        "doc_id",
        "component_id",
        "kept",
    )
    assert groups == [
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
        (4, 4, True),
        (None, None, True),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == [(1, text_a), (4, None), (None, text_a)]


def test_handles_empty_input(spark):
    assert near_duplicates.find_near_duplicate_groups(
        make_texts_df(spark, [])
    ).isEmpty()


def test_groups_match_brute_force_on_sample_data(spark, data_dir):
    rows = collect_rows(
        pq.read_table(data_dir / "sf0.001" / "documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicate_components(spark, str(data_dir / "sf0.001"))
    ) == reference_near_duplicates(rows)
