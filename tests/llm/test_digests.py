"""Test similarity digests against a naive per-window reference implementation and on edited texts."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from carerota.llm import digests
from carerota.llm.batches import get_utf8_buffers
from carerota.llm.digests import WINDOW_BYTES
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_df_with_colliding_columns,
)
from tests.support import collect_rows


def reference_features(data):
    """Return the offsets of windows that rank rarest in enough runs, scoring each from its own byte counts."""
    offsets = range(len(data) - WINDOW_BYTES + 1)
    scores = [
        sum(
            digests._COUNT_LOG_WEIGHTS[count]
            for count in Counter(data[offset : offset + WINDOW_BYTES]).values()
        )
        for offset in offsets
    ]
    runs = (
        offsets[max(start, 0) : start + WINDOW_BYTES]
        for start in range(1 - WINDOW_BYTES, len(offsets))
    )
    popularity = Counter(
        min(run, key=lambda offset: digests._PRECEDENCE_RANKS[scores[offset]])
        for run in runs
        if run
    )
    return sorted(
        offset
        for offset, count in popularity.items()
        if count >= digests._MIN_POPULARITY
    )


def likeness(left, right):
    return digests.compare_digests(
        *(digests.digest_texts(pa.array([text])) for text in (left, right))
    )[0].as_py()


@pytest.mark.parametrize("block_bytes", [50, 1 << 16])
def test_features_are_independent_of_block_size_and_adjacent_texts(
    monkeypatch, block_bytes
):
    monkeypatch.setattr(digests, "_BLOCK_BYTES", block_bytes)
    random = Random(1)
    texts = [
        *(
            generate_text(random, 300, "south")[:length]
            for length in (31, 32, 33, 5, 64, 1500)
        ),
        *EDGE_CASE_TEXTS,
    ]
    data, offsets = get_utf8_buffers(pa.array(texts))
    expected = [
        start + offset
        for start, text in zip(offsets, texts)
        for offset in reference_features((text or "").encode())
    ]
    assert digests._select_feature_offsets(data, offsets).tolist() == expected


def test_repetition_scores_map_to_window_entropy():
    data = np.frombuffer(generate_text(Random(2), 50).encode(), np.uint8)
    distributions = [
        np.unique(data[offset : offset + WINDOW_BYTES], return_counts=True)[1]
        / WINDOW_BYTES
        for offset in range(len(data) - WINDOW_BYTES + 1)
    ]
    entropies = digests._ENTROPIES[digests.compute_repetition_scores(data)]
    assert entropies == pytest.approx(
        [-(probs * np.log2(probs)).sum() for probs in distributions], abs=0.01
    )


@pytest.mark.parametrize("words", [200, 5000, 150_000])
def test_similarity_approximates_text_overlap(words):
    random = Random(words)
    text = generate_text(random, words)
    other_text = generate_text(random, words)
    for overlap in (0, 0.25, 0.5, 0.9):
        split_index = int(overlap * len(text))
        assert likeness(
            text, text[:split_index] + other_text[split_index:]
        ) == pytest.approx(overlap, abs=0.1)
    assert (
        likeness(text, f"A new opening. {text}")
        == likeness(f"A new opening. {text}", text)
        > 0.9
    )


def test_handles_null_empty_short_and_duplicate_texts(spark):
    identical_pairs = [(text, text) for text in EDGE_CASE_TEXTS] * 2
    pairs_df = make_df_with_colliding_columns(
        spark,
        [*identical_pairs, (None, ""), ("", "a"), ("a", "b")],
        "text string, other string",
    )
    left = digests.digest("text")
    right = digests.digest("other")
    rows = collect_rows(pairs_df.select(left, digests.digest_similarity(left, right)))
    assert [score for _, score in rows] == [*[1] * len(identical_pairs), 1, 0, 0]
    assert rows[:10] == rows[10:20] and [
        bool(digest) for digest, _ in rows[:10]
    ] == list(map(bool, EDGE_CASE_TEXTS))
    assert pairs_df.limit(0).select(digests.digest_similarity(left, right)).isEmpty()
    assert digests.compare_digests(
        pa.array([None, ""]), pa.array(["", ""])
    ).to_pylist() == [1, 1]
