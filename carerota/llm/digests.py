"""Similarity digests from improbable features (Roussev, "Data fingerprinting with similarity digests", 2010).

Each 32-byte window is ranked by how rare its entropy is in prose. The rarest window in every run of 32
gains a popularity point, and windows that reach the popularity threshold become *features*. Selection
depends only on nearby bytes, so a passage has the same features regardless of its position. Features
are inserted in order into a sequence of small Bloom filters. The digest is that sequence encoded as
base64, about a tenth of the size of a long text.
"""

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carerota.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    get_utf8_buffers,
    hash_spans,
    expand_run_lengths,
    slice_text_batches,
)
from carerota.sources.shipping import ship_library

WINDOW_BYTES = 32

_MIN_POPULARITY = 8
_FILTER_BITS = 2048
_BITS_PER_FEATURE = 5
_FEATURES_PER_FILTER = 160
_NOISE_DEVIATIONS = 4
_BLOCK_BYTES = 1 << 16

# Window entropy in bits per byte: the most common value in prose, and the cutoff for padding or separator lines.
_COMMON_ENTROPY, _WEAK_ENTROPY = 3.7, 1.0

# A window's repetition score is the sum of c log c over its byte counts. Fixed point keeps the rolling sum exact.
_FIXED_POINT_SCALE = 64
_BYTE_COUNTS = np.arange(WINDOW_BYTES + 1)
_COUNT_LOG_WEIGHTS = np.rint(
    _FIXED_POINT_SCALE * _BYTE_COUNTS * np.log2(np.maximum(_BYTE_COUNTS, 1))
).astype(np.int32)
_ENTROPIES = np.log2(WINDOW_BYTES) - np.arange(_COUNT_LOG_WEIGHTS[-1] + 1) / (
    _FIXED_POINT_SCALE * WINDOW_BYTES
)
_RARITY_SCORES = np.where(
    _ENTROPIES < _WEAK_ENTROPY, -1, np.abs(_ENTROPIES - _COMMON_ENTROPY)
)
_PRECEDENCE_RANKS = np.argsort(np.argsort(-_RARITY_SCORES, kind="stable"))
_SENTINEL_RANK = len(_PRECEDENCE_RANKS)


def digest(text: Column | str) -> Column:
    """Compute the similarity digest of a full text.

    The digest depends only on the text, so digests are comparable across corpora. Null or empty text
    gives an empty digest, and text shorter than one window is treated as a single feature. Ties
    between equally rare windows go to the earliest one.
    """
    ship_library(SparkSession.active())
    return F.arrow_udf(digest_texts, "string")(text)


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of set bits that two digests share, corrected for chance, from 0 to 1.

    Each Bloom filter is scored against its best match in the other digest. Identical digests score 1,
    as do two empty ones, and null is treated as empty. A short text contained in a long one scores low.
    """
    ship_library(SparkSession.active())
    return F.arrow_udf(compare_digests, "double")(left, right)


def digest_texts(texts: pa.Array) -> pa.Array:
    """Compute ``digest`` for one Arrow batch."""
    slices = slice_text_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
    return pa.array(
        [
            encoded
            for batch in slices
            for encoded in _build_digests(*get_utf8_buffers(batch["text"]))
        ],
        pa.string(),
    )


def compare_digests(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute ``digest_similarity`` for one Arrow batch."""
    left_decoded = _decode_bloom_filters(left)
    right_decoded = _decode_bloom_filters(right)
    matched_bits, total_bits = _count_matching_bits(
        *left_decoded, *right_decoded
    ) + _count_matching_bits(*right_decoded, *left_decoded)
    return pa.array(
        np.divide(
            matched_bits, total_bits, out=np.ones(len(left)), where=total_bits > 0
        )
    )


def compute_repetition_scores(data: np.ndarray) -> np.ndarray:
    """Return the scaled sum of c log c over the byte counts of each full window."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_equal = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += is_equal
        matches_after[:-lag] += is_equal
    weight_increments = np.diff(_COUNT_LOG_WEIGHTS)
    deltas = weight_increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= weight_increments.take(matches_after[:-WINDOW_BYTES])
    return np.cumsum(deltas)[WINDOW_BYTES - 1 :]


def _select_feature_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each feature. Bytes are processed in overlapping blocks, regardless of text length."""
    margin = WINDOW_BYTES - 1
    padded = np.pad(data, (margin, 2 * margin))
    within_text = np.pad(np.ones(len(data), bool), margin)
    within_text[offsets[1:, None] + np.arange(margin)] = False
    feature_offsets = [np.empty(0, np.int64)]
    for start in range(0, len(data), _BLOCK_BYTES):
        ranks = _PRECEDENCE_RANKS.take(
            compute_repetition_scores(padded[start : start + _BLOCK_BYTES + 3 * margin])
        )
        eligible = within_text[start : start + len(ranks)]
        ranks[~eligible] = _SENTINEL_RANK
        rolling_min = ranks << 32 | np.arange(len(ranks))
        width = 1
        while width < WINDOW_BYTES:
            rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
            width = 2 * width
        popularity = np.bincount(rolling_min & 0xFFFFFFFF, minlength=len(ranks))
        feature_offsets.append(
            start
            + np.flatnonzero(
                ((popularity >= _MIN_POPULARITY) & eligible)[margin:-margin]
            )
        )
    return np.concatenate(feature_offsets)


def _build_digests(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    sizes = np.diff(offsets)
    starts = np.sort(
        np.concatenate(
            [
                _select_feature_offsets(data, offsets),
                offsets[:-1][(sizes > 0) & (sizes < WINDOW_BYTES)],
            ]
        )
    )
    feature_counts = np.diff(np.searchsorted(starts, offsets))
    text_idx, feature_idx = expand_run_lengths(feature_counts)
    hashes = hash_spans(data, starts, np.minimum(sizes[text_idx], WINDOW_BYTES))

    filter_offsets = lengths_to_offsets(-(-feature_counts // _FEATURES_PER_FILTER))
    filters = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    filter_idx = filter_offsets[text_idx] + feature_idx // _FEATURES_PER_FILTER
    for hash_idx in range(_BITS_PER_FEATURE):
        filters[filter_idx, hashes // _FILTER_BITS**hash_idx & _FILTER_BITS - 1] = True
    return [
        base64.b64encode(packed.tobytes())
        for packed in np.split(np.packbits(filters, axis=1), filter_offsets[1:-1])
    ]


def _decode_bloom_filters(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all Bloom filters as rows of 64-bit words, and the number of filters per digest."""
    raw_digests = [base64.b64decode(encoded or "") for encoded in digests.to_pylist()]
    filter_counts = np.array(
        [8 * len(raw) // _FILTER_BITS for raw in raw_digests], np.int64
    )
    return (
        np.frombuffer(b"".join(raw_digests), np.uint64).reshape(-1, _FILTER_BITS // 64),
        filter_counts,
    )


def _count_matching_bits(
    query: np.ndarray,
    query_counts: np.ndarray,
    target: np.ndarray,
    target_counts: np.ndarray,
) -> np.ndarray:
    """For each digest pair, return the chance-corrected count of matched query bits and the total set query bits."""

    def popcount(filters: np.ndarray) -> np.ndarray:
        return np.bitwise_count(filters).sum(axis=1, dtype=float)

    pair_idx, _ = expand_run_lengths(query_counts)
    query_bits = popcount(query)
    fill_ratio = popcount(target) / _FILTER_BITS
    target_offsets = lengths_to_offsets(target_counts)
    best_scores = np.zeros(len(query))
    for position in range(target_counts.max(initial=0)):
        query_idx = np.flatnonzero(target_counts[pair_idx] > position)
        target_idx = target_offsets[pair_idx[query_idx]] + position
        set_bits = query_bits[query_idx]
        expected = set_bits * fill_ratio[target_idx]
        excess = popcount(query[query_idx] & target[target_idx]) - expected
        # Require one extra bit so that a single collision between two sparse filters is not significant.
        significant = excess > 1 + _NOISE_DEVIATIONS * np.sqrt(
            expected * (1 - fill_ratio[target_idx]) * (1 - set_bits / _FILTER_BITS)
        )
        best_scores[query_idx] = np.maximum(
            best_scores[query_idx], significant * excess / (set_bits - expected)
        )
    return np.array(
        [
            np.bincount(pair_idx, weights, len(query_counts))
            for weights in (best_scores * query_bits, query_bits)
        ]
    )
