"""Word shingles and their b-bit MinHash signatures (Li and König, "b-Bit minwise hashing", 2010)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from carerota.llm.batches import (
    lengths_to_offsets,
    get_utf8_buffers,
    hash_spans,
    to_long_list_array,
    splitmix64,
    expand_run_lengths,
)

SKETCH_SCHEMA = (
    "n_shingles long, digest long, check long, bands array<long>, signature array<long>"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MARGIN_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``. With the defaults, the false negative rate (no shared band, or too low an estimate)
    is about 6 in a million at the threshold and 5 in 100 million at 80% similarity.
    """

    width: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    minima: int = 384
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if min(self.width, self.bands, self.rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width, bands and rows must be positive, and percent from 1 to 100"
            )
        if (
            self.bits not in (1, 2, 4, 8)
            or self.minima * self.bits % 64
            or self.bands * self.rows > self.minima
        ):
            raise ValueError(
                "the minima must cover all bands and, at 1, 2, 4 or 8 bits, fill whole 64-bit words"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

        Texts are ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than
        ``width`` words produces a single shingle.
        """
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        data, word_offsets = get_utf8_buffers(word_lists.flatten())
        lengths = np.diff(word_offsets)
        non_empty = np.flatnonzero(lengths)
        word_counts = np.diff(np.searchsorted(non_empty, word_lists.offsets.to_numpy()))

        # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
        padding = self.width - 1
        text_idx, position = expand_run_lengths(word_counts + padding)
        hashes = np.zeros(len(text_idx) + padding, np.uint64)
        hashes[: len(text_idx)][position < word_counts[text_idx]] = hash_spans(
            data, word_offsets[non_empty], lengths[non_empty]
        )
        rolling_hashes = reduce(
            lambda acc, i: acc * _HASH_MULTIPLIER + hashes[i : i + len(text_idx)],
            range(self.width),
            np.uint64(0),
        )
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        shingles = splitmix64(rolling_hashes[position < shingle_counts[text_idx]])
        offsets = lengths_to_offsets(shingle_counts)

        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the ``SKETCH_SCHEMA`` columns: shingle count, 128-bit set digest, band keys and packed signature."""
        shingles, offsets = self.shingle_sets(texts)
        sizes, num_texts = np.diff(offsets), len(texts)
        non_empty = sizes > 0
        starts = offsets[:-1][sizes > 0]
        digests = np.zeros((2, num_texts), np.uint64)
        min_hashes = np.zeros((num_texts, self.minima), np.uint64)
        digests[:, non_empty] = [
            np.add.reduceat(values, starts)
            for values in (shingles, splitmix64(shingles))
        ]

        salts = splitmix64(
            np.arange(1, self.minima + 1, dtype=np.uint64) * _HASH_MULTIPLIER
            + np.uint64(self.seed)
        )
        # Multiplying by an odd number permutes the 32-bit values.
        values = shingles.astype(np.uint32)
        multipliers = salts.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        permutation_mins = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        min_hashes[non_empty] = np.transpose(permutation_mins)
        # A product's low bits depend only on its operands' low bits, so rehash to mix in the whole minimum.
        min_hashes = splitmix64(min_hashes + salts)

        band_keys = (
            min_hashes[:, : self.bands * self.rows]
            .reshape(num_texts, self.bands, self.rows)
            .sum(axis=2)
        )
        low_bits = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            num_texts, self._words, -1
        )
        signatures = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        list_arrays = (
            to_long_list_array(matrix, np.arange(num_texts + 1) * matrix.shape[1])
            for matrix in (band_keys, signatures)
        )
        return [pa.array(sizes), *map(pa.array, digests.view(np.int64)), *list_arrays]

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of equal signature fields, corrected for random collisions."""
        low_bit_mask = int(
            np.uint64(sum(1 << shift for shift in range(0, 64, self.bits))).astype(
                np.int64
            )
        )

        def count_mismatches(word_idx: int) -> Column:
            diff_bits = left[word_idx].bitwiseXOR(right[word_idx])
            mismatch_bits = reduce(
                lambda a, b: a.bitwiseOR(b),
                (F.shiftright(diff_bits, shift) for shift in range(self.bits)),
            )
            return F.bit_count(
                mismatch_bits.bitwiseAND(F.lit(low_bit_mask).cast("long"))
            )

        match_rate = (
            1 - reduce(add, map(count_mismatches, range(self._words))) / self.minima
        )
        return (match_rate - self._chance) / (1 - self._chance)

    def is_plausible(self, left: Column, right: Column) -> Column:
        """Check whether the estimated similarity is at most five standard deviations below the threshold."""
        threshold = self.percent / 100
        match_probability = self._chance + (1 - self._chance) * threshold
        stddev = (match_probability * (1 - match_probability) / self.minima) ** 0.5 / (
            1 - self._chance
        )
        return self.estimate(left, right) >= threshold - _MARGIN_DEVIATIONS * stddev

    def are_linked(self, left: pa.Array, right: pa.Array) -> list[bool]:
        """Return whether the exact Jaccard similarity of each pair of texts meets the threshold."""
        texts = pc.dictionary_encode(pa.concat_arrays([left, right]).fill_null(""))
        shingles, offsets = self.shingle_sets(texts.dictionary)
        sets = np.split(shingles, offsets[1:-1])
        matches = []
        for a, b in texts.indices.to_numpy().reshape(2, -1).T:
            intersection_size = len(
                np.intersect1d(sets[a], sets[b], assume_unique=True)
            )
            matches.append(
                self._reaches(intersection_size, len(sets[a]) + len(sets[b]))
            )
        return matches

    def partners(
        self, texts: pa.Array, query_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query index with a mask of the texts that match that text by exact Jaccard similarity."""
        shingles, offsets = self.shingle_sets(texts)
        (distinct, codes), sizes = np.unique(shingles, return_inverse=True), np.diff(
            offsets
        )
        for query_idx in query_indices:
            in_query = np.zeros(len(distinct), bool)
            in_query[codes[offsets[query_idx] : offsets[query_idx + 1]]] = True
            yield query_idx, self._reaches(
                np.diff(lengths_to_offsets(in_query.take(codes))[offsets]),
                sizes + sizes[query_idx],
            )

    def _reaches(
        self, intersection_size: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return (intersection_size > 0) & (
            100 * intersection_size >= self.percent * (size_sum - intersection_size)
        )

    @property
    def _words(self) -> int:
        return self.minima * self.bits // 64

    @property
    def _chance(self) -> float:
        return 0.5**self.bits
