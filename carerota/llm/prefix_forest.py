"""An LSH prefix forest over one shard of vectors (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree hashes a vector to 32 bits, one per random hyperplane, and is stored as a sorted array of
hashes, so vectors with a common prefix form a contiguous range. A query starts at its longest
matching prefix, then shortens the prefix one bit at a time across all trees in lockstep.

A hyperplane separates two vectors with probability equal to their angle divided by pi. This bounds the
probability of missing a point within a given distance, which provides the stopping criterion (Aumüller,
Christiani, Pagh and Vesterli, "PUFFINN", 2019).
"""

import math
from collections.abc import Iterator

import numpy as np

from carerota.llm.batches import expand_run_lengths

HASH_BITS = 32


class PrefixForest:
    """An LSH index that stores the sorted point hashes of all trees in a single array."""

    def __init__(self, points: np.ndarray, trees: int, seed: int):
        # Centre the hyperplanes on the median so that splits are balanced wherever the points lie.
        self._middle = np.median(points, axis=0)
        radii = np.linalg.norm(points - self._middle, axis=1)
        self._inner = float(radii.min())
        self._outer = float(radii.max())
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, points.shape[1], HASH_BITS), np.float32
        )
        # Put the tree index in the high bits so that each tree is a contiguous range of one sorted array.
        self._roots = np.arange(trees, dtype=np.int64) << HASH_BITS
        hashes = self.hash(points).T
        row_indices = np.argsort(hashes, axis=1).astype(np.int32)
        self._keys = (
            self._roots[:, None] | np.take_along_axis(hashes, row_indices, axis=1)
        ).ravel()
        self._rows = row_indices.ravel()
        self._size = len(points)

    def hash(self, points: np.ndarray) -> np.ndarray:
        """Return the 32-bit hashes, indexed by ``(point, tree)``."""
        centred = points - self._middle
        scale = np.maximum(
            np.abs(centred).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        directions = (centred / scale).astype(np.float32)
        return np.stack(
            [
                np.packbits(directions @ planes > 0).view(np.uint32)
                for planes in self._planes
            ]
        ).T

    def ascend(self, query_hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length from the query's longest match down to 0, with the newly matched rows.

        A tree contributes no candidates until the prefix is as short as its own longest match.
        """
        query_keys = self._roots | query_hashes
        seen = np.zeros(self._size, bool)
        low = high = self._keys.searchsorted(query_keys)
        min_xor = (self._keys.take([low - 1, low], mode="clip") ^ query_keys).min()
        for suffix_bits in range(int(min_xor).bit_length(), HASH_BITS + 1):
            prefixes = query_keys >> suffix_bits
            new_low, new_high = self._keys.searchsorted(
                [prefixes << suffix_bits, prefixes + 1 << suffix_bits]
            )
            range_indices, offsets = expand_run_lengths(
                np.concatenate([low - new_low, new_high - high])
            )
            matched = seen.copy()
            matched[
                self._rows[np.concatenate([new_low, high])[range_indices] + offsets]
            ] = True
            yield HASH_BITS - suffix_bits, np.flatnonzero(matched != seen)
            low, high, seen = new_low, new_high, matched

    def miss_chance(
        self, query: np.ndarray, distance: float, prefix_bits: int
    ) -> float:
        """Return an upper bound on the probability that no tree matches a point within ``distance`` on ``prefix_bits`` bits."""
        query_norm = float(np.linalg.norm(query - self._middle))
        # The angle at the centre is largest on a tangent to the query ball, or at the closest feasible radius.
        tangent_squared = (query_norm - distance) * (query_norm + distance)
        radius = min(
            max(math.sqrt(max(0.0, tangent_squared)), self._inner), self._outer
        )
        cosine = (
            (tangent_squared + radius * radius) / (2 * query_norm * radius)
            if query_norm * radius
            else -1.0
        )
        collision_prob = 1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi
        return (1 - collision_prob**prefix_bits) ** len(self._roots)
