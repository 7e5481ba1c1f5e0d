"""Cached tokenization that encodes each distinct word in a batch only once.

Most byte-level tokenizers never form a token across the boundary where whitespace follows non-whitespace.
Texts are split at these boundaries into *pieces*. Most pieces repeat, and only cache misses are encoded.
"""

import json
import os
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from carerota.llm.batches import get_utf8_buffers

PIECE_SLICE_BYTES = 4 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PIECES_PER_CALL = 4096

# Whether a character may be whitespace, indexed by its last two bytes. U+3000 is the highest whitespace code point.
_WHITESPACE_END_LOOKUP = np.zeros((256, 256), bool)
_WHITESPACE_END_LOOKUP[:, : ord(" ") + 1] = True
for _space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _WHITESPACE_END_LOOKUP[tuple(_space.encode()[-2:])] = True


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_tokenizer_definition(path: str) -> str:
    """Read a ``tokenizers`` file for use on executors, with truncation, padding and post-processing disabled.

    Only the driver needs the file. Raises ``ValueError`` if the tokenizer does not support piecewise encoding.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *earlier_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if (
        last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or not (earlier_steps or last_step.get("use_regex", True))
    ):
        raise ValueError(
            f"{path} must split words at byte level, without adding a leading space"
        )
    for token in spec["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
        ):
            raise ValueError(
                f"the added token {token['content']!r} of {path} depends on the space around it"
            )
    if not _supports_piecewise_encoding(spec):
        raise ValueError(f"{path} joins white space to what stands before it")
    return json.dumps(spec | dict.fromkeys(["truncation", "padding", "post_processor"]))


class PieceEncoder:
    """Encodes texts piece by piece with ``encode_pieces``, caching the token ids of up to ``capacity`` pieces."""

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Iterable[list[int]]],
        capacity: int = 1 << 20,
    ):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        pieces, piece_offsets = _split_into_pieces(texts)
        dict_encoded = pc.dictionary_encode(pieces)
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        hits = pc.index_in(self._known, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses[start : start + _PIECES_PER_CALL].to_pylist()
            for start in range(0, len(misses), _PIECES_PER_CALL)
        )
        all_ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    pa.array(self._encode_pieces(batch), _TOKEN_IDS_TYPE)
                    for batch in batches
                ),
            ]
        )
        ids = all_ids.take(cache_indices)
        if len(all_ids) <= self._capacity:
            self._known, self._ids = pa.concat_arrays([self._known, misses]), all_ids
        else:
            # Frequent pieces tend to be cached early, so keep the older half and evict the rest.
            self._known, self._ids = (
                self._known[: self._capacity // 2],
                self._ids[: self._capacity // 2],
            )
        return ids


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> tuple[Tokenizer, PieceEncoder]:
    """Return a ``Tokenizer`` and a ``PieceEncoder`` that wraps it, cached per worker."""
    tokenizer = Tokenizer.from_str(definition)

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]

    # Spark already runs one task per core, so disable the tokenizer's own parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return tokenizer, PieceEncoder(encode_pieces)


def _supports_piecewise_encoding(spec: dict) -> bool:
    """Check that a sample with spaces and newlines after each character class pre-tokenizes the same whole and piecewise."""
    tokenizer = Tokenizer.from_str(
        json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
    )

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    sample = "".join(
        char + whitespace
        for char in "aA1.'é漢"
        for whitespace in (" ", "\n", " \n", "\n ")
    )
    pieces, _ = _split_into_pieces(pa.array([sample]))
    return pre_tokenize(sample) == [
        word for piece in pieces.to_pylist() for word in pre_tokenize(piece)
    ]


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces in order, with the offsets that delimit each text's pieces."""
    data, offsets = get_utf8_buffers(texts)
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), False)
    space_idx = np.flatnonzero(is_boundary)
    is_boundary[space_idx] = ~_WHITESPACE_END_LOOKUP[
        data.take(space_idx - 2, mode="clip"), data.take(space_idx - 1, mode="clip")
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, offsets)
