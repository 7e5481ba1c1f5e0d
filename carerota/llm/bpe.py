"""Byte-level BPE encoding and decoding between text and token IDs."""

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from carerota.llm.batches import map_text_batches
from carerota.llm.pieces import (
    PIECE_SLICE_BYTES,
    PieceEncoder,
    read_tokenizer_definition,
)
from carerota.llm.prefix_bpe import PrefixEncoder
from carerota.sources.shipping import ship_library


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    round_trip: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each ``text`` without truncation and return the ``keep`` columns plus the token ``ids``.

    Added tokens in the text, such as an end-of-text marker, are encoded as their IDs; none is appended.
    With ``round_trip``, the same pass also decodes the IDs into a ``decoded`` column.
    Each input row produces one output row regardless of its ID, and null text is treated as empty.
    A result column replaces any ``keep`` column with the same name.
    """
    definition = _read_plain_bpe_definition(tokenizer_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        codec = _load_codec(definition)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if round_trip else [ids]

    result_ddl = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_text_batches(docs, encode, result_ddl, keep, PIECE_SLICE_BYTES)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, including added tokens, and add or replace the ``decoded`` column.

    Null and unknown IDs are skipped, and a null array decodes to an empty string. Invalid UTF-8
    bytes, such as those at the ends of a truncated sequence, are replaced with U+FFFD.
    """
    definition = _read_plain_bpe_definition(tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _load_codec(definition).decode(ids)

    ship_library(df.sparkSession)
    return df.withColumn("decoded", decode("ids"))


class BpeCodec:
    """Encodes and decodes text using ``PrefixEncoder`` and the vocabulary from a ``tokenizers`` file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        ranks = {char: byte for byte, char in enumerate(alphabet)}
        merges = []
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must make a new token of two earlier ones"
                )
            merges.append((ranks[left], ranks[right]))
            ranks[left + right] = len(ranks)
        self._words = PrefixEncoder(merges)
        self._id_of_rank = [vocabulary[token] for token in ranks]

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the tokenizers library to split words, because the set of letters varies by Unicode version.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._pieces = PieceEncoder(
            lambda pieces: list(map(self._encode_piece, pieces))
        )

        bytes_by_id = {
            token_id: bytes(map(ranks.get, token))
            for token, token_id in vocabulary.items()
            if token in ranks
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        # All unknown IDs map to the extra empty entry at the end.
        self._spellings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        return self._pieces.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = ids.fill_null([])
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                pc.subtract(ids.offsets, ids.offsets[0]), token_bytes
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_piece(self, piece: str) -> list[int]:
        ids = []
        for part in self._around_added.split(piece):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for _, (start, end) in self._splitter.pre_tokenize_str(part):
                    ids += map(
                        self._id_of_rank.__getitem__,
                        self._words.encode(part[start:end].encode()),
                    )
        return ids


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> BpeCodec:
    return BpeCodec(definition)


def _read_plain_bpe_definition(path: str) -> str:
    definition = read_tokenizer_definition(path)
    spec = json.loads(definition)
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain = spec["pre_tokenizer"]["type"] == "ByteLevel" and not any(
        map(spec["model"].get, unsupported_options)
    )
    if spec["normalizer"] or "merges" not in spec["model"] or not is_plain:
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    return definition


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused one from U+0100."""
    fallback_chars = map(chr, count(0x100))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]
