"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer needs on the order of a hundred bytes of memory per token, so long texts are encoded in
overlapping chunks. Chunks are cut at arbitrary offsets, so tokens near their edges are wrong. Adjacent
chunks are joined at a *splice point*: an offset in the overlap where both start a new word. This is safe because:

* merges never cross word boundaries, so the same words produce the same tokens;
* the pre-tokenizer looks at most two characters ahead, so the left chunk's words are correct
  until just before its end, where an added token may also have been truncated;
* the pre-tokenizer never looks behind, so the right chunk's words are correct from any true word start.

An overlap with no splice point, such as inside a very long word, is doubled until it has one. The right chunk
is only encoded once the left one has a word start in the overlap, so even long words need few encoding calls.
"""

import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from carerota.llm.batches import map_text_batches
from carerota.llm.pieces import (
    PIECE_SLICE_BYTES,
    load_tokenizer,
    read_tokenizer_definition,
)

_LOOKAHEAD = 2


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_size: int = 16_384,
    overlap: int = 64,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_bytes`` and ``n_tokens`` for each full ``text``.

    ``chunk_size`` and ``overlap`` are in characters and do not affect the counts. No BOS or EOS token is added.
    Each input row produces one output row regardless of its id, and a null text counts as empty. A ``keep``
    column with the same name as an output column is replaced.
    """
    if min(chunk_size, overlap) < 1:
        raise ValueError("chunk and overlap must be positive")
    definition = read_tokenizer_definition(tokenizer_path)

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        tokenizer, encoder = load_tokenizer(definition)
        texts = texts.fill_null("")
        needs_chunking = pc.greater(pc.utf8_length(texts), chunk_size)
        counts = (
            encoder.encode(pc.if_else(needs_chunking, "", texts))
            .value_lengths()
            .to_pylist()
        )
        for row in pc.indices_nonzero(needs_chunking).to_pylist():
            counts[row] = sum(
                len(token_range)
                for _, token_range in encode_in_chunks(
                    tokenizer, texts[row].as_py(), chunk_size, overlap
                )
            )
        return [pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())]

    return map_text_batches(
        docs, count_batch, "n_bytes long, n_tokens long", keep, PIECE_SLICE_BYTES
    )


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunk_size: int, overlap: int
) -> Iterator[tuple[Encoding, range]]:
    """Yield each chunk's encoding and the range of tokens it contributes to the encoding of the full text."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    safety_margin = _LOOKAHEAD + max(
        (len(token.content) for token in added_tokens), default=0
    )
    left = _EncodedChunk(tokenizer, text, 0, chunk_size)
    splice_point = 0
    first_token = 0
    while left.end < len(text):
        overlap_width, common_starts = overlap, set()
        while not common_starts:
            start = max(left.end - overlap_width, splice_point)
            safe_end = left.end - safety_margin
            left_starts = left.word_starts(start, safe_end)
            if left_starts or start == splice_point:
                right = _EncodedChunk(
                    tokenizer, text, start, left.end + max(chunk_size, overlap_width)
                )
                right_starts = right.word_starts(start, safe_end)
                if start == splice_point:
                    left_starts[splice_point], right_starts[splice_point] = (
                        first_token,
                        0,
                    )
                common_starts = left_starts.keys() & right_starts.keys()
            overlap_width *= 2
        splice_point = max(common_starts)
        yield left.encoding, range(first_token, left_starts[splice_point])
        left = right
        first_token = right_starts[splice_point]
    yield left.encoding, range(first_token, len(left.encoding))


class _EncodedChunk:
    """The slice ``text[start:end]``, encoded independently of the surrounding text."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        self.text, self.start, self.end = text, start, end
        self.encoding = tokenizer.encode(text[start:end], add_special_tokens=False)

    def word_starts(self, min_offset: int, max_offset: int) -> dict[int, int]:
        """Map each word boundary from ``min_offset`` to ``max_offset`` to the index of the token that starts there."""
        char_span = self.encoding.token_to_chars
        word_index = self.encoding.token_to_word
        token_indices = range(len(self.encoding))
        starts = {}
        token_idx = bisect_left(
            token_indices,
            min_offset - self.start,
            lo=1,
            key=lambda idx: char_span(idx)[0],
        )
        while (
            token_idx < len(token_indices)
            and (offset := self.start + char_span(token_idx)[0]) <= max_offset
        ):
            # Normalisation may split one character across two words, and may reorder combining marks.
            is_safe_boundary = char_span(token_idx - 1)[1] <= char_span(token_idx)[
                0
            ] and not unicodedata.combining(self.text[offset])
            if is_safe_boundary and word_index(token_idx) != word_index(token_idx - 1):
                starts[offset] = token_idx
            token_idx = bisect_right(
                token_indices, word_index(token_idx), lo=token_idx, key=word_index
            )
        return starts
