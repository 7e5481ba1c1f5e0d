"""Single-pass byte-pair encoding (BPE) of a word, using dynamic programming over its prefixes.

A token sequence is a valid BPE output if and only if every adjacent pair is *compatible*, meaning that
encoding the pair's bytes on their own yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Each prefix of a word therefore has a unique last token: the one
that ends there and is compatible with the last token of the preceding prefix.

Tokens are identified by *rank*: the 256 bytes first, then one token per merge in priority order.
"""

from collections import deque
from collections.abc import Sequence
from functools import lru_cache

_NUM_BYTE_TOKENS = 256
_PAIR_CACHE_SIZE = 1 << 18


class PrefixEncoder:
    """BPE encoder for a list of ``merges``, each of which combines two lower ranks into the next rank."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        self._parts = dict(enumerate(merges, _NUM_BYTE_TOKENS))
        self._merged = {pair: rank for rank, pair in self._parts.items()}
        self._never = _NUM_BYTE_TOKENS + len(merges)
        token_bytes = {byte: bytes([byte]) for byte in range(_NUM_BYTE_TOKENS)}
        for rank, (left, right) in self._parts.items():
            # Skip unreachable tokens, whose bytes are merged differently by higher-priority merges.
            if (
                left in token_bytes
                and right in token_bytes
                and self._stay_apart(left, right, until=rank)
            ):
                token_bytes[rank] = token_bytes[left] + token_bytes[right]
        self._automaton = _SuffixAutomaton(token_bytes)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self._stay_apart(left, right, self._never)
        )

    def encode(self, word: bytes) -> list[int]:
        """Encode a word into token ranks in linear time."""
        step = self._automaton.step
        suffixes = self._automaton.suffixes
        is_compatible = self._compatible
        last_tokens, backpointers, state = [-1], [0], 0
        for end, byte in enumerate(word, 1):
            state = step(state, byte)
            for token, length in suffixes[state]:
                if length == end or is_compatible(last_tokens[end - length], token):
                    last_tokens.append(token)
                    backpointers.append(end - length)
                    break
        tokens, end = [], len(word)
        while end:
            tokens.append(last_tokens[end])
            end = backpointers[end]
        return tokens[::-1]

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Check that no merge ranked below ``until`` crosses the boundary between ``left`` and ``right``.

        The merges that built the two tokens are undone in reverse order. For each pair at the boundary, one of
        its tokens must be consumed by another merge before the pair's own merge applies. Ties go to the leftmost merge.
        """
        while self._merged.get((left, right), self._never) >= until:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                until, right = right + 1, self._parts[right][0]
        return False


class _SuffixAutomaton:
    """Aho-Corasick automaton whose state identifies the tokens that are suffixes of the bytes read so far."""

    def __init__(self, token_bytes: dict[int, bytes]):
        self._children: list[dict[int, int]] = [{}]
        self.suffixes: list[tuple[tuple[int, int], ...]] = [()]
        for token, pattern in token_bytes.items():
            state = 0
            for byte in pattern:
                state = self._children[state].setdefault(byte, len(self._children))
                if state == len(self._children):
                    self._children.append({})
                    self.suffixes.append(())
            self.suffixes[state] = ((token, len(pattern)),)

        self._shorter = [0] * len(self._children)
        queue = deque(self._children[0].values())
        while queue:
            state = queue.popleft()
            self.suffixes[state] += self.suffixes[self._shorter[state]]
            for byte, child in self._children[state].items():
                self._shorter[child] = self.step(self._shorter[state], byte)
                queue.append(child)

    def step(self, state: int, byte: int) -> int:
        """Return the next state, following failure links as needed. The root accepts every byte, since each is a token."""
        while (next_state := self._children[state].get(byte)) is None:
            state = self._shorter[state]
        return next_state
