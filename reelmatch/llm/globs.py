"""Matches many glob patterns at once with a multiword Shift-And automaton.

In a pattern, `?` matches any character except `/`, `*` matches zero or more such characters, `**`
matches any sequence including `/`, and a backslash escapes the next character. A pattern must
match the whole text.
"""

import re
from collections.abc import Sequence

import numpy as np

from reelmatch.llm.arrays import lengths_to_offsets

# Bounds on the total state words in a vectorized batch. Below the minimum, array operations are not worth the overhead.
MIN_STATE_WORDS = 2**7
MAX_STATE_WORDS = 2**19

_TOKEN = re.compile(r"\\.|\*\*+|.", re.DOTALL)
_OTHER_CHAR_CLASS = 0


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only `literal`."""
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


class GlobAutomaton:
    """A Shift-And automaton that packs all `patterns` into one bit vector of 64-bit words.

    Each pattern has a start bit plus one bit per required character. Consuming a character shifts
    every set bit by one if the next bit accepts that character. A star has no bit of its own: it
    adds a self-loop to the preceding bit.
    """

    def __init__(self, patterns: Sequence[str]):
        tokenized = [_TOKEN.findall(pattern) for pattern in patterns]
        alphabet = sorted(
            {"/", *(token[-1] for tokens in tokenized for token in tokens)}
        )
        char_to_symbol = {
            character: symbol for symbol, character in enumerate(alphabet, start=1)
        }
        n_bits = sum(
            1 + sum(token[0] != "*" for token in tokens) for tokens in tokenized
        )
        width = 64 * (n_bits // 64 + 1)

        advance, self_loop = np.zeros((2, len(alphabet) + 1, width), bool)
        start, accept = np.zeros((2, width), bool)
        is_not_slash = np.arange(len(alphabet) + 1) != char_to_symbol["/"]
        self._pattern_at = np.full(width, -1)
        bit = 0
        for pattern_idx, tokens in enumerate(tokenized):
            start[bit] = True
            for token in tokens:
                if token[0] == "*":
                    self_loop[:, bit] |= is_not_slash | (token != "*")
                else:
                    bit += 1
                    advance[
                        is_not_slash if token == "?" else char_to_symbol[token[-1]], bit
                    ] = True
            accept[bit], self._pattern_at[bit] = True, pattern_idx
            bit += 1

        self._alphabet = np.array([ord(character) for character in alphabet], np.uint32)
        self._advance, self._stay, self._start, self._accept = (
            np.packbits(mask, axis=-1, bitorder="little").view("<u8")
            for mask in (advance, self_loop, start, accept)
        )

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        matches = np.empty(len(texts), np.int64)
        batch_size = max(1, MAX_STATE_WORDS // len(self._start))
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._final_states(texts[start : start + batch_size]) & self._accept
            )
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_idx)), word_idx]
            lowest_bit = np.bitwise_count((bits - 1) & ~bits) % 64
            matches[start : start + batch_size] = np.where(
                bits != 0, self._pattern_at[64 * word_idx + lowest_bit], -1
            )
        return matches

    def _final_states(self, texts: Sequence[str]) -> np.ndarray:
        """Run the automaton over all texts in lockstep, stopping each when it ends or has no active state."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        alphabet_idx = np.searchsorted(self._alphabet, code_points, side="right")
        symbols = np.where(
            self._alphabet[alphabet_idx - 1] == code_points,
            alphabet_idx,
            _OTHER_CHAR_CLASS,
        )
        offsets = lengths_to_offsets([len(text) for text in texts])

        final_states = np.tile(self._start, (len(texts), 1))
        rows = np.flatnonzero(np.diff(offsets))
        state = final_states[rows]
        positions = offsets[rows]
        while state.size >= MIN_STATE_WORDS:
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state = (shifted & self._advance[symbols[positions]]) | (
                state & self._stay[symbols[positions]]
            )
            positions += 1
            is_active = (positions < offsets[rows + 1]) & state.any(axis=1)
            if not is_active.all():
                final_states[rows[~is_active]] = state[~is_active]
                rows = rows[is_active]
                state = state[is_active]
                positions = positions[is_active]
        for row, words, start in zip(rows, state, positions):
            final_states[row] = self._read_alone(
                words, symbols[start : offsets[row + 1]].tolist()
            )
        return final_states

    def _read_alone(self, state: np.ndarray, symbols: list[int]) -> np.ndarray:
        """Run the automaton over the rest of a single text, with each mask packed into one Python integer."""

        def words_to_int(words: np.ndarray) -> int:
            return int.from_bytes(words.tobytes(), "little")

        masks = {
            symbol: (
                words_to_int(self._advance[symbol]),
                words_to_int(self._stay[symbol]),
            )
            for symbol in set(symbols)
        }
        bits = words_to_int(state)
        for advance, self_loop in map(masks.get, symbols):
            bits = ((bits << 1) & advance) | (bits & self_loop)
        return np.frombuffer(bits.to_bytes(state.nbytes, "little"), "<u8")
