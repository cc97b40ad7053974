"""Word and line offsets for a batch of texts as NumPy arrays, with 64-bit hashes of word n-grams."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.tasks import concat_ranges, unpack_string_array

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


class HashedWords:
    """The hashed words of a batch of texts, split on ASCII whitespace and indexed consecutively across the batch.

    ``data`` holds the concatenated text bytes, and ``starts`` and ``ends`` are each word's offsets into it. Text
    boundaries are given in bytes by ``byte_offsets`` and in words by ``text_offsets``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = unpack_string_array(texts)
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.text_offsets = np.searchsorted(self.starts, self.byte_offsets)
        byte_hasher = _RollingHash(self.data + np.uint64(1), _BYTE_BASE)
        self._phrases = _RollingHash(
            byte_hasher.between(self.starts, self.ends), _WORD_BASE
        )

    def phrases(
        self, start_indices: np.ndarray, length: int | np.ndarray
    ) -> np.ndarray:
        """Return the hash of the n-gram of ``length`` words starting at each word index."""
        return self._phrases.between(start_indices, start_indices + length).view(
            np.int64
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that does not cross a text boundary."""
        return concat_ranges(
            self.text_offsets[:-1],
            np.maximum(np.diff(self.text_offsets) - length + 1, 0),
        )

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the word count of each non-blank line."""
        line_starts = np.searchsorted(
            self.starts, np.flatnonzero(self.data == ord("\n"))
        )
        bounds = np.union1d(line_starts, self.text_offsets)
        return bounds[:-1], np.diff(bounds)

    def by_text(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the offsets that group ascending ``word_indices`` by text."""
        return np.searchsorted(word_indices, self.text_offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    data, offsets = unpack_string_array(strings)
    return _RollingHash(data + np.uint64(1), _BYTE_BASE).between(
        offsets[:-1], offsets[1:]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _RollingHash:
    """Computes a polynomial hash modulo 2^64 of any range of values from the difference of two prefix sums."""

    def __init__(self, values: np.ndarray, base: int):
        self._undo = np.cumprod(
            np.full(len(values) + 1, pow(base, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), base, np.uint64)),
            out=self._sums[1:],
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._undo[starts])
