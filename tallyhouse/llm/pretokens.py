"""Vectorised pre-tokenization of text batches for byte-level BPE.

A pre-token is an English contraction, a run of letters, numbers or other symbols with one optional leading space,
or a run of whitespace. Tokens never cross pre-token boundaries.
"""

import re
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.tasks import unpack_string_array, build_binary_array

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class PreTokenizer:
    """Splits text like the ``tokenizers`` library. Each special token is one pre-token and acts as a hard boundary."""

    def __init__(self, special_tokens: Iterable[bytes]):
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of all pre-tokens, and each text's offsets into it."""
        data, offsets = unpack_string_array(texts)
        raw_bytes = data.tobytes()
        special_spans = [
            match.span()
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
            for match in self._special.finditer(raw_bytes, start, end)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            np.array(special_spans, np.int64)
        ] = True
        is_start = is_hard_boundary.copy()
        char_offsets, code_points = _decode_utf8(data)
        is_start[
            char_offsets[self._run_starts(code_points, is_hard_boundary[char_offsets])]
        ] = True
        for match in _CONTRACTION.finditer(raw_bytes):
            start, end = match.span()
            if is_start[start] and not is_hard_boundary[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        pretoken_offsets = np.flatnonzero(is_start)
        return build_binary_array(pretoken_offsets, data), np.searchsorted(
            pretoken_offsets, offsets
        )

    def word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets where whitespace follows non-whitespace. Text on either side encodes independently."""
        char_offsets, code_points = _decode_utf8(data)
        is_space = self._kinds_of(code_points) == _SPACE
        return char_offsets[1:][is_space[1:] & ~is_space[:-1]]

    def _run_starts(
        self, code_points: np.ndarray, is_hard_boundary: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds_of(code_points)
        is_start = np.zeros(len(char_classes), bool)
        is_start[1:] = char_classes[1:] != char_classes[:-1]
        # Split the last character off a whitespace run. If it is a plain space, attach it to the next pre-token.
        is_last_space = (
            (char_classes[:-1] == _SPACE) & is_start[1:] & ~is_hard_boundary[1:]
        )
        is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        is_start[:-1] |= is_last_space
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's character class, caching the result.

        New characters are classified with ``tokenizers``, as its Unicode tables may differ from Python's.
        """
        char_classes = self._kinds[code_points]
        uncached = np.unique(code_points[char_classes == _UNKNOWN]).tolist()
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in uncached:
            matches = (
                char_class
                for char_class, example in _CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds[code_points] if uncached else char_classes


def _decode_utf8(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and code point of each character in UTF-8 data."""
    return np.flatnonzero((data & 0xC0) != 0x80), np.frombuffer(
        data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
