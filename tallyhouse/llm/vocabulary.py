"""Locate and distribute ``tokenizers`` JSON files, and encode text with that library."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tallyhouse.llm.hashed_words import hash_strings
from tallyhouse.llm.tasks import (
    unpack_list_array,
    build_list_array,
    sizes_to_offsets,
    replace_at,
    unpack_string_array,
    build_binary_array,
)
from tallyhouse.sources.shipping import ship_file

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
# The cache stops accepting words once it reaches any of these word, byte or token id limits.
_REMEMBERED_WORDS = 800_000
_REMEMBERED_BYTES = 10_000_000
_REMEMBERED_IDS = 3_500_000
_CACHE_SLOTS = 4 * _REMEMBERED_WORDS
_WORDS_PER_CALL = 1000
_SEPARATOR = "\n"


def tokenizer_path(file: str) -> Path:
    """Return the local path of a tokenizer file. Bare file names are resolved against ``TOKENIZER_DIR``."""
    return (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )


def ship_tokenizer(spark: SparkSession, file: str) -> str:
    """Distribute a tokenizer file to all executors and return its ``SparkFiles`` name."""
    path = tokenizer_path(file)
    return ship_file(spark, path.name, path.read_bytes())


class _ListBuffer:
    """A preallocated buffer of numeric lists, starting with one empty list. Appends never copy existing data."""

    def __init__(self, capacity: int, kind: type):
        self.values = np.zeros(capacity, kind)
        self._offsets = np.zeros(_REMEMBERED_WORDS + 1, np.int32)
        self.count = 1

    @property
    def offsets(self) -> np.ndarray:
        return self._offsets[: self.count + 1]

    def has_room(self, values: np.ndarray, offsets: np.ndarray) -> bool:
        return self.count + len(offsets) <= len(self._offsets) and self.offsets[
            -1
        ] + len(values) <= len(self.values)

    def append(self, values: np.ndarray, offsets: np.ndarray) -> None:
        start = self.offsets[-1]
        self.values[start : start + len(values)] = values
        self._offsets[self.count : self.count + len(offsets)] = start + offsets
        self.count += len(offsets) - 1


class WordEncoder:
    """Encode text to the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    A tokenizer that discards whitespace encodes words independently, so each distinct word is encoded once and
    stored in a bounded cache. Other tokenizers are given whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " two words,\tand\r\n3  more\x0b.\x0c"
        self._by_word = self._ids(probe) == [
            id_ for word in probe.split() for id_ in self._ids(word)
        ]
        if self._by_word:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._known_words = _ListBuffer(_REMEMBERED_BYTES, np.uint8)
        self._known_ids = _ListBuffer(_REMEMBERED_IDS, np.int32)
        self._word_in_slot = np.zeros(_CACHE_SLOTS, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.int32())
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids, word_offsets = unpack_list_array(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return build_list_array(word_offsets[words.offsets.to_numpy()], ids)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, using a direct-mapped cache indexed by word hash."""
        slots = hash_strings(words) % _CACHE_SLOTS
        entry_indexes = self._word_in_slot[slots]
        cached_words = build_binary_array(
            self._known_words.offsets, self._known_words.values
        ).take(entry_indexes)
        misses = np.flatnonzero(
            pc.not_equal(cached_words, words).to_numpy(zero_copy_only=False)
        )
        batches = np.array_split(misses, len(misses) // _WORDS_PER_CALL + 1)
        encoded_misses = pa.concat_arrays(
            [self._encode_words(words.take(batch).to_pylist()) for batch in batches]
        )
        ids = replace_at(
            build_list_array(self._known_ids.offsets, self._known_ids.values).take(
                entry_indexes
            ),
            misses,
            encoded_misses,
        )

        to_cache = misses[entry_indexes[misses] == 0]
        new_words = unpack_string_array(words.take(to_cache))
        new_ids = unpack_list_array(ids.take(to_cache))
        if self._known_words.has_room(*new_words) and self._known_ids.has_room(
            *new_ids
        ):
            self._word_in_slot[slots[to_cache]] = self._known_words.count + np.arange(
                len(to_cache)
            )
            self._known_words.append(*new_words)
            self._known_ids.append(*new_ids)
        return ids

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in one tokenizer call, delimited by a separator token that cannot occur in a word."""
        joined = _SEPARATOR.join([*words, ""])
        ids = np.array(
            self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                0
            ].ids,
            np.int32,
        )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return build_list_array(
            sizes_to_offsets(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1),
            ids[~is_separator],
        )


@lru_cache(maxsize=1)
def shipped_word_encoder(name: str) -> WordEncoder:
    """Load the encoder for a shipped tokenizer file, caching it for later tasks on this worker."""
    return WordEncoder(SparkFiles.get(name))
