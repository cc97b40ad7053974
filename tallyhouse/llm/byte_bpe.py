"""Batched byte-level BPE that produces the same token ids and decoded text as the ``tokenizers`` library."""

import json
from functools import cached_property, lru_cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles

from tallyhouse.llm.pretokens import PreTokenizer
from tallyhouse.llm.tasks import (
    unpack_list_array,
    build_list_array,
    sizes_to_offsets,
    replace_at,
    concat_ranges,
    unpack_string_array,
    build_binary_array,
)
from tallyhouse.llm.transducer import Lexicon

# Length buckets, in bytes, for vectorised merging in a padded matrix. Longer words are merged one at a time.
ROW_BYTES = (8, 16, 32, 64)
# Bytes that map to their own code point in the vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_IDS_TYPE = pa.list_(pa.int32())


class ByteBpe:
    """A byte-level BPE codec built from the vocabulary and merges in a tokenizer file."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_bytes())
        _require_plain_byte_bpe(config)
        vocabulary = config["model"]["vocab"]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + n): byte
            for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
        }
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocabulary.items()
            if id_ not in special_tokens
        }
        id_to_bytes |= special_tokens

        self._blank = max(id_to_bytes) + 1
        self._spelling = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(self._blank + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self._special_words = pa.array(special_tokens.values(), pa.binary())
        self._special_ids = pa.array([[id_] for id_ in special_tokens], _IDS_TYPE)
        self.pre_tokenizer = PreTokenizer(special_tokens.values())

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        pairs = [
            self._pair(vocabulary[left], vocabulary[right]) for left, right in merges
        ]
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._pairs, self._ranks = np.unique(
            [*pairs, self._pair(self._blank, self._blank)], return_index=True
        )

    def encode(self, texts: pa.Array, lexicon: Lexicon | None = None) -> pa.ListArray:
        """Encode texts as token ids. Each distinct pre-token is looked up in the lexicon, falling back to merging."""
        pretokens, offsets = self.pre_tokenizer.split(texts)
        dict_encoded = pretokens.dictionary_encode()
        if lexicon is None:
            encodings = self.merge(dict_encoded.dictionary)
        else:
            is_known, encodings = lexicon.look_up(dict_encoded.dictionary)
            missing_indices = np.flatnonzero(~is_known)
            encodings = replace_at(
                encodings,
                missing_indices,
                self.merge(dict_encoded.dictionary.take(missing_indices)),
            )
        ids, pretoken_offsets = unpack_list_array(encodings.take(dict_encoded.indices))
        return build_list_array(pretoken_offsets[offsets], ids)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, offsets = unpack_list_array(encoded)
        safe_ids = np.where((ids >= 0) & (ids < self._blank), ids, self._blank).astype(
            np.int32
        )
        data, token_offsets = unpack_string_array(self._spelling.take(safe_ids))
        texts = build_binary_array(token_offsets[offsets], data)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each pre-token by merging its lowest-ranked pair (leftmost on ties) until no merge applies."""
        data, offsets = unpack_string_array(words)
        symbols = self._byte_ids[data]
        sizes = np.diff(offsets)
        length_buckets = np.searchsorted(ROW_BYTES, sizes)
        parts = []
        for bucket, width in enumerate(ROW_BYTES):
            indices = np.flatnonzero(length_buckets == bucket)
            rows = np.full((len(indices), width + 1), self._blank)
            rows[np.arange(width + 1) < sizes[indices, None]] = symbols[
                concat_ranges(offsets[indices], sizes[indices])
            ]
            parts.append(self._merge_rows(rows))
        long_words = [
            symbols[offsets[n] : offsets[n + 1]].tolist()
            for n in np.flatnonzero(sizes > ROW_BYTES[-1])
        ]
        parts.append(pa.array(map(self._merge_long, long_words), _IDS_TYPE))
        merged = pa.concat_arrays(parts).take(
            np.argsort(np.argsort(length_buckets, kind="stable"))
        )
        special_indices = (
            pc.index_in(words, self._special_words).fill_null(-1).to_numpy()
        )
        return replace_at(
            merged,
            np.flatnonzero(special_indices >= 0),
            self._special_ids.take(special_indices[special_indices >= 0]),
        )

    def _pair(self, left, right):
        return left * (self._blank + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the total number of merges if the pair has no merge rule."""
        pairs = self._pair(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], len(self._merged)
        )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs[:-1].tolist(), self._ranks[:-1].tolist()))

    def _merge_rows(self, rows: np.ndarray) -> pa.ListArray:
        """Apply BPE merges to a matrix of words, one merge per active row in each iteration.

        Each row holds one word followed by at least one padding id (``_blank``).
        """
        symbols, width = rows.ravel(), rows.shape[1]
        ranks = self._rank(symbols, np.roll(symbols, -1))
        prev_pos = np.arange(len(symbols)) - 1
        next_pos = np.arange(len(symbols)) + 1
        active_rows = np.arange(len(rows))
        while len(active_rows):
            best_pos = active_rows * width + ranks.reshape(-1, width)[
                active_rows
            ].argmin(axis=1)
            pos = best_pos[ranks[best_pos] < len(self._merged)]
            active_rows = pos // width
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos], ranks[right_pos] = (
                self._merged[ranks[pos]],
                self._blank,
                len(self._merged),
            )
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            ranks[pos] = self._rank(symbols[pos], symbols[next_pos[pos]])
            ranks[prev_pos[pos]] = self._rank(symbols[prev_pos[pos]], symbols[pos])
        is_token = rows != self._blank
        return build_list_array(
            sizes_to_offsets(is_token.sum(axis=1)), rows[is_token].astype(np.int32)
        )

    def _merge_long(self, word: list[int]) -> list[int]:
        """Apply BPE merges to a single word in O(n log n) time using a priority queue."""
        symbols = [self._blank, *word, self._blank]
        queue = []
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def get_rank(pos: int) -> int | None:
            return self._rank_of_pair.get(
                self._pair(symbols[pos], symbols[next_pos[pos]])
            )

        def enqueue_pair(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heappush(queue, (rank, pos))

        for pos in range(1, len(word)):
            enqueue_pair(pos)
        while queue:
            rank, pos = heappop(queue)
            if get_rank(pos) == rank:
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos], next_pos[pos] = (
                    int(self._merged[rank]),
                    self._blank,
                    next_pos[right_pos],
                )
                prev_pos[next_pos[pos]] = pos
                enqueue_pair(pos)
                enqueue_pair(prev_pos[pos])
        return [symbol for symbol in symbols if symbol != self._blank]


@lru_cache(maxsize=1)
def shipped_byte_bpe(name: str) -> ByteBpe:
    """Load the codec for a tokenizer file distributed via SparkFiles, caching it for later tasks on this worker."""
    return ByteBpe(SparkFiles.get(name))


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, dropout or word marks"
        )
