"""Pack tokenized documents into fixed-capacity training sequences with little padding."""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhouse.llm.differencing import fit
from tallyhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    unpack_list_array,
    map_batches,
    rebatch_by_text_size,
)
from tallyhouse.llm.vocabulary import (
    WORD_BPE,
    WordEncoder,
    ship_tokenizer,
    shipped_word_encoder,
)

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCES_PER_TASK = 1 << 32
_PIECES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    documents_df: DataFrame,
    tokenizer_file: str = WORD_BPE,
    capacity: int = 2048,
    eos_id: int = 1,
    max_padding: float = 0.01,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``.

    ``eos_id`` is appended to each document, and every token belongs to exactly one piece. ``ids`` stores the tokens
    as little-endian 32-bit integers. The pieces of a sequence are contiguous from offset 0. Each task packs its own
    partition, ``pool_pieces`` pieces at a time, so there is no shuffle, memory is bounded and a task retry replaces
    whole sequences. Sequence ids are unique but not consecutive.

    Null or empty text produces only ``eos_id``, and long documents are split at multiples of the capacity. Pieces of
    equal length are processed in input order. Duplicate rows and null document ids are preserved, extra columns are
    ignored, and empty input produces empty output.
    """
    shipped_tokenizer = ship_tokenizer(documents_df.sparkSession, tokenizer_file)

    def pack_partition(batches: Batches) -> Iterator[list]:
        pieces = _encode_pieces(
            batches, shipped_word_encoder(shipped_tokenizer), capacity, eos_id
        )
        pools = iter(lambda: list(islice(pieces, pool_pieces)), [])
        sequences = chain.from_iterable(
            map(partial(pack_pieces, capacity=capacity, max_padding=max_padding), pools)
        )
        rows = _assign_offsets(
            sequences, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        )
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield list(zip(*batch_rows))

    return map_batches(select_id_and_text(documents_df), pack_partition, _SCHEMA)


def pack_pieces(
    pieces: list[Piece], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Pack pieces into sequences using the largest differencing method, then split pieces to reduce padding.

    Some lengths cannot be packed tightly without splitting. While the padding exceeds ``max_padding``, the shortest
    sequence is removed and its pieces are split to fill the largest gaps in the remaining sequences.
    """
    bins = sorted(fit([len(piece.ids) for piece in pieces], capacity), reverse=True)
    n_tokens = sum(load for load, _ in bins)
    max_sequences = max(
        -(-n_tokens // capacity), n_tokens / (1 - max_padding) / capacity
    )
    open_sequences = [[pieces[item] for item in items] for _, items in bins]
    full_sequences = []
    while len(open_sequences) + len(full_sequences) > max_sequences:
        unassigned_pieces = open_sequences.pop()
        while unassigned_pieces:
            remaining_capacity = capacity - sum(
                len(piece.ids) for piece in open_sequences[-1]
            )
            head, tail = unassigned_pieces.pop().cut(remaining_capacity)
            open_sequences[-1].append(head)
            if len(head.ids) == remaining_capacity:
                full_sequences.append(open_sequences.pop())
            if len(tail.ids):
                unassigned_pieces.append(tail)
    return full_sequences + open_sequences


def _encode_pieces(
    batches: Batches, encoder: WordEncoder, capacity: int, eos_id: int
) -> Iterator[Piece]:
    for batch in rebatch_by_text_size(batches):
        ids, offsets = unpack_list_array(encoder.encode(batch["text"]))
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
        offsets = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            for start in range(doc_start, doc_end, capacity):
                yield Piece(
                    doc_id,
                    doc_end - doc_start,
                    start - doc_start,
                    ids[start : min(start + capacity, doc_end)],
                )


def _assign_offsets(
    sequences: Iterator[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in sequence:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)
