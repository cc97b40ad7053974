"""Test that sequence packing preserves every document's token IDs and needs little padding."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.differencing import fit, partition
from tallyhouse.llm.packing import Piece, pack_documents, pack_pieces
from tallyhouse.llm.queries import packed_sequences
from tallyhouse.llm.vocabulary import BYTE_BPE, WORD_BPE, WordEncoder, tokenizer_path
from tests.llm.corpus import make_edge_case_documents, read_sample_rows, make_df
from tests.support import sample_data_dir

FRAGMENTS = [
    *"  \n\t\x0b\x1c\x85\u00a0'sAΣİJ1!é\u0301\u030c😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "the",
]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def encoders(request):
    path = str(tokenizer_path(request.param))
    return WordEncoder(path), Tokenizer.from_file(path)


def encode_documents(rows: list[dict]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(WORD_BPE)))
    return [
        [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        for row in rows
    ]


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert [piece.offset for piece in sequence] == [
            0,
            *accumulate(piece.length for piece in sequence[:-1]),
        ]
    return [
        sequence[-1].offset + sequence[-1].length for sequence in sequences.values()
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
            "".join
        ),
        max_size=5,
    )
)
def test_word_encoder_matches_reference(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_differencing_matches_naive_implementation():
    rng = random.Random(16)
    for num_bins in (1, 2, 3, 7, 40):
        sizes = [rng.randrange(1, 10**9) for _ in range(30)]
        partials = [[size] + [0] * (num_bins - 1) for size in sizes]
        while len(partials) > 1:
            partials.sort(key=lambda loads: max(loads) - min(loads))
            partials.append(
                [
                    a + b
                    for a, b in zip(
                        sorted(partials.pop()), sorted(partials.pop(), reverse=True)
                    )
                ]
            )
        bins = partition(dict(enumerate(sizes)), num_bins)
        assert sorted(load for load, _ in bins) == sorted(filter(None, partials[0]))
        assert all(load == sum(sizes[item] for item in items) for load, items in bins)


def test_fit_adds_bins_when_capacity_is_exceeded():
    assert sorted(load for load, _ in fit([4] * 5, capacity=10)) == [4, 8, 8]
    assert fit([], capacity=10) == []
    with pytest.raises(ValueError, match="capacity"):
        fit([11], capacity=10)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_splitting_minimises_sequence_count_and_preserves_tokens(sizes):
    pieces = [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]
    sequences = pack_pieces(pieces, capacity=20, max_padding=0)
    assert len(sequences) == -(-sum(sizes) // 20)
    assert all(
        sum(len(piece.ids) for piece in sequence) <= 20 for sequence in sequences
    )
    packed = [piece for sequence in sequences for piece in sequence]
    assert all(len(piece.ids) and piece.ids[0] == piece.start for piece in packed)
    assert sorted((p.doc_id, id_) for p in packed for id_ in p.ids) == [
        (p.doc_id, id_) for p in pieces for id_ in p.ids
    ]


def test_query_packs_every_token_once_with_little_padding(spark):
    rows = read_sample_rows(size="sf0.01")
    ids_by_doc = {
        row["doc_id"]: np.array(token_ids, "<u4")
        for row, token_ids in zip(rows, encode_documents(rows))
    }
    pieces = (
        packed_sequences(spark, sample_data_dir("sf0.01"))
        .orderBy("doc_id", "start")
        .collect()
    )
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) >= 0.99 * 2048 * len(lengths)
    assert len(pieces) < 1.2 * sum(
        -(-len(token_ids) // 2048) for token_ids in ids_by_doc.values()
    )


def test_packs_edge_case_documents_across_multiple_pools(spark):
    rows = make_edge_case_documents()
    pieces = pack_documents(
        make_df(spark, rows), capacity=128, pool_pieces=50
    ).collect()
    actual, expected = Counter(), Counter()
    for piece in pieces:
        actual.update(
            (piece.doc_id, *indexed_token)
            for indexed_token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
        )
    for row, token_ids in zip(rows, encode_documents(rows)):
        expected.update(
            (row["doc_id"], *indexed_token) for indexed_token in enumerate(token_ids)
        )
    assert actual == expected
    assert max(get_sequence_lengths(pieces)) <= 128
