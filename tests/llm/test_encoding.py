"""Test encoding, decoding and token counting against the ``tokenizers`` library."""

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.byte_bpe import ByteBpe
from tallyhouse.llm.encoding import build_lexicon, decode_documents, encode_documents
from tallyhouse.llm.queries import encoding_digests, token_counts_after_masking
from tallyhouse.llm.token_counts import SumTree, apply_edits, count_tokens
from tallyhouse.llm.transducer import Lexicon, compile_lexicon
from tallyhouse.llm.vocabulary import BYTE_BPE, WORD_BPE, tokenizer_path
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    make_df,
)
from tests.support import sample_data_dir, values

FRAGMENTS = [
    *"   \n\n\t\u00a0\u3000\x1c\x85'''stdma1٣!.é😀",
    "re",
    "ll",
    "the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TRICKY_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)
EDITS_SCHEMA = "array<struct<start: int, end: int, replacement: string>>"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path(BYTE_BPE)))


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(tokenizer_path(BYTE_BPE))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def load_mapped_lexicon(directory, compiled: bytes) -> Lexicon:
    (directory / "lexicon").write_bytes(compiled)
    return Lexicon(str(directory / "lexicon"))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TRICKY_TEXT, max_size=6))
def test_encoding_matches_reference_and_round_trips(library, codec, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [encode_text(library, text) for text in texts]
    assert codec.decode(encoded).to_pylist() == texts


def test_bpe_merges_match_reference_across_word_lengths(library, codec):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in range(140)
        for alphabet in ("a", "ab", "ther", "=-", "é")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encode_text(library, text) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(tokenizer_path(WORD_BPE))


def test_lexicon_lookup_matches_compiled_entries(tmp_path):
    rng = random.Random(11)
    words = [
        bytes(rng.choices(b"ab\x00\xff", k=rng.randint(0, 6))) for _ in range(1000)
    ]
    entries = {word: rng.choices(range(3), k=rng.randint(0, 3)) for word in words[:400]}
    is_known, ids = load_mapped_lexicon(tmp_path, compile_lexicon(entries)).look_up(
        pa.array(words)
    )
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries.get(word, []) for word in words]


def test_lexicon_shares_suffix_states(tmp_path):
    stems = [b"walk", b"talk", b"balk"]
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    entries = {
        stem + suffix: [n, *ids]
        for n, stem in enumerate(stems)
        for suffix, ids in suffixes.items()
    }
    num_letter_states = len("walk") + len("e") + len("ing")
    assert load_mapped_lexicon(
        tmp_path, compile_lexicon(entries)
    ).states == num_letter_states + len(["start", "end"])


def test_lexicon_contains_most_frequent_words(spark, tmp_path):
    compiled = build_lexicon(
        make_df(
            spark, make_documents([" often often tie", " often rare tie also also"])
        ),
        words=2,
    )
    is_known, _ = load_mapped_lexicon(tmp_path, compiled).look_up(
        pa.array([b" often", b" also", b" tie", b" rare"])
    )
    assert is_known.tolist() == [True, True, False, False]


def test_edge_case_documents_round_trip_with_known_and_unseen_words(spark, library):
    rows = make_edge_case_documents() + make_documents(
        ["<|endoftext|>" * 900, " " * 50_000]
    )
    documents_df = make_df(spark, rows)
    encoded_df = encode_documents(documents_df, build_lexicon(documents_df, words=300))
    actual = Counter((doc_id, *ids) for doc_id, ids in values(encoded_df))
    assert actual == Counter(
        (row["doc_id"], *encode_text(library, row["text"])) for row in rows
    )
    assert Counter(values(decode_documents(encoded_df))) == Counter(
        (row["doc_id"], row["text"] or "") for row in rows
    )


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    rng = random.Random(12)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 60_000], k=rng.randint(0, 9))
        for _ in range(300)
    ]
    encoded_df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, 64, -1]]), "doc_id long, ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert values(decode_documents(encoded_df).orderBy("doc_id"), "text") == [
        *expected,
        "",
        "a",
    ]


def test_query_hashes_token_ids_and_decoded_text(spark, library):
    def make_expected_row(doc_id: int, text: str) -> tuple:
        ids = encode_text(library, text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )

    expected = {
        make_expected_row(row["doc_id"], row["text"]) for row in read_sample_rows()
    }
    assert set(values(encoding_digests(spark, sample_data_dir("sf0.001")))) == expected


def test_token_counts_match_reference_after_multiple_rounds_of_random_edits(
    spark, library
):
    rng = random.Random(13)

    def make_random_text(max_fragments: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = [make_random_text(150) for _ in range(200)]
    counts_df = count_tokens(make_df(spark, make_documents(texts)), leaf_bytes=8)
    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 4)))
            doc_edits = [
                (a, min(b, a + rng.choice([0, 1, 3, 99])), make_random_text(12))
                for a, b in zip(offsets[::2], offsets[1::2])
            ]
            for start, end, replacement in reversed(doc_edits):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
            edits.append((doc_id, doc_edits))
        edits = spark.createDataFrame(edits, f"doc_id long, edits {EDITS_SCHEMA}")
        counts_df = apply_edits(counts_df.join(edits, "doc_id"), leaf_bytes=8)

    for row, text in zip(counts_df.orderBy("doc_id").collect(), texts, strict=True):
        assert (row.text, row.n_tokens, row.char_tree[0]) == (
            text,
            len(encode_text(library, text)),
            len(text),
        )
        assert (
            row.token_tree
            == SumTree.of(row.token_tree[len(row.token_tree) // 2 :]).nodes
        )


def test_edit_reencodes_only_nearby_text(spark, library):
    text = generate_text("long", 50_000)
    counts_df = count_tokens(make_df(spark, make_documents([text])))
    edited_df = apply_edits(
        counts_df.selectExpr(
            "*",
            f"CAST(array((100000, 100010, 'new words')) AS {EDITS_SCHEMA}) AS edits",
        )
    )
    [(tokens_before, tokens_after, reencoded_chars)] = values(
        edited_df, "tokens_before", "n_tokens", "reencoded_chars"
    )
    assert tokens_before == len(encode_text(library, text))
    assert tokens_after == len(
        encode_text(library, f"{text[:100_000]}new words{text[100_010:]}")
    )
    assert reencoded_chars < 600


def test_apply_edits_handles_edge_case_documents_and_malformed_edits(spark, library):
    rows = make_edge_case_documents()
    edits_sql = "array((999999, 0, '!'), NULL, (NULL, 1, 'x'), (-5, 2, NULL), (1, 3, 'A'), (1, 1, 'B'))"
    counts_df = count_tokens(make_df(spark, rows))
    edited_df = apply_edits(
        counts_df.selectExpr(
            "*", f"if(doc_id = -9, NULL, CAST({edits_sql} AS {EDITS_SCHEMA})) AS edits"
        )
    )
    expected_texts = [
        row["text"] if row["doc_id"] == -9 else f"AB{(row['text'] or '')[3:]}!"
        for row in rows
    ]
    assert Counter(
        values(edited_df, "doc_id", "text", "tokens_before", "n_tokens")
    ) == Counter(
        (
            row["doc_id"],
            text,
            len(encode_text(library, row["text"])),
            len(encode_text(library, text)),
        )
        for row, text in zip(rows, expected_texts)
    )


def test_query_counts_tokens_before_and_after_masking(spark, library):
    actual = token_counts_after_masking(spark, sample_data_dir("sf0.001")).collect()
    assert {row[:2] for row in actual} == {
        (row["doc_id"], len(encode_text(library, row["text"])))
        for row in read_sample_rows()
    }
    assert all(
        row.reencoded_chars or row.n_tokens_masked == row.n_tokens for row in actual
    )
    assert any(row.n_tokens_masked < row.n_tokens for row in actual)
