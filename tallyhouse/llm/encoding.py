"""BPE encoding and decoding of a corpus, using a transducer lexicon of its most frequent words."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.byte_bpe import ROW_BYTES, ByteBpe, shipped_byte_bpe
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    Batches,
    select_id_and_text,
    map_batches,
    batch_ranges,
    rebatch_by_text_size,
)
from tallyhouse.llm.transducer import Lexicon, compile_lexicon
from tallyhouse.llm.vocabulary import BYTE_BPE, ship_tokenizer, tokenizer_path
from tallyhouse.operators.frames import extend, aggregate_by
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shipping import ship_file

# Words are deduplicated within a slice before encoding, so larger slices are more efficient.
_SLICE_BYTES = 3 * SLICE_BYTES


def build_lexicon(
    documents_df: DataFrame, tokenizer_file: str = BYTE_BPE, words: int = 100_000
) -> bytes:
    """Compile a lexicon of the most frequent pre-tokens in the corpus, breaking ties in ascending byte order.

    The lexicon speeds up encoding without changing any token ids, so it can be saved and reused for any corpus.
    """
    shipped_tokenizer = ship_tokenizer(documents_df.sparkSession, tokenizer_file)
    codec = ByteBpe(tokenizer_path(tokenizer_file))

    def count_pretokens(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            pretokens, _ = shipped_byte_bpe(shipped_tokenizer).pre_tokenizer.split(
                batch["text"]
            )
            yield pretokens.value_counts().flatten()

    partial_counts_df = map_batches(
        select_id_and_text(documents_df), count_pretokens, "word binary, uses long"
    )
    word_counts_df = aggregate_by(
        partial_counts_df.filter(f"length(word) <= {ROW_BYTES[-1]}"),
        ["word"],
        uses="sum(uses)",
    )
    top_words = _most_frequent_words(materialize(word_counts_df, "word-counts"), words)
    return compile_lexicon(
        dict(zip(top_words, codec.merge(pa.array(top_words, pa.binary())).to_pylist()))
    )


def encode_documents(
    documents_df: DataFrame,
    lexicon: bytes,
    tokenizer_file: str = BYTE_BPE,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id``, ``ids`` and optionally the ``decoded`` text.

    Words missing from the lexicon fall back to exact BPE merges. Special token strings in the text are encoded as
    special tokens. Null or empty text produces no token ids, and long texts and words are never truncated. Duplicate
    rows and null document ids are preserved, extra columns are ignored, and empty input produces empty output.
    """
    shipped_tokenizer = ship_tokenizer(documents_df.sparkSession, tokenizer_file)
    lexicon_file = ship_file(documents_df.sparkSession, "lexicon.bin", lexicon)

    def encode(batches: Batches) -> Iterator[list]:
        codec = shipped_byte_bpe(shipped_tokenizer)
        loaded_lexicon = Lexicon(SparkFiles.get(lexicon_file))
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            ids = codec.encode(batch["text"], loaded_lexicon)
            yield (
                [batch["doc_id"], ids, codec.decode(ids)]
                if with_decoded
                else [batch["doc_id"], ids]
            )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(select_id_and_text(documents_df), encode, schema)


def decode_documents(
    encoded_df: DataFrame, tokenizer_file: str = BYTE_BPE
) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Null arrays and null or unknown token ids produce no text."""
    shipped_tokenizer = ship_tokenizer(encoded_df.sparkSession, tokenizer_file)

    def decode(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for start, end in batch_ranges(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield batch["doc_id"][start:end], shipped_byte_bpe(
                    shipped_tokenizer
                ).decode(batch["ids"][start:end])

    return map_batches(
        encoded_df.select("doc_id", "ids"), decode, "doc_id long, text string"
    )


def _most_frequent_words(word_counts_df: DataFrame, top_k: int) -> list[bytes]:
    """Return the ``top_k`` most frequent words.

    A histogram of the counts gives a frequency cutoff. Without it, every task would return ``top_k`` candidates.
    """
    histogram_df = aggregate_by(word_counts_df, ["uses"], words="count(*)")
    ranked_df = extend(
        histogram_df, more_used="sum(words) OVER (ORDER BY uses DESC) - words"
    )
    min_frequency = (
        aggregate_by(
            ranked_df.filter(f"more_used < {top_k}"), uses="coalesce(min(uses), 0)"
        )
        .first()
        .uses
    )
    return [
        bytes(row.word)
        for row in word_counts_df.filter(f"uses >= {min_frequency}")
        .orderBy(F.desc("uses"), "word")
        .take(top_k)
    ]
