"""Queries that run the corpus operators on full tables in a data directory, replacing large outputs with digests."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.chat import format_conversations
from tallyhouse.llm.embeddings import cluster_embeddings
from tallyhouse.llm.encoding import build_lexicon, encode_documents
from tallyhouse.llm.identifiers import identifier_spans
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.repeats import remove_duplicate_spans
from tallyhouse.llm.sanitising import sanitise
from tallyhouse.llm.secret_scan import PATTERNS, scan_secrets
from tallyhouse.llm.simhash import simhash_groups
from tallyhouse.llm.spans import format_spans, drop_nested_spans
from tallyhouse.llm.token_counts import apply_edits, count_tokens
from tallyhouse.operators.frames import extend, project
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    return evaluate_quality(read_corpus(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, detected by fixed patterns and by the formats of their matches."""
    return _build_span_report(scan_secrets(read_corpus(spark, data_dir)), *PATTERNS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash_groups(read_corpus(spark, data_dir))
    return project(
        groups,
        "doc_id",
        fingerprint="format_string('%016x', fingerprint)",
        component_id="component_id",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with its loss mask spans."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def token_counts_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after PII masking."""
    token_counts = materialize(
        count_tokens(read_corpus(spark, data_dir)), "token-trees"
    )
    masked = apply_edits(
        extend(token_counts, edits=drop_nested_spans(identifier_spans("text")))
    )
    return project(
        masked,
        "doc_id",
        "tokens_before AS n_tokens",
        "n_tokens AS n_tokens_masked",
        "reencoded_chars",
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    documents = read_corpus(spark, data_dir)
    return project(
        encode_documents(documents, build_lexicon(documents), with_decoded=True),
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, along with the terms from which it could be inferred."""
    return _build_span_report(
        sanitise(read_corpus(spark, data_dir)), "email", "ip", "card", "phone"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and the first vector in its group."""
    return cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return piece_manifest(pack_documents(read_corpus(spark, data_dir)))


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without duplicates of earlier paragraphs and passages, along with the removed spans."""
    return project(
        remove_duplicate_spans(read_corpus(spark, data_dir)),
        "doc_id",
        n_cuts="bigint(size(cuts))",
        removed_chars="aggregate(cuts, 0L, (total, cut) -> total + cut.end - cut.start)",
        cuts="array_join(transform(cuts, cut -> concat_ws(':', cut.start, cut.end)), ',')",
        text="text",
    )


def piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a checksum."""
    checksum = "crc32(ids) AS ids_crc32"
    return project(
        pieces,
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _build_span_report(detections: DataFrame, *pattern_kinds: str) -> DataFrame:
    """Return per-kind counts and a digest of the spans matched by fixed patterns, plus a list of all spans."""
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in pattern_kinds
    }
    pattern_spans = format_spans(f"filter(spans, span -> span.kind IN {pattern_kinds})")
    return project(
        detections,
        "doc_id",
        **count_exprs,
        base_sha256=f"sha2({pattern_spans}, 256)",
        spans=format_spans("spans"),
    )
