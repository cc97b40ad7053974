"""Pipeline from raw documents to packed training sequences. Each stage is materialized before the next reads it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import WHITE_SPACE
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import piece_manifest, read_corpus
from tallyhouse.llm.repeats import with_deduplicated_text
from tallyhouse.llm.sanitising import with_sanitised_text
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources.scratch import materialize_stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages duplicated from earlier documents, and drop any document left blank."""
    return _with_char_count(with_deduplicated_text(docs)).filter(
        F.col("text").rlike(f"[^{WHITE_SPACE}]")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers (PII), and generalize or remove terms that could reveal them."""
    return _with_char_count(with_sanitised_text(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return a manifest of each chunk's position."""
    return piece_manifest(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, dropping each stage's temporary tables once it is saved.

    The first stage drops null, empty and short texts, and the second deduplicates rows. Other columns are
    preserved until packing, null ids are passed through, and an empty table produces an empty manifest.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_stage(partial(stage, spark, docs, sf_dir), name)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
