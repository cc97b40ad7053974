"""Near-duplicate detection with SimHash (Charikar, STOC 2002): group texts whose fingerprints differ in few bits."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components, assign_representatives
from tallyhouse.llm.expressions import indexes, let, split_words
from tallyhouse.llm.joins import broadcast_if_small, salted_join
from tallyhouse.llm.pigeonhole import BITS, find_hamming_pairs
from tallyhouse.llm.tasks import unpack_list_array, batch_ranges
from tallyhouse.operators.frames import prevent_filter_pushdown, project, aggregate_by
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shipping import ship_library

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_HASHES_PER_SLICE = 1 << 16


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` (the group's smallest id) for each input row.

    Groups are the connected components formed by linking fingerprints that differ in at most ``distance`` bits.
    Only ASCII letters are lower-cased. A text shorter than a shingle counts as one shingle, a null text or one with
    no words has fingerprint 0, and tied bits are 0. Texts are not truncated. Grouping depends only on the text, so
    duplicate rows and ids are all returned, and a group whose ids are all null has a null ``component_id``. Other
    columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(
        _with_fingerprint(documents, shingle_words, "doc_id"), "fingerprints"
    )
    groups = _find_group_representatives(fingerprints, "doc_id", distance)
    joined = salted_join(fingerprints, groups, "fingerprint", "doc_id", "left")
    return project(
        joined, "doc_id", "fingerprint", component_id="coalesce(first, doc_id)"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text, and remaining ties arbitrarily. All columns are preserved regardless
    of their names. Texts are not materialized, and are shuffled only if there are many rows to drop.
    """
    sort_key = (
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS variant) AS place"
    )
    fingerprints = materialize(
        _with_fingerprint(documents, shingle_words, sort_key), "fingerprints"
    )
    grouped = salted_join(
        fingerprints,
        _find_group_representatives(fingerprints, "place", distance),
        "fingerprint",
        "place",
    )
    key_stats = aggregate_by(
        grouped, ["place"], is_first="every(place = first)", copies="count(*)"
    )
    duplicate_keys = materialize(
        key_stats.filter("NOT is_first OR copies > 1"), "later-copies"
    )

    keyed = project(documents, sort_key, carried="struct(*)")
    deduped = keyed.join(broadcast_if_small(duplicate_keys), "place", "left_anti")
    tied_keys = duplicate_keys.filter("is_first")
    if not tied_keys.isEmpty():
        deduped = deduped.union(
            keyed.join(
                broadcast_if_small(tied_keys), "place", "left_semi"
            ).dropDuplicates(["place"])
        )
    return deduped.select("carried.*")


def majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bitwise majority of each list of 64-bit hashes: the bits set in more than half of them."""
    values, offsets = unpack_list_array(hashes)
    sizes = np.diff(offsets)
    fingerprints = np.zeros(len(sizes), np.int64)
    non_empty_rows = np.flatnonzero(sizes)
    for start, end in batch_ranges(sizes[non_empty_rows], _HASHES_PER_SLICE):
        rows = non_empty_rows[start:end]
        batch_hashes = values[offsets[rows[0]] : offsets[rows[-1] + 1]]
        for bit in range(BITS):
            bit_counts = np.add.reduceat(
                (batch_hashes >> bit) & 1, offsets[rows] - offsets[rows[0]]
            )
            fingerprints[rows] |= (2 * bit_counts > sizes[rows]).astype(np.int64) << bit
    return pa.array(fingerprints)


def _with_fingerprint(
    documents: DataFrame, shingle_words: int, key_expr: str
) -> DataFrame:
    ship_library(documents.sparkSession)
    shingle = f"concat_ws(' ', {', '.join(f'get(_words, _at + {offset})' for offset in range(shingle_words))})"
    starts = indexes(
        f"greatest(size(_words) - {shingle_words - 1}, least(size(_words), 1))"
    )
    lowercased = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    hashes = let(
        f"transform({starts}, _at -> xxhash64({shingle}))",
        _words=split_words(lowercased),
    )
    hashed = prevent_filter_pushdown(
        project(documents, key_expr, hashes=hashes), "hashes"
    )
    return hashed.withColumn(
        "fingerprint", F.arrow_udf(majority_bits, "long")("hashes")
    ).drop("hashes")


def _find_group_representatives(
    fingerprints: DataFrame, order_col: str, distance: int
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to its own ``copies`` and the group's ``first`` by ``order_col``."""
    distinct = aggregate_by(
        fingerprints, ["fingerprint"], first=f"min({order_col})", copies="count(*)"
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    components = connected_components(find_hamming_pairs(distinct, distance))
    groups = assign_representatives(
        distinct.withColumnRenamed("fingerprint", "node"), components
    )
    return materialize(
        groups.withColumnRenamed("node", "fingerprint"), "fingerprint-groups"
    )
