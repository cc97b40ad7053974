"""Substring deduplication: remove later occurrences of paragraphs and passages from documents.

A paragraph is one line. Near-duplicate paragraphs of any length are found by MinHash banding, verified by exact Jaccard
similarity and clustered. All but the first in a cluster are duplicates. Adjacent duplicates are removed if their
combined length is sufficient, so an edited passage of short paragraphs is removed but an isolated common line is kept.

Paragraph matching misses passages that were pasted mid-paragraph or rewrapped. Every sliding window of words is
therefore also hashed to a single MinHash, its anchor. Adjacent windows usually share an anchor, so there are few of
them. Windows with colliding anchors are then checked for equality.

Texts are shuffled twice: to fetch the candidates and to remove the spans. All steps in between use 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.banding import TILE_SETS, Banding, cluster_candidates, collisions
from tallyhouse.llm.components import assign_representatives
from tallyhouse.llm.hashed_words import HashedWords
from tallyhouse.llm.joins import salted_join
from tallyhouse.llm.spans import replace_spans
from tallyhouse.llm.tasks import (
    Batches,
    is_first,
    unpack_list_array,
    build_list_array,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from tallyhouse.operators.frames import (
    prevent_filter_pushdown,
    extend,
    project,
    union_by_name,
    aggregate_by,
)
from tallyhouse.sources.scratch import materialize

# Composite key that identifies and orders documents: the id (nulls last), then a hash of the text.
_DOC_SORT_KEYS = {
    "rank": f"coalesce(bigint(doc_id), {2**63 - 1})",
    "variant": "xxhash64(text)",
}
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class DedupSettings:
    """Settings for removing duplicate paragraphs and passages that span at least ``least_words`` consecutive words.

    Paragraphs are compared by shingles of ``shingle_words`` words, or by exact match if shorter than that. Banding uses
    at most ``max_hashes`` hashes to reach ``recall`` for pairs at exactly ``similarity``, and more for closer pairs.
    ``anchor_words`` is the shingle length for a window's MinHash and ``tile_sets`` is the number of paragraphs compared
    at a time; neither affects recall.
    """

    least_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.99
    max_hashes: int = 64
    anchor_words: int = 20
    tile_sets: int = TILE_SETS

    def __post_init__(self):
        if max(self.shingle_words, self.anchor_words) > self.least_words:
            raise ValueError(
                "Shingles and anchors cannot be longer than the shortest repeat"
            )


def remove_duplicate_spans(
    documents: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and ``cuts`` (``start`` and ``end`` code point offsets) for each row.

    A paragraph is a duplicate if its cluster contains an earlier paragraph from any document. A passage is a duplicate
    if the same word sequence starts earlier in any document, including its own, ignoring whitespace. Occurrences are
    ordered by id (nulls last), then text hash, then position. Each duplicate run of at least ``least_words`` words is
    removed, and the surrounding whitespace is kept. A phrase repeated back to back is reduced to one copy.

    Null and empty texts are returned unchanged, and texts are processed in full. Rows with the same id and text count
    as one document and each get its result. Other columns are ignored, and empty input gives empty output.
    """
    return project(
        _deduplicate_text(documents.select("doc_id", "text"), settings),
        "carried.doc_id",
        "text",
        "cuts",
    )


def with_deduplicated_text(
    documents: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_duplicate_spans``, preserving all rows and all columns regardless of name."""
    deduplicated = _deduplicate_text(documents, settings)
    return deduplicated.select(
        deduplicated["carried"].withField("text", deduplicated["text"]).alias("carried")
    ).select("carried.*")


def _deduplicate_text(documents: DataFrame, settings: DedupSettings) -> DataFrame:
    keyed_docs = project(documents, carried="struct(*)", **_DOC_SORT_KEYS)
    texts = project(keyed_docs, *_DOC_SORT_KEYS, text="coalesce(carried.text, '')")
    sketches = materialize(_build_sketches(texts, settings), "paragraph-sketches")
    paragraphs = project(sketches, *_DOC_SORT_KEYS, "inline(paragraphs)")
    distinct_paragraphs = aggregate_by(
        paragraphs,
        ["digest"],
        first="min(struct(rank, variant, word))",
        copies="count(*)",
        buckets="first(buckets)",
    )
    distinct_paragraphs = materialize(distinct_paragraphs, "distinct-paragraphs")
    lsh_collisions = collisions(distinct_paragraphs)

    candidates = _collect_by_document(
        anchors=_find_shared_anchors(sketches),
        digests=project(
            distinct_paragraphs.join(lsh_collisions, "digest", "left_semi"),
            "first.rank",
            "first.variant",
            item="digest",
        ),
    )
    candidate_hashes = materialize(
        _extract_candidate_hashes(
            texts.join(candidates, list(_DOC_SORT_KEYS)), settings
        ),
        "colliding-text",
    )
    shingle_sets = project(
        project(candidate_hashes, "inline(paragraphs)"),
        "digest",
        shingles="array_distinct(shingles)",
    )
    clusters = cluster_candidates(
        lsh_collisions,
        shingle_sets.dropDuplicates(["digest"]),
        settings.similarity,
        settings.tile_sets,
    )

    matches = _collect_by_document(
        anchors=project(candidates, *_DOC_SORT_KEYS, item="explode(anchors)"),
        own_windows=_first_window_occurrences(candidate_hashes),
        later_paragraphs=_find_duplicate_paragraphs(
            paragraphs, distinct_paragraphs, clusters
        ),
    )
    find_spans_udf = F.arrow_udf(
        lambda match_data: _find_duplicate_spans(match_data, settings), _SPANS_TYPE
    )
    udf_input = "struct(nvl2(anchors, coalesce(carried.text, ''), '') AS text, anchors, own_windows, later_paragraphs)"
    with_spans = keyed_docs.join(matches, list(_DOC_SORT_KEYS), "left").select(
        "carried", find_spans_udf(F.expr(udf_input)).alias("cuts")
    )
    deduplicated_text = replace_spans(
        "carried.text",
        "transform(cuts, _cut -> struct(_cut.start, _cut.end, '' AS replacement))",
    )
    return prevent_filter_pushdown(
        extend(
            with_spans, text=f"if(size(cuts) > 0, {deduplicated_text}, carried.text)"
        ),
        "text",
        "cuts",
    )


def _build_sketches(texts: DataFrame, settings: DedupSettings) -> DataFrame:
    """Compute each document's window anchors, and the position, digest and LSH buckets of its paragraphs."""
    banding = Banding.tuned(settings.similarity, settings.recall, settings.max_hashes)

    def sketch_batches(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_text_size(batches):
            words = HashedWords(batch["text"])
            windows, anchors = _anchored_windows(words, settings)
            emit_mask = is_first(anchors) | is_first(windows - np.arange(len(windows)))
            is_duplicate = _is_duplicate_in_row(
                words.phrases(windows, settings.least_words), words.by_text(windows)
            )
            # A phrase repeated back to back keeps the same anchor, so also emit it at the start of each duplicate run.
            emit_mask |= is_duplicate & is_first(is_duplicate)
            line_starts, line_lengths = words.lines()
            doc_offsets = words.by_text(line_starts)
            has_shingles = line_lengths >= settings.shingle_words
            buckets = banding.buckets(
                *_hash_shingles(
                    words,
                    line_starts[has_shingles],
                    line_lengths[has_shingles],
                    settings,
                )
            )
            fields = {
                "word": line_starts
                - np.repeat(words.text_offsets[:-1], np.diff(doc_offsets)),
                "digest": words.phrases(line_starts, line_lengths),
                "buckets": build_list_array(
                    sizes_to_offsets(has_shingles) * banding.bands, buckets.ravel()
                ),
            }
            paragraphs = build_list_array(
                doc_offsets, pa.record_batch(fields).to_struct_array()
            )
            yield batch["rank"], batch["variant"], build_list_array(
                words.by_text(windows[emit_mask]), anchors[emit_mask]
            ), paragraphs

    paragraph_type = "struct<word: int, digest: long, buckets: array<long>>"
    return map_batches(
        texts,
        sketch_batches,
        f"rank long, variant long, anchors array<long>, paragraphs array<{paragraph_type}>",
    )


def _find_shared_anchors(sketches: DataFrame) -> DataFrame:
    anchors = project(sketches, *_DOC_SORT_KEYS, item="explode(anchors)")
    shared_anchors = materialize(
        aggregate_by(anchors, ["item"], copies="count(*)").filter("copies > 1"),
        "shared-anchors",
    )
    return salted_join(anchors, shared_anchors, "item", "rank, variant")


def _extract_candidate_hashes(texts: DataFrame, settings: DedupSettings) -> DataFrame:
    """For each document, hash the windows matching ``anchors`` and the shingles of the paragraphs in ``digests``."""

    def extract_hashes(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_text_size(batches):
            words = HashedWords(batch["text"])
            candidate_windows = _candidate_windows(words, batch["anchors"], settings)
            line_starts, line_lengths = words.lines()
            digests = words.phrases(line_starts, line_lengths)
            is_candidate = _is_in_row_list(
                digests, words.by_text(line_starts), batch["digests"]
            )
            shingles, offsets = _hash_shingles(
                words, line_starts[is_candidate], line_lengths[is_candidate], settings
            )
            paragraphs = pa.record_batch(
                {
                    "digest": digests[is_candidate],
                    "shingles": build_list_array(offsets, shingles),
                }
            )
            yield (
                batch["rank"],
                batch["variant"],
                build_list_array(
                    words.by_text(candidate_windows),
                    words.phrases(candidate_windows, settings.least_words),
                ),
                build_list_array(
                    words.by_text(line_starts[is_candidate]),
                    paragraphs.to_struct_array(),
                ),
            )

    paragraph_type = "struct<digest: long, shingles: array<long>>"
    return map_batches(
        texts,
        extract_hashes,
        f"rank long, variant long, windows array<long>, paragraphs array<{paragraph_type}>",
    )


def _first_window_occurrences(candidate_hashes: DataFrame) -> DataFrame:
    """Return the first document containing each candidate window. Occurrences in other documents are duplicates."""
    windows = project(candidate_hashes, *_DOC_SORT_KEYS, item="explode(windows)")
    return project(
        aggregate_by(windows, ["item"], first="min(struct(rank, variant))"),
        "first.*",
        "item",
    )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, distinct_paragraphs: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the starting word index of each paragraph that is not the first in its cluster."""
    representatives = assign_representatives(
        project(distinct_paragraphs, "first", "copies", node="digest"), clusters
    )
    representatives = materialize(
        representatives.withColumnRenamed("node", "digest"), "first-paragraphs"
    )
    cluster_members = salted_join(
        paragraphs, representatives, "digest", "rank, variant, word"
    )
    return project(
        cluster_members.filter("struct(rank, variant, word) != first"),
        *_DOC_SORT_KEYS,
        item="word",
    )


def _collect_by_document(**named_dfs: DataFrame) -> DataFrame:
    """Materialize one row per document with the set of each input's ``item`` values. Document size bounds each set."""
    items = union_by_name(
        project(df, *_DOC_SORT_KEYS, **{name: "item"}) for name, df in named_dfs.items()
    )
    aggregated = aggregate_by(
        items,
        list(_DOC_SORT_KEYS),
        **{name: f"collect_set({name})" for name in named_dfs},
    )
    return materialize(aggregated, "document-lists")


def _find_duplicate_spans(
    match_data: pa.StructArray, settings: DedupSettings
) -> pa.Array:
    """Return each text's spans of at least ``least_words`` words covered by duplicate paragraphs or windows."""
    span_arrays = []
    for batch in rebatch_by_text_size([pa.RecordBatch.from_struct_array(match_data)]):
        words = HashedWords(batch["text"])
        candidate_windows = _candidate_windows(words, batch["anchors"], settings)
        hashes = words.phrases(candidate_windows, settings.least_words)
        doc_offsets = words.by_text(candidate_windows)
        dup_windows = candidate_windows[
            ~_is_in_row_list(hashes, doc_offsets, batch["own_windows"])
            | _is_duplicate_in_row(hashes, doc_offsets)
        ]
        line_starts, line_lengths = words.lines()
        dup_lines, offsets = unpack_list_array(batch["later_paragraphs"])
        dup_lines = dup_lines + np.repeat(words.text_offsets[:-1], np.diff(offsets))

        span_ends = np.zeros(len(words.starts), np.int64)
        span_ends[dup_windows] = dup_windows + settings.least_words
        span_ends[dup_lines] = np.maximum(
            span_ends[dup_lines],
            dup_lines + line_lengths[np.searchsorted(line_starts, dup_lines)],
        )
        span_arrays.append(
            _mask_to_spans(
                words,
                np.maximum.accumulate(span_ends) > np.arange(len(span_ends)),
                settings.least_words,
            )
        )
    return pa.concat_arrays(span_arrays)


def _mask_to_spans(
    words: HashedWords, mask: np.ndarray, min_words: int
) -> pa.ListArray:
    """Convert each text's runs of at least ``min_words`` masked words to code point spans."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[words.text_offsets] = False
    first_words = np.flatnonzero(mask & ~continues_run[:-1])
    last_words = np.flatnonzero(mask & ~continues_run[1:])
    is_long_enough = last_words - first_words + 1 >= min_words
    first_words = first_words[is_long_enough]
    last_words = last_words[is_long_enough]
    doc_offsets = words.by_text(first_words)
    text_starts = np.repeat(words.byte_offsets[:-1], np.diff(doc_offsets))
    byte_positions = np.array(
        [text_starts, words.starts[first_words], words.ends[last_words]]
    )
    continuation_bytes = np.flatnonzero((words.data & 0xC0) == 0x80)
    origin, start, end = (
        byte_positions - np.searchsorted(continuation_bytes, byte_positions)
    ).astype(np.int32)
    return build_list_array(
        doc_offsets,
        pa.record_batch(
            {"start": start - origin, "end": end - origin}
        ).to_struct_array(),
    )


def _hash_shingles(
    words: HashedWords,
    line_starts: np.ndarray,
    line_lengths: np.ndarray,
    settings: DedupSettings,
) -> tuple[np.ndarray, ...]:
    counts = line_lengths - settings.shingle_words + 1
    return words.phrases(
        concat_ranges(line_starts, counts), settings.shingle_words
    ), sizes_to_offsets(counts)


def _anchored_windows(
    words: HashedWords, settings: DedupSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's starting word index and its anchor, the minimum hash of its shingles."""
    min_hashes = words.phrases(
        np.arange(len(words.starts) - settings.anchor_words + 1), settings.anchor_words
    )
    covered = 1
    shingles_per_window = settings.least_words - settings.anchor_words + 1
    while step := min(covered, shingles_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    windows = words.windows(settings.least_words)
    return windows, min_hashes[windows]


def _candidate_windows(
    words: HashedWords, shared_anchors: pa.Array, settings: DedupSettings
) -> np.ndarray:
    windows, anchors = _anchored_windows(words, settings)
    return windows[_is_in_row_list(anchors, words.by_text(windows), shared_anchors)]


def _is_duplicate_in_row(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same row."""
    row_keyed_hashes = hashes + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(row_keyed_hashes, return_index=True)[1]] = False
    return is_duplicate


def _is_in_row_list(
    hashes: np.ndarray, offsets: np.ndarray, row_lists: pa.Array
) -> np.ndarray:
    """Return a mask of the hashes found in their row's list. Adding the row index prevents matches across rows."""

    def key_by_row(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        return pa.array(
            values + np.repeat(np.arange(len(row_lists)), np.diff(row_offsets))
        )

    return pc.is_in(
        key_by_row(hashes, offsets), key_by_row(*unpack_list_array(row_lists))
    ).to_numpy(zero_copy_only=False)
