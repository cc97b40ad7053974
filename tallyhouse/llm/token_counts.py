"""Incremental token counting: update counts after edits without re-encoding whole documents.

Each text is split into leaves of whole pre-tokens, and two segment trees store their character and token counts.
Splits occur only where whitespace follows non-whitespace. That is a pre-token boundary regardless of the rest of
the text, so an edit can only affect leaves that it overlaps or is within one character of.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.byte_bpe import ByteBpe, shipped_byte_bpe
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    Batches,
    select_id_and_text,
    is_first,
    map_batches,
    unpack_string_array,
    build_binary_array,
    rebatch_by_text_size,
)
from tallyhouse.llm.vocabulary import BYTE_BPE, ship_tokenizer

LEAF_BYTES = 256
_SCHEMA = "doc_id long, text string, char_tree array<int>, token_tree array<int>, n_tokens long"
_SLICE_BYTES = 3 * SLICE_BYTES


class SumTree:
    """A segment tree stored as a list in level order. Each internal node is the sum of its two children."""

    def __init__(self, nodes: list[int]):
        self.nodes = nodes

    @classmethod
    def of(cls, leaves: list[int]) -> "SumTree":
        """Build a tree from leaf values, zero-padded to a power-of-two length."""
        nodes = level = leaves + [0] * (
            (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)
        )
        while len(level) > 1:
            level = [left + right for left, right in zip(level[::2], level[1::2])]
            nodes = level + nodes
        return cls(nodes)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing ``position``."""
        node = 0
        start = 0
        first_leaf = len(self.nodes) // 2
        while node < first_leaf:
            node = 2 * node + 1
            if position >= start + self.nodes[node]:
                start, node = start + self.nodes[node], node + 1
        return node - first_leaf, start, start + self.nodes[node]

    def replace(self, start: int, end: int, values: list[int]) -> None:
        """Replace a range of leaves and update their ancestors. If the values do not fit, later leaves are shifted."""
        first_leaf = len(self.nodes) // 2
        if len(values) > end - start:
            leaves = self.nodes[first_leaf:]
            self.nodes = self.of(
                [*leaves[:start], *values, *filter(None, leaves[end:])]
            ).nodes
            return
        for node, value in enumerate(
            values + [0] * (end - start - len(values)), first_leaf + start
        ):
            delta = value - self.nodes[node]
            while node >= 0:
                self.nodes[node] += delta
                node = (node - 1) // 2


@dataclass
class _EditRegion:
    """A range of edited leaves, its end offset, and its new text excluding the unedited suffix."""

    first_leaf: int
    end_leaf: int
    end: int
    pieces: list[str]
    copied_to: int


def count_tokens(
    documents: DataFrame, tokenizer_file: str = BYTE_BPE, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``char_tree``, ``token_tree`` and ``n_tokens`` for each input row.

    Store the result and pass it to ``apply_edits`` whenever texts change. Null text becomes an empty string with no
    tokens, and long texts are not truncated. Duplicate rows are each counted, null ids are preserved, other columns
    are ignored, and empty input gives empty output.
    """
    tokenizer_name = ship_tokenizer(documents.sparkSession, tokenizer_file)

    def count_partition(batches: Batches) -> Iterator[tuple]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            leaf_counts = _compute_leaf_counts(
                batch["text"], shipped_byte_bpe(tokenizer_name), leaf_bytes
            )
            char_trees, token_trees = (
                [SumTree.of(counts).nodes for counts in column]
                for column in zip(*leaf_counts)
            )
            yield batch["doc_id"], batch["text"], char_trees, token_trees, [
                nodes[0] for nodes in token_trees
            ]

    return map_batches(select_id_and_text(documents), count_partition, _SCHEMA)


def apply_edits(
    token_counts: DataFrame,
    tokenizer_file: str = BYTE_BPE,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Apply each row's ``edits`` to the output of ``count_tokens``, adding ``tokens_before`` and ``reencoded_chars``.

    An edit is a struct of ``start``, exclusive ``end`` and ``replacement``, with offsets in code points of the
    unedited text. Edits are applied in position order, with ties in list order, and each is clamped to the text
    remaining after earlier edits. A null replacement deletes the range; a null list, edit or position is a no-op.
    No shuffle is required.
    """
    tokenizer_name = ship_tokenizer(token_counts.sparkSession, tokenizer_file)

    def edit_partition(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            has_edits = pc.greater(batch["edits"].value_lengths(), 0).fill_null(False)
            unchanged = batch.filter(pc.invert(has_edits))
            changed = batch.filter(has_edits)
            yield [
                *unchanged.columns[:-1],
                unchanged["n_tokens"],
                np.zeros(len(unchanged), np.int64),
            ]
            if len(changed):
                yield list(
                    zip(
                        *_apply_batch_edits(
                            changed.to_pylist(),
                            shipped_byte_bpe(tokenizer_name),
                            leaf_bytes,
                        )
                    )
                )

    df = token_counts.select(
        "doc_id", "text", "char_tree", "token_tree", "n_tokens", "edits"
    )
    return map_batches(
        df, edit_partition, f"{_SCHEMA}, tokens_before long, reencoded_chars long"
    )


def _apply_batch_edits(
    rows: list[dict], tokenizer: ByteBpe, leaf_bytes: int
) -> Iterator[tuple]:
    """Re-encode the edited regions of all rows in one call, then update each row's trees."""
    plans = [
        _plan_edits(row["text"], SumTree(row["char_tree"]), row["edits"])
        for row in rows
    ]
    region_texts = [
        region_text for _, regions in plans for _, _, region_text in regions
    ]
    new_leaves = iter(
        _compute_leaf_counts(pa.array(region_texts, pa.string()), tokenizer, leaf_bytes)
    )
    for row, (text, regions) in zip(rows, plans):
        char_tree = SumTree(row["char_tree"])
        token_tree = SumTree(row["token_tree"])
        # Update right to left so that shifting leaves does not invalidate the remaining regions' indexes.
        for (start, end, _), (char_counts, token_counts) in reversed(
            list(zip(regions, new_leaves))
        ):
            char_tree.replace(start, end, char_counts)
            token_tree.replace(start, end, token_counts)
        reencoded_chars = sum(len(region_text) for _, _, region_text in regions)
        yield row["doc_id"], text, char_tree.nodes, token_tree.nodes, token_tree.nodes[
            0
        ], row["n_tokens"], reencoded_chars


def _plan_edits(
    text: str, char_tree: SumTree, edits: list[dict | None]
) -> tuple[str, list[tuple[int, int, str]]]:
    """Return the edited text and each affected leaf range with its new text."""
    valid_edits = (
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    )
    regions: list[_EditRegion] = []
    text_parts, cursor = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], cursor), len(text))
        end = min(max(edit["end"], start), len(text))
        replacement = edit["replacement"] or ""
        first_leaf, leaf_start, _ = char_tree.locate(max(start - 1, 0))
        last_leaf, _, leaf_end = char_tree.locate(max(min(end, len(text) - 1), 0))
        if not regions or regions[-1].end_leaf <= first_leaf:
            regions.append(
                _EditRegion(first_leaf, last_leaf + 1, leaf_end, [], leaf_start)
            )
        region = regions[-1]
        region.pieces += [text[region.copied_to : start], replacement]
        region.end_leaf, region.end, region.copied_to = last_leaf + 1, leaf_end, end
        text_parts += [text[cursor:start], replacement]
        cursor = end
    edited_regions = [
        (r.first_leaf, r.end_leaf, "".join(r.pieces) + text[r.copied_to : r.end])
        for r in regions
    ]
    return "".join(text_parts) + text[cursor:], edited_regions


def _compute_leaf_counts(
    texts: pa.Array, tokenizer: ByteBpe, leaf_bytes: int
) -> list[tuple[list[int], list[int]]]:
    """Return each text's per-leaf character and token counts, splitting once per ``leaf_bytes`` where possible."""
    data, offsets = unpack_string_array(texts)
    word_ends = tokenizer.pre_tokenizer.word_ends(data)
    text_start = np.repeat(offsets[:-1], np.diff(np.searchsorted(word_ends, offsets)))
    block_start = word_ends - (word_ends - text_start) % leaf_bytes
    bounds = np.union1d(
        word_ends[is_first(block_start) & (block_start > text_start)], offsets
    )
    leaves = build_binary_array(bounds, data)
    char_counts = pc.utf8_length(leaves.view(pa.string())).tolist()
    token_counts = tokenizer.encode(leaves).value_lengths().tolist()
    leaf_offsets = np.searchsorted(bounds, offsets).tolist()
    return [
        (char_counts[start:end], token_counts[start:end])
        for start, end in zip(leaf_offsets, leaf_offsets[1:])
    ]
