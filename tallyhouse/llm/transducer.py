"""A lexicon mapping words to token ids, as a minimal acyclic subsequential transducer (Mihov and Maurel, 2000).

Each id is emitted on the earliest arc that determines it. The remaining output then rarely depends on the word's
prefix, so words share suffixes as well as prefixes. The automaton is stored as one flat array, which all workers on
a machine read without copying from the same memory-mapped file.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tallyhouse.llm.tasks import (
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    unpack_string_array,
)

# An arc's input label is either a byte or the end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile the entries into a serialized transducer that ``Lexicon`` can memory-map."""
    states: dict[tuple, int] = {(): 0}
    outputs: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[tuple, tuple]], depth: int, num_emitted: int
    ) -> int:
        """Return the words' shared state after ``depth`` labels and ``num_emitted`` ids, reusing equivalent states."""
        arcs = []
        for label, group in groupby(words, key=lambda word: word[0][depth]):
            group_words = list(group)
            common_ids = commonprefix([ids for _, ids in group_words])
            target = (
                0
                if label == _END_LABEL
                else build_state(group_words, depth + 1, len(common_ids))
            )
            arcs.append(
                (
                    label,
                    target,
                    outputs.setdefault(common_ids[num_emitted:], len(outputs)),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(
        sorted(((*word, _END_LABEL), tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    arcs = [
        (state * _NUM_LABELS + label, *rest)
        for state_arcs, state in states.items()
        for label, *rest in state_arcs
    ]
    sentinel_arc = (len(states) * _NUM_LABELS, 0, 0)
    sections = [
        [start_state, len(arcs) + 1, len(outputs) + 1],
        *zip(*arcs, sentinel_arc),
        sizes_to_offsets(np.array([len(ids) for ids in outputs])),
        list(chain.from_iterable(outputs)),
    ]
    return b"".join(np.array(section, "<i8").tobytes() for section in sections)


class Lexicon:
    """A compiled lexicon, memory-mapped from a file."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i8", mode="r"))
        self._start, num_arcs, num_offsets = data[:3]
        sections = np.split(
            data[3:], np.cumsum([num_arcs, num_arcs, num_arcs, num_offsets])
        )
        self._keys, self._targets, self._outputs, self._output_offsets, self._ids = (
            sections
        )

    @property
    def states(self) -> int:
        return int(self._keys[-1]) // _NUM_LABELS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon, and their token ids. Traversal is vectorized over words."""
        data, offsets = unpack_string_array(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        active = np.arange(len(words))
        position = offsets[:-1] + active
        state = np.full(len(words), self._start)
        is_known = np.zeros(len(words), bool)
        visited_arcs = np.zeros(len(labels), np.int64)
        while len(active):
            key = state * _NUM_LABELS + labels[position]
            arc = visited_arcs[position] = np.searchsorted(self._keys, key)
            has_arc = self._keys[arc] == key
            at_end = labels[position] == _END_LABEL
            is_known[active[has_arc & at_end]] = True
            can_advance = has_arc & ~at_end
            active = active[can_advance]
            position = position[can_advance] + 1
            state = self._targets[arc[can_advance]]

        path_lengths = np.where(is_known, np.diff(offsets) + 1, 0)
        output_indexes = self._outputs[
            visited_arcs[
                concat_ranges(offsets[:-1] + np.arange(len(words)), path_lengths)
            ]
        ]
        starts = self._output_offsets[output_indexes]
        sizes = self._output_offsets[output_indexes + 1] - starts
        return is_known, build_list_array(
            sizes_to_offsets(sizes)[sizes_to_offsets(path_lengths)],
            self._ids[concat_ranges(starts, sizes)].astype(np.int32),
        )
