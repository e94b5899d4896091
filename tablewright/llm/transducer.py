"""A minimal acyclic transducer from words to their token ids, stored for memory mapping.

Each id is emitted on the earliest arc that determines it, which lets words with a common suffix
share states (Mihov and Maurel, 2001).

The file is an array of 32-bit integers: the sizes of four arrays and the start state, then the
arrays. The arcs of all states are interleaved so that the arc for a byte is stored at slot
``state + byte``, which belongs to that state if its label is that byte.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np

from tablewright.llm.arrays import lengths_to_offsets, concat_ranges

_END_OF_WORD = 256

# (input label, output index, target state index)
_Arc = tuple[int, int, int]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a mapping of short words to token ids into a serialized transducer."""
    states, outputs = build_minimal_states(lexicon)
    bases = _assign_base_offsets(states)
    labels = np.full(max(bases) + _END_OF_WORD + 1, -1)
    actions = np.zeros((len(labels), 2), np.int64)
    arcs = [
        (base + arc[0], *arc) for base, state in zip(bases, states) for arc in state
    ]
    slots, arc_labels, output_indices, targets = (
        np.array(arcs, np.int64).reshape(-1, 4).T
    )
    labels[slots] = arc_labels
    actions[slots] = np.column_stack([np.take(bases, targets), output_indices])
    ids = np.fromiter(chain.from_iterable(outputs), np.int64)
    sections = [
        labels,
        actions.ravel(),
        lengths_to_offsets(np.array([len(output) for output in outputs])),
        ids,
    ]
    return (
        np.concatenate([[*map(len, sections), bases[-1]], *sections])
        .astype("<i4")
        .tobytes()
    )


def build_minimal_states(
    lexicon: Mapping[bytes, Sequence[int]],
) -> tuple[list[tuple[_Arc, ...]], list[tuple[int, ...]]]:
    """Return the arcs of each distinct state (start state last) and the distinct outputs."""
    states, outputs = {(): 0}, {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for byte, group in groupby(entries, lambda entry: entry[0][depth : depth + 1]):
            group = list(group)
            prefix_ids = (
                commonprefix([ids for _, ids in group])
                if len(group) > 1
                else group[0][1]
            )
            output_index = outputs.setdefault(prefix_ids[n_emitted:], len(outputs))
            if byte:
                arcs.append(
                    (
                        byte[0],
                        output_index,
                        build_state(group, depth + 1, len(prefix_ids)),
                    )
                )
            else:
                arcs.append((_END_OF_WORD, output_index, 0))
        return states.setdefault(tuple(arcs), len(states))

    build_state(sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0)
    return list(states), list(outputs)


class Transducer:
    """A compiled lexicon, memory-mapped so that all workers on a machine share the file's pages."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, "<i4", "r"))
        self._start = buffer[4]
        sections = np.split(buffer[5:], np.cumsum(buffer[:3]))
        self._labels, actions, self._output_offsets, self._ids = sections
        self._actions = actions.reshape(-1, 2)

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a batch of words in order, and the count per word (0 if unknown)."""
        n_words = len(offsets) - 1
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
        word_indices = np.arange(n_words)
        positions = offsets[:-1] + word_indices
        states = np.full(n_words, self._start)
        accepted = np.zeros(n_words, bool)
        output_words = [word_indices[:0]]
        outputs = [states[:0]]
        while word_indices.size:
            labels = symbols[positions]
            slots = states + labels
            has_arc = self._labels[slots] == labels
            is_end = labels == _END_OF_WORD
            states, output_indices = self._actions.take(slots, axis=0).T
            emitting = np.flatnonzero(has_arc & (output_indices > 0))
            output_words.append(word_indices[emitting])
            outputs.append(output_indices[emitting])
            accepted[word_indices[has_arc & is_end]] = True
            active = np.flatnonzero(has_arc & ~is_end)
            word_indices = word_indices[active]
            positions = positions[active] + 1
            states = states[active]

        output_words = np.concatenate(output_words)
        outputs = np.concatenate(outputs)
        valid = np.flatnonzero(accepted[output_words])
        valid = valid[np.argsort(output_words[valid], kind="stable")]
        starts = self._output_offsets[outputs[valid]]
        lengths = self._output_offsets[outputs[valid] + 1] - starts
        counts = np.bincount(output_words[valid], lengths, n_words).astype(np.int64)
        return self._ids[concat_ranges(starts, lengths)], counts


def _assign_base_offsets(states: list[tuple[_Arc, ...]]) -> list[int]:
    """Assign each state the next base offset at which its arcs collide with no occupied slot."""
    bases, base, occupied_mask = [], 0, 0
    for arcs in states:
        arc_mask = sum(1 << label for label, _, _ in arcs)
        while occupied_mask & arc_mask:
            base, occupied_mask = base + 1, occupied_mask >> 1
        bases.append(base)
        base = base + 1
        occupied_mask = (occupied_mask | arc_mask) >> 1
    return bases
