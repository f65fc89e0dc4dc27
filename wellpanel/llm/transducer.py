"""A minimal acyclic transducer from words to id sequences, stored as a flat memory-mappable array.

Ids are emitted as soon as the input prefix determines them, and equivalent states are merged, so
words share suffixes as well as prefixes (Mihov and Maurel, 2001).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby

import numpy as np

from wellpanel.llm import arrays

MAX_WORD_BYTES = 64

# Each arc consumes a byte or the end-of-word symbol. Arcs are sorted by state and symbol.
_END_SYMBOL = 256
_N_SYMBOLS = 257

_Entry = tuple[bytes, tuple[int, ...]]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialise a transducer for words of at most :data:`MAX_WORD_BYTES` bytes."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for byte, group in groupby(
            entries, key=lambda entry: entry[0][depth : depth + 1]
        ):
            child_entries = list(group)
            output_prefix = _longest_common_prefix([ids for _, ids in child_entries])
            target = (
                build_state(child_entries, depth + 1, len(output_prefix)) if byte else 0
            )
            arcs.append(
                (byte[0] if byte else _END_SYMBOL, output_prefix[n_emitted:], target)
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start_state = build_state(
        sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0
    )
    arcs = [(state, *arc) for state_arcs, state in states.items() for arc in state_arcs]
    sections = [
        [start_state, len(arcs)],
        [state * _N_SYMBOLS + symbol for state, symbol, _, _ in arcs],
        [target for *_, target in arcs],
        arrays.lengths_to_offsets(
            np.array([len(output) for _, _, output, _ in arcs], int)
        ),
        chain.from_iterable(output for _, _, output, _ in arcs),
    ]
    return np.fromiter(chain(*sections), "<i8").tobytes()


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a host share its pages."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, "<i8", mode="r"))
        self._start, self.n_arcs = buffer[:2]
        splits = np.cumsum([self.n_arcs, self.n_arcs, self.n_arcs + 1])
        self._keys, self._targets, self._output_bounds, self._outputs = np.split(
            buffer[2:], splits
        )

    def look_up(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up a batch of words. Return the id count per word (0 if unknown) and the flat ids."""
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END_SYMBOL)
        symbol_offsets = offsets + np.arange(len(offsets))
        arc_by_position = np.full(len(symbols), -1)
        positions = symbol_offsets[:-1]
        states = np.full(len(positions), self._start)
        while len(positions):
            arcs, found = arrays.search_sorted(
                self._keys, states * _N_SYMBOLS + symbols[positions]
            )
            arc_by_position[positions[found]] = arcs[found]
            is_active = found & (symbols[positions] != _END_SYMBOL)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        n_arcs = np.diff(symbol_offsets) * (
            arc_by_position[symbol_offsets[1:] - 1] >= 0
        )
        arcs = arc_by_position[arrays.concat_ranges(symbol_offsets[:-1], n_arcs)]
        output_starts = self._output_bounds[arcs]
        lengths = self._output_bounds[arcs + 1] - output_starts
        n_ids = arrays.segment_sums(lengths, arrays.lengths_to_offsets(n_arcs))
        return n_ids, self._outputs[arrays.concat_ranges(output_starts, lengths)]


def _longest_common_prefix(sequences: list[tuple[int, ...]]) -> tuple[int, ...]:
    prefix, largest = min(sequences), max(sequences)
    while largest[: len(prefix)] != prefix:
        prefix = prefix[:-1]
    return prefix
