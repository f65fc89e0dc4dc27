"""Per-shard suffix and longest common prefix (LCP) arrays, and merging of runs across shards."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wellpanel.llm.arrays import changes, search_sorted

# Two ranks and a position are packed into one 64-bit sort key.
_FIELD_BITS = 21
MAX_SHARD_BYTES = 2**_FIELD_BITS - 1
_LANE_BYTES = 64

# The location of a window. A negative start marks a window that is already known to repeat.
LOCATION_DTYPE = np.dtype([("digest", "V16"), ("start", np.int64)])


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offset of every suffix of ``data``, in lexicographic order of the suffixes.

    Uses the prefix doubling of Larsson and Sadakane (2007). Suffixes with the same first ``depth``
    bytes form a group, whose rank is its position in the array. Each pass sorts only the groups
    that still have several members, by the rank ``depth`` bytes further on, which doubles the
    depth.
    """
    n = len(data)
    if n > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds {MAX_SHARD_BYTES} bytes at most, not {n}")
    # Pack four bytes as nine-bit symbols, so that the end of the data sorts before a zero byte.
    symbols = np.append(np.frombuffer(data, np.uint8) + np.int64(1), [0, 0, 0])
    keys = symbols[:-3] << 27 | symbols[1:-2] << 18 | symbols[2:-1] << 9 | symbols[3:]
    suffix_array = np.empty(n, np.int64)
    rank = np.zeros(n + 1, np.int64)
    slots = suffixes = np.arange(n)
    depth = 4
    while len(slots):
        packed = np.sort(keys << _FIELD_BITS | suffixes)
        suffixes = packed & MAX_SHARD_BYTES
        is_group_start = changes(packed >> _FIELD_BITS)
        group_rank = np.maximum.accumulate(slots * is_group_start) + 1
        suffix_array[slots], rank[suffixes] = suffixes, group_rank
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_rank[tied] << _FIELD_BITS | rank.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def build_lcp_array(data: bytes, suffix_array: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, up to ``limit``.

    Uses the algorithm of Kasai et al. (2001): in position order, the LCP drops by at most one byte
    from one suffix to the next, so comparison resumes there. For vectorisation, the data is split
    into lanes that advance in lockstep.
    """
    n = len(data)
    predecessors = np.empty(n, np.int64)
    predecessors[suffix_array] = np.append(n, suffix_array[:-1])
    padded = np.frombuffer(data + bytes(limit + 1), np.uint8)
    windows = sliding_window_view(padded, limit + 1)
    lcp_by_position = np.empty(n, np.int64)
    lcp = np.zeros(n, np.int64)
    for step in range(min(_LANE_BYTES, n)):
        starts = np.arange(step, n, _LANE_BYTES)
        prev_starts = predecessors[starts]
        max_lcp = np.minimum(n - np.maximum(starts, prev_starts), limit)
        lcp = np.minimum(lcp[: len(starts)], max_lcp)
        lcp += (lcp < max_lcp) & (padded[starts + lcp] == padded[prev_starts + lcp])
        unresolved = np.flatnonzero(
            (lcp < max_lcp) & (padded[starts + lcp] == padded[prev_starts + lcp])
        )
        mismatches = windows[starts[unresolved]] != windows[prev_starts[unresolved]]
        mismatches[:, limit] = True
        lcp[unresolved] = np.minimum(mismatches.argmax(axis=1), max_lcp[unresolved])
        lcp_by_position[starts] = lcp
        lcp = np.maximum(lcp - 1, 0)
    return lcp_by_position[suffix_array]


class Run(NamedTuple):
    """A sorted run of distinct, equal-length windows and their :data:`LOCATION_DTYPE` locations."""

    windows: np.ndarray
    places: np.ndarray


def find_repeats_across_runs(runs: Iterable[Run]) -> Iterator[np.ndarray]:
    """Merge runs by binary search, and yield the locations of windows found in more than one.

    Runs of similar length are merged first and windows are deduplicated, so memory scales with
    the number of distinct windows rather than the number of runs.
    """
    stack: list[Run] = []
    for run in runs:
        stack.append(run)
        while len(stack) > 1 and len(stack[-2].windows) <= 2 * len(stack[-1].windows):
            yield _merge_last_two_runs(stack)
    while len(stack) > 1:
        yield _merge_last_two_runs(stack)


def _merge_last_two_runs(stack: list[Run]) -> np.ndarray:
    right, left = stack.pop(), stack.pop()
    idx, found = search_sorted(left.windows, right.windows)
    repeated = np.concatenate([left.places[idx[found]], right.places[found]])
    left.places["start"][idx[found]] = -1
    stack.append(
        Run(*(np.insert(a, idx[~found], b[~found]) for a, b in zip(left, right)))
    )
    return repeated[repeated["start"] >= 0]
