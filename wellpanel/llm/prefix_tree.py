"""A trie over globally ordered token sets for Jaccard similarity search."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np


class TokenSet(NamedTuple):
    """A set of ``size`` tokens. ``tokens`` lists only those shared with other sets, ascending.

    Sets with the same ``root`` are known to be in the same connected component.
    """

    tokens: list[int]
    size: int
    node: int
    root: int
    n_copies: int


class UnionFind:
    """Disjoint sets of integers, each represented by its smallest member."""

    def __init__(self) -> None:
        self._parent: dict[int, int] = {}

    def find(self, member: int) -> int:
        """Return the smallest member of the set containing ``member``."""
        root = member
        while root in self._parent:
            root = self._parent[root]
        while member != root:
            self._parent[member], member = root, self._parent[member]
        return root

    def unite(self, first: int, second: int) -> None:
        """Merge the sets containing ``first`` and ``second``."""
        low, high = sorted((self.find(first), self.find(second)))
        if low != high:
            self._parent[high] = low


@dataclass(slots=True, eq=False)
class _TrieNode:
    """A node covering ``sets[first:stop]``, which share a prefix through the end of ``edge``.

    The first ``n_ending`` sets end at this node, and the rest have at most ``longest`` more tokens.
    ``smallest`` is the minimum set size in the subtree. ``sets[first:connected]`` are known to be
    in the same connected component.
    """

    first: int
    stop: int
    edge: list[int]
    n_ending: int
    longest: int
    smallest: int
    connected: int
    children: list[_TrieNode] = field(default_factory=list)


class PrefixTree:
    """A compressed trie of token sets, in which shared prefixes are compared only once."""

    def __init__(self, sets: Iterable[TokenSet], threshold: Fraction):
        self.sets = sorted(sets)
        self._part, self._whole = threshold.as_integer_ratio()
        self._entrances: dict[int, list[_TrieNode]] = defaultdict(list)
        top_level_nodes = self._branches(0, len(self.sets), 0)
        for node in top_level_nodes:
            prefixes = map(self._prefix, self.sets[node.first : node.stop])
            for token in set().union(*prefixes):
                self._entrances[token].append(node)
        stack = [(node, 0) for node in top_level_nodes]
        while stack:
            node, depth = stack.pop()
            depth += len(node.edge)
            node.children = self._branches(node.first + node.n_ending, node.stop, depth)
            stack += [(child, depth) for child in node.children]

    def similar(
        self, probe: TokenSet, start: int = 0, components: UnionFind | None = None
    ) -> Iterator[TokenSet]:
        """Yield sets in ``sets[start:]`` whose Jaccard similarity to ``probe`` meets the threshold.

        The overlap along a path is reused for every set below it, and a subtree is pruned once too
        few tokens remain on either side to reach the threshold. If ``components`` is given,
        subtrees entirely within the probe's connected component are also skipped.
        """
        tokens = probe.tokens
        probe_set = set(probe.tokens)
        entry_nodes = {
            node for t in self._prefix(probe) for node in self._entrances.get(t, ())
        }
        stack = [(node, 0) for node in entry_nodes]
        while stack:
            node, overlap = stack.pop()
            if node.stop <= start or (
                components and self._is_connected(node, probe, components)
            ):
                continue
            overlap += len(probe_set.intersection(node.edge))
            remaining = min(
                len(tokens) - bisect_right(tokens, node.edge[-1]), node.longest
            )
            if not self._suffices(overlap + remaining, probe.size + node.smallest):
                continue
            for candidate in self.sets[
                max(start, node.first) : node.first + node.n_ending
            ]:
                if not self._suffices(overlap, probe.size + candidate.size):
                    break
                yield candidate
            stack += [(child, overlap) for child in node.children]

    def _suffices(self, overlap: int, size_sum: int) -> bool:
        return overlap * self._whole >= (size_sum - overlap) * self._part

    def _prefix(self, token_set: TokenSet) -> list[int]:
        """Return the tokens used for prefix filtering. Similar sets always share at least one."""
        min_overlap = -(-token_set.size * self._part // self._whole)
        return token_set.tokens[: max(0, len(token_set.tokens) - min_overlap + 1)]

    def _is_connected(
        self, node: _TrieNode, probe: TokenSet, components: UnionFind
    ) -> bool:
        root = components.find(probe.root)
        if components.find(self.sets[node.first].root) != root:
            return False
        while node.connected < node.stop:
            if components.find(self.sets[node.connected].root) != root:
                return False
            node.connected += 1
        return True

    def _branches(self, start: int, stop: int, depth: int) -> list[_TrieNode]:
        """Build one node for each distinct token at ``depth`` in ``sets[start:stop]``."""
        nodes = []
        for _, group in groupby(
            self.sets[start:stop], key=lambda member: member.tokens[depth]
        ):
            members = list(group)
            edge = members[0].tokens[depth:]
            last_tokens = members[-1].tokens[depth : depth + len(edge)]
            if edge != last_tokens:
                edge = edge[
                    : np.not_equal(edge[: len(last_tokens)], last_tokens).argmax()
                ]
            suffix_lengths = [
                len(member.tokens) - depth - len(edge) for member in members
            ]
            min_size = min(member.size for member in members)
            end = start + len(members)
            nodes.append(
                _TrieNode(
                    start,
                    end,
                    edge,
                    suffix_lengths.count(0),
                    max(suffix_lengths),
                    min_size,
                    start,
                )
            )
            start = end
        return nodes
