"""A prefix tree of ordered sets that finds the similar ones among them.

Sets are sequences in one global order, most common elements first, so similar
sets share the upper part of the tree. A probe walks down with the overlap so
far: what sets share is compared once for all of them, and a subtree is left as
soon as its remaining lengths can't reach the similarity.
"""

from __future__ import annotations

import numpy as np


class _Node:
    __slots__ = ("tokens", "children", "least", "most", "ends", "first", "mixed")

    def __init__(self, tokens: np.ndarray, size: int, first: int):
        self.tokens, self.children = tokens, {}
        self.least = self.most = size  # sizes of the sets below
        self.ends = -1  # the set that ends here
        self.first, self.mixed = first, False  # a set below; whether they belong to several groups


def ordered(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """The sets with their elements replaced by places in the global order, ascending; and the number of places."""
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(values), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    return [np.sort(x) for x in np.split(place[inverse], np.cumsum([len(s) for s in sets])[:-1])], len(values)


def similar_groups(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect just what all similar pairs connect.

    Sets must not be empty; they are similar when 100 times the intersection is
    at least ``percent`` times the union. Pairs already connected aren't compared.
    """
    sequences, places = ordered(sets)
    group, links = list(range(len(sets))), []
    held = np.zeros(places, bool)
    root = _Node(np.empty(0, np.int64), len(sets[0]), 0)

    def find(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for me, mine in enumerate(sequences):
        held[mine] = True
        n, own = len(mine), find(me)
        stack = [(root, 0, 0)] if me else []
        while stack:
            node, overlap, depth = stack.pop()
            if not node.mixed and find(node.first) == own:
                continue
            if len(node.tokens):
                overlap += int(np.count_nonzero(held[node.tokens]))
                depth += len(node.tokens)
                passed = int(np.searchsorted(mine, node.tokens[-1], "right"))
                if 100 * node.most < (100 + percent) * (depth - overlap) + percent * n or (100 + percent) * (n - passed + overlap) < percent * (node.least + n):
                    continue
            if node.ends >= 0 and 100 * overlap >= percent * (depth + n - overlap) and find(node.ends) != own:
                links.append((node.ends, me))
                group[own] = own = find(node.ends)
            stack.extend((child, overlap, depth) for child in node.children.values())
        held[mine] = False
        _insert(root, mine, me, find)
    return links


def _insert(node: _Node, rest: np.ndarray, me: int, find) -> None:
    size = len(rest)
    while True:
        node.least, node.most = min(node.least, size), max(node.most, size)
        node.mixed |= find(node.first) != find(me)
        if not len(rest):
            node.ends = me
            return
        child = node.children.get(int(rest[0]))
        if child is None:
            node.children[int(rest[0])] = leaf = _Node(rest, size, me)
            leaf.ends = me
            return
        short = min(len(rest), len(child.tokens))
        differ = np.flatnonzero(rest[:short] != child.tokens[:short])
        shared = int(differ[0]) if len(differ) else short
        if shared < len(child.tokens):  # split the child where the sequences part
            upper = _Node(child.tokens[:shared], child.least, child.first)
            upper.most, upper.mixed = child.most, child.mixed
            child.tokens = child.tokens[shared:]
            upper.children[int(child.tokens[0])] = child
            node.children[int(rest[0])] = child = upper
        node, rest = child, rest[shared:]
