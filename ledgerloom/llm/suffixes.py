"""Suffix sorting by induction, with queues that overflow to disk.

The suffixes at the left ends of rising runs (seeds) are sorted first; the
order of all others is induced from them in one sweep up and one down the
alphabet. Suffixes wait in one queue per first character, together with the
length of the prefix they share with the one queued before. Queues hold arrays
and write them to a temporary file once they outgrow their share of memory.

The seeds are sorted by the same sweeps: run on seeds known by their first
character only, these yield names for the stretches between seeds, and pairs
of names are ranked again, covering twice the length each time.

Character 0 ends a fragment. No common prefix reaches across it.
"""

from __future__ import annotations

import tempfile

import numpy as np

QUEUE_BYTES = 32 << 20


class _Queues:
    """First-in first-out queues of (position, common prefix) arrays, one per character."""

    def __init__(self, characters: int):
        self.parts: list[list] = [[] for _ in range(characters)]
        self.since = np.full(characters, -1)  # shortest common prefix since the last entry; -1 before the first
        self.held, self.file = 0, None

    def put(self, character: int, positions: np.ndarray, common: np.ndarray) -> None:
        part = np.stack([positions, common])
        self.held += part.nbytes
        if self.held > QUEUE_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            at = self.file.seek(0, 2)
            part.tofile(self.file)
            self.held -= part.nbytes
            part = at, part.shape[1]
        self.parts[character].append(part)

    def take(self, character: int) -> tuple[np.ndarray, np.ndarray] | None:
        """The oldest entries, or None."""
        if not self.parts[character]:
            return None
        part = self.parts[character].pop(0)
        if isinstance(part, tuple):
            self.file.seek(part[0])
            part = np.fromfile(self.file, np.int64, 2 * part[1]).reshape(2, -1)
        else:
            self.held -= part.nbytes
        return part[0], part[1]

    def induce(self, text: np.ndarray, wanted: np.ndarray, positions: np.ndarray, common: np.ndarray) -> None:
        """Queue the left neighbours of ``positions`` that are ``wanted``; ``common``: prefix shared with the position before."""
        if not len(positions):
            return
        before = positions - 1
        characters = np.where((before >= 0) & wanted[before], text[before], -1)
        present = np.flatnonzero(np.bincount(characters + 1)[1:])
        lowest = np.minimum(self.since, common.min())
        for c in present.tolist():
            at = np.flatnonzero(characters == c)
            shared = np.minimum.reduceat(common[: at[-1] + 1], np.concatenate([[0], at[:-1] + 1]))
            shared[0] = min(shared[0], self.since[c])
            # Nothing is shared with a fragment's end.
            self.put(c, before[at], shared + 1 if c else np.zeros(len(at), np.int64))
            rest = common[at[-1] + 1 :]
            lowest[c] = rest.min() if len(rest) else len(text)
        self.since = lowest


def _sweep(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order with their common prefixes, from sorted seeds and theirs."""
    characters = int(text.max()) + 1
    bounds = np.searchsorted(text[seeds], np.arange(characters + 1))
    falling, done, sinks = _Queues(characters), [], ~rising
    for c in range(characters):
        own = []
        while (part := falling.take(c)) is not None:
            own.append(part)
            falling.induce(text, sinks, *part)
        own_seeds, shared = (x[bounds[c] : bounds[c + 1]].copy() for x in (seeds, common))
        if len(own_seeds):
            shared[0] = _run(text, own[-1][0][-1], own_seeds[0]) if own else 0
        falling.induce(text, sinks, own_seeds, shared)
        done.append(own)
    order, shared = [], []
    queues, wanted = _Queues(characters), rising & (text != 0)
    for c in range(characters - 1, -1, -1):  # right to left: an entry's prefix is that shared with its right neighbour
        while (part := queues.take(c)) is not None:
            order.append(part[0])
            shared.append(part[1])
            queues.induce(text, wanted, *part)
        if done[c]:
            positions, left = (np.concatenate(x) for x in zip(*done[c]))
            seam = _run(text, order[-1][-1], positions[-1]) if order and text[order[-1][-1]] == c else 0
            right = np.concatenate([[seam], left[:0:-1]])
            order.append(positions[::-1])
            shared.append(right)
            queues.induce(text, wanted, positions[::-1], right)
        if not c:  # ends of fragments are seeds nothing induces
            order.append(np.flatnonzero(text == 0)[::-1])
            shared.append(np.zeros(len(order[-1]), np.int64))
    positions, right = np.concatenate(order)[::-1], np.concatenate(shared)[::-1]
    return positions, np.concatenate([[0], right[:-1]])


def _run(text: np.ndarray, a: int, b: int) -> int:
    """How many characters the suffixes at ``a`` and ``b`` share."""
    n = 0
    while text[a + n] == text[b + n] != 0:
        n += 1
    return n


def _runs(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``_run`` of many pairs at once."""
    found, left, n = np.zeros(len(a), np.int64), np.arange(len(a)), 0
    while len(left):
        one = text[a[left] + n]
        left = left[(one == text[b[left] + n]) & (one != 0)]
        n += 1
        found[left] = n
    return found


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes in order, and the prefix each shares with the one before.

    ``text`` holds small non-negative integers and ends with 0.
    """
    n = len(text)
    change = np.sign(np.diff(text.astype(np.int64), append=0))
    change[text == 0] = 1
    known = np.minimum.accumulate(np.where(change != 0, np.arange(n), n - 1)[::-1])[::-1]
    rising = change[known] > 0
    seeds = np.flatnonzero(rising & ~np.concatenate([[True], rising[:-1]]) | (text == 0))

    first = seeds[np.argsort(text[seeds], kind="stable")]
    same = np.concatenate([[0], (text[first][1:] == text[first][:-1]) & (text[first][1:] != 0)]).astype(np.int64)
    order, common = _sweep(text, rising, first, same)
    number = np.full(n, -1)
    number[seeds] = np.arange(len(seeds))
    at = np.flatnonzero(number[order] >= 0)
    shared = np.minimum.reduceat(common[: at[-1] + 1], np.concatenate([[0], at[:-1] + 1]))
    place = number[order[at]]
    length = np.diff(seeds, append=n)[place] + 1  # up to and with the next seed's first character
    new = np.concatenate([[True], (shared[1:] < length[1:]) | (length[1:] != length[:-1])]) | (text[seeds[place]] == 0)
    name = np.empty(len(seeds), np.int64)
    name[place] = np.cumsum(new)
    step = 1
    while name.max() < len(name):
        pair = name * (len(name) + 1) + np.concatenate([name[step:], np.zeros(min(step, len(name)), np.int64)])[: len(name)]
        name = np.unique(pair, return_inverse=True)[1] + 1
        step *= 2
    ranked = seeds[np.argsort(name)]
    return _sweep(text, rising, ranked, np.concatenate([[0], _runs(text, ranked[:-1], ranked[1:])]))
