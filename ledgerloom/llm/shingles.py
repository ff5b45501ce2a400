"""Sets of word n-grams as sorted arrays of 64-bit hashes, and signatures that similar sets share."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerloom.llm.tokens import split_words

MIX = np.uint64(0x9E3779B97F4A7C15)
NONE = np.empty(0, np.uint64)
CELLS = 256
TEXTS_AT_ONCE = 300


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads all bits of 64-bit values over all others; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct ``size``-word shingles, A-Z in lower case, as ascending hashes.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    offsets, numbers, words = split_words(pc.ascii_lower(texts))
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[numbers] if len(words) else np.empty(0, bool)
    offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))[numbers[full]]
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = mixed(rolled + hashes[k : k + len(rolled)])
    found = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= size:
            found.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            found.append(np.array([xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())], np.uint64))
        else:
            found.append(np.empty(0, np.uint64))
    return found


def each_set(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The texts' ``shingle_sets`` one after the other, of which only some are in memory."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield from shingle_sets(texts.slice(at, TEXTS_AT_ONCE), size)


def signatures(shingles: np.ndarray, percent: int, common: np.ndarray = NONE) -> np.ndarray:
    """Signatures of which any two sets with a Jaccard similarity of ``percent`` share one.

    Sizes of similar sets lie on the same or neighbouring steps of a geometric
    scale. For each of two steps the universe is cut into more parts than two
    similar sets of these sizes can differ in elements, so at least one part of
    both is equal; a part's signature is the hash of what the set has there.
    Empty parts, and those whose signature is among the ascending ``common`` ones,
    count only for sets with so many of them that no other may be left. So any
    choice of ``common`` is right; it keeps apart sets that share a passage only.
    """
    n, found = len(shingles), []
    if not n:
        return shingles
    step = math.floor(math.log(n) / math.log(100 / percent) + 1e-9)
    for level in (step, step - 1):
        largest = math.ceil((100 / percent) ** (level + 2))
        differ = 2 * largest * (100 - percent) // (100 + percent)
        parts = differ + 1 + differ // 5
        own = mixed(shingles + np.uint64(level + 2))
        part = (own % np.uint64(parts)).astype(np.int64)
        held = np.bincount(part, minlength=parts)
        low = np.bincount(part, own & np.uint64(0xFFFFFFFF), parts).astype(np.uint64)
        high = np.bincount(part, own >> np.uint64(32), parts).astype(np.uint64)
        key = mixed(mixed(mixed(low) + high) + np.arange(parts, dtype=np.uint64) + np.uint64((level + 2) << 40))
        at = np.searchsorted(common, key)
        told = (held > 0) & ~(np.append(common, 0)[at] == key) if len(common) else held > 0
        found.append(key[told] if told.sum() > differ else key)
    return np.concatenate(found)


def outline(shingles: np.ndarray) -> bytes:
    """How many elements a set has in each of ``CELLS`` equal parts of the universe, up to 255."""
    return np.minimum(np.bincount((mixed(shingles) >> np.uint64(56)).astype(np.int64), minlength=CELLS), 255).astype(np.uint8).tobytes()


def with_partner(outlines: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may have a similar one among the others, going by their outlines.

    What the outlines of two sets differ by is at most what the sets differ by, so
    no set with a similar one is missed.
    """
    found = np.zeros(len(sizes), bool)
    outlines = outlines.astype(np.int16)
    for me in range(len(sizes)):
        if not found[me]:
            differ = np.abs(outlines - outlines[me]).sum(1, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * (sizes + sizes[me])
            near[me] = False
            found |= near
            found[me] = near.any()
    return found
