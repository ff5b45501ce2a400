"""Arrow batches changed one by one in bounded memory."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def release() -> None:
    """Hands back memory that earlier batches took: several workers wait side by side on an executor."""
    pa.default_memory_pool().release_unused()
    # The C library keeps freed pages below those still in use, unless it is told to look for them.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def one_by_one(change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``change`` for ``mapInArrow``, which keeps nothing of a batch when the next one comes."""

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield change(batch)
            del batch
            release()

    return changed
