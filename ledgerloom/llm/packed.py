"""Number arrays as compact bytes, for rows that travel through a shuffle."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 to 2^32-1; equal high bytes lie together, which compresses well."""
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(numbers).astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
