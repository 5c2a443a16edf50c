"""Fast similarity sketches: one-pass MinHash signatures with every coordinate filled.

In each round every element of a set is hashed to one coordinate and a value
that grows with the round; a coordinate keeps its least value.  After ``size``
rounds with hashed placement, round ``size + i`` puts all elements into
coordinate ``i``, so no coordinate stays empty.  Rounds stop once all are
filled: about ``size * ln(size)`` placements in all instead of
``size * len(set)``.  Two sets agree on a coordinate with probability equal to
their Jaccard similarity, and the share of agreeing coordinates is as
concentrated around it as with independent hash functions.
"""

from __future__ import annotations

import numpy as np

from tickerlake.llm.words import mix64

_rng = np.random.default_rng(7)
_ROUND_SEEDS = _rng.integers(1, 1 << 63, 4096, dtype=np.uint64)
_BAND_FACTORS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_VALUE_BITS = np.uint64(48)


def similarity_sketch(elements: np.ndarray, size: int = 128) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes; ``size`` is a power of two up to 2048."""
    out = np.full(size, _EMPTY, dtype=np.uint64)
    shift = np.uint64(64 - (size.bit_length() - 1))
    at_once = min(size, max(1, -(-size * 5 // len(elements))))
    for first in range(0, 2 * size, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * size), dtype=np.uint64)
        h = mix64(elements[None, :] ^ _ROUND_SEEDS[rounds.astype(np.int64), None])
        bins = (h >> shift).astype(np.int64)
        forced = rounds >= size
        if forced.any():
            bins[forced] = (rounds[forced].astype(np.int64) - size)[:, None]
        values = (h & np.uint64((1 << 48) - 1)) | (rounds << _VALUE_BITS)[:, None]
        np.minimum.at(out, bins.ravel(), values.ravel())
        if (out != _EMPTY).all():
            break
    return out


def band_keys(sketch: np.ndarray, rows: int = 4) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` neighbouring coordinates."""
    bands = sketch.reshape(-1, rows)
    keys = (bands * _BAND_FACTORS[:rows]).sum(axis=1, dtype=np.uint64)
    return mix64(keys + np.arange(len(keys), dtype=np.uint64) * _BAND_FACTORS[-1])
