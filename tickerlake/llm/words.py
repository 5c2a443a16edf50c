"""Vectorised word and shingle hashing over Arrow batches of text.

A word is a maximal run of bytes other than ASCII white space (0x20 and
0x09-0x0D); A-Z count as a-z.  Texts are hashed in slices of a few hundred
kilobytes, so the temporary arrays stay small whatever a batch holds; one long
document is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BYTE_VALUES[_SPACES] = 0
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_POSITIONS = _rng.integers(1, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection with good avalanche)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_power_cache: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; short tables are kept."""
    if n > 4 * SLICE_BYTES:
        return _powers(base, n)
    if len(_power_cache.get(base, ())) < n:
        _power_cache[base] = _powers(base, max(n, SLICE_BYTES + 1))
    return _power_cache[base][:n]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts of at most ``limit`` bytes, or one longer text.

    Yields (index of the first text, the run's bytes, offsets of its texts in
    those bytes).  A null text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_endings(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The last two bytes of every word (the last alone for a one-byte word) as one number, in order; A-Z count as a-z."""
    if not len(raw):
        return np.zeros(0, np.int64)
    raw = np.where((raw >= ord("A")) & (raw <= ord("Z")), raw + np.uint8(32), raw)
    solid = ~_SPACES[raw]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    last[edges] = solid[edges]
    at = np.flatnonzero(last)
    before = np.where(at > 0, raw[at - 1], 0)
    return np.where(_SPACES[before], 0, before).astype(np.int64) * 256 + raw[at]


def hash_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and the offsets of each text's words among them."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACES[raw]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    starts[edges] = solid[edges]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    sums = np.add.reduceat(_BYTE_VALUES[raw] * powers(_MULTIPLIER, len(raw)), at)
    return mix64(sums * powers(_INVERSE, len(raw))[at]), np.searchsorted(at, offsets)


def shingle_sets(words: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's set of five-word shingles as sorted distinct hashes.

    A text of one to four words has its whole word sequence as its only
    shingle; a text without words has the empty set.
    """
    n = len(words) - SHINGLE_WORDS + 1
    if n > 0:
        rolled = words[:n] * _POSITIONS[0]
        for j in range(1, SHINGLE_WORDS):
            rolled += words[j:j + n] * _POSITIONS[j]
        rolled = mix64(rolled)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            s = np.sort(rolled[a:b - SHINGLE_WORDS + 1])
            keep = np.empty(len(s), dtype=bool)
            keep[0] = True
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            yield s[keep]
        elif b > a:
            parts = np.append(words[a:b], np.uint64(b - a)) * np.append(_POSITIONS[:b - a], _POSITIONS[-1:])
            yield mix64(parts.sum(keepdims=True, dtype=np.uint64))
        else:
            yield np.zeros(0, np.uint64)
