"""Vectorised word and shingle hashes, computed from a text's UTF-8 bytes without making Python strings."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_CHUNK = 1 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
UPPER = range(ord("A"), ord("Z") + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def byte_codes(separators: bytes) -> np.ndarray:
    """A random 64-bit value per byte, equal for A-Z and a-z, and 0 for bytes that separate words."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    codes[list(UPPER)] = codes[[b + 32 for b in UPPER]]
    codes[list(separators)] = 0
    return codes


#: Words are runs of anything but white space.
PLAIN = byte_codes(WHITE_SPACE)
#: Words are runs of letters: every ASCII byte that is no letter separates.
LETTERS = byte_codes(bytes(b for b in range(128) if not chr(b).isalpha()))


def _powers(base: int) -> np.ndarray:
    out = np.full(2 * _CHUNK + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[str, np.ndarray] = {}


def _tables() -> tuple[np.ndarray, np.ndarray]:
    if not _cache:
        _cache["up"], _cache["down"] = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
    return _cache["up"], _cache["down"]


def word_hashes(data: bytes, codes: np.ndarray = PLAIN, stem: int = 0) -> np.ndarray:
    """One 64-bit hash per word, in text order, ignoring the case of A-Z.

    With ``stem``, only words of more bytes count, and only their first
    ``stem`` bytes are hashed.

    Long texts are hashed in pieces cut between words, so memory stays
    bounded; a single word beyond the piece size is hashed piece by piece.
    """
    if len(data) <= _CHUNK:
        return _piece_hashes(data, codes, stem)
    raw = np.frombuffer(data, np.uint8)
    out, start = [], 0
    while start < len(data):
        end = start + _CHUNK
        gap = np.flatnonzero(codes[raw[end : end + _CHUNK]] == 0)[:1]
        end += int(gap[0]) if len(gap) else _CHUNK
        out.append(_piece_hashes(data[start:end], codes, stem))
        start = end
    return np.concatenate(out)


def _piece_hashes(data: bytes, codes: np.ndarray, stem: int) -> np.ndarray:
    up, down = _tables()
    values = codes[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(values) + 2, dtype=bool)
    np.not_equal(values, 0, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if stem:
        starts = starts[ends - starts > stem]
        ends = starts + stem
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def sequence_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """For each position, a hash of the words at the given offsets from it; none where they pass the end."""
    n = len(words) - offsets[-1]
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(n, len(offsets) * 1000 + offsets[-1], dtype=np.uint64)
    for k in offsets:
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def shingle_set(data: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle, one without words none."""
    words = word_hashes(data)
    return np.unique(sequence_hashes(words, tuple(range(min(size, len(words))))) if len(words) else words)
