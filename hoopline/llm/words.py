"""Hashed words and word shingles of whole texts, as NumPy arrays inside tasks.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased unless told
otherwise. Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_SPACES = b" \t\n\r\x0b\x0c"
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 18
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[list(_SPACES)] = 0
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_SPACES)] = True


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_PIECE, _BASE)
_DOWN = _powers(_PIECE, pow(_BASE, -1, 1 << 64))


def _hash_piece(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, dtype=np.uint8)
    n = len(codes)
    up, down = (_UP, _DOWN) if n < _PIECE else (_powers(n + 1, _BASE),
                                                _powers(n + 1, pow(_BASE, -1, 1 << 64)))
    edges = np.flatnonzero(np.diff(_IS_SPACE[codes].view(np.int8), prepend=1, append=1))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.concatenate(([_U(0)], np.cumsum(_BYTE[codes] * up[:n])))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None, fold: bool = True) -> np.ndarray:
    """One hash per word of the text, in order; long texts are worked through in pieces."""
    data = (text or "").encode()
    data = data.lower() if fold else data
    if len(data) < _PIECE:
        return _hash_piece(data)
    out, at = [], 0
    while at < len(data):
        end = at + _PIECE - 1
        while end < len(data) and data[end] not in _SPACES:
            end += 1
        out.append(_hash_piece(data[at:end]))
        at = end
    return np.concatenate(out)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles.

    A text with fewer words than ``size`` has one shingle, its whole word sequence. A
    text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    out = np.full(n, min(len(words), size), dtype=np.uint64)
    for k in range(min(size, len(words))):
        out = mix(out * _U(_BASE) + words[k:k + n])
    return np.unique(out)
