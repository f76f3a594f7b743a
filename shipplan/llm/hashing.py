"""Fast 64-bit hashes of words and word shingles, computed on whole arrays.

All arithmetic wraps at 64 bits. The tables come from a fixed seed, so every
executor computes the same hashes.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(2024)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = _random.integers(1, 2**64, 256, np.uint64)
_BYTE[_SPACE] = 0
_BASE = int(_random.integers(1, 2**63)) * 2 + 1
_STEP = _random.integers(1, 2**64, 64, np.uint64) | np.uint64(1)
#: Bytes hashed at once.
BLOCK = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the base and of its inverse, at least ``n`` of each."""
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        return cls.up, cls.down


def _block_hashes(data: np.ndarray) -> np.ndarray:
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _Tables.of(len(data))
    return mix(np.add.reduceat(_BYTE[data] * up[: len(data)], starts) * down[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of ``text``, in order, with A-Z taken as lower case.

    Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed
    and carriage return. Long texts are hashed in blocks that end between words.
    """
    text = text.lower()
    data, parts, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        parts.append(_block_hashes(data[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole text if it has fewer words."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    total = words[: len(words) - width + 1] * _STEP[0]
    for i in range(1, width):
        total = total + words[i : len(words) - width + 1 + i] * _STEP[i]
    return np.unique(mix(total + np.uint64(width)))
